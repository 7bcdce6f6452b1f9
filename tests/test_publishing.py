"""Write steps: versioned snapshots published together, typed request files, exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staydesk.plans import bookings, guests, requests, visitors
from staydesk.session import latest_version, publish_snapshots, read_snapshot
from staydesk.sources.tables import Tables


def test_admissions_publish_bookings_and_rooms_together(spark, sf001, scratch):
    root = os.path.join(scratch, "hotel")
    v = bookings.publish_admissions(spark, sf001, root)
    assert v == 1 and latest_version(spark, root) == 1
    t = Tables(spark, sf001)
    adm = bookings.admit_bookings(spark, sf001).filter(F.col("error").isNull())
    new_b = read_snapshot(spark, root, "bookings")
    assert new_b.count() == t.bookings.count() + adm.count()
    taken = {r.room_id for r in adm.select("room_id").collect()}
    rooms = {r.id: r.is_available for r in read_snapshot(spark, root, "rooms").collect()}
    assert all(rooms[r] is False for r in taken)
    created = new_b.join(adm.select(F.col("booking_id").alias("id")), "id", "left_semi")
    assert created.filter(F.col("created_at").isNull()).count() == 0


def test_versions_increase_and_old_ones_stay_readable(spark, sf001, scratch):
    root = os.path.join(scratch, "guests")
    assert guests.publish_guest_snapshot(spark, sf001, root) == 1
    assert guests.publish_guest_snapshot(spark, sf001, root) == 2
    assert read_snapshot(spark, root, "guests", 1).count() == read_snapshot(spark, root, "guests").count()
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root, "guests", 7)


def test_uncommitted_tables_are_invisible(spark, scratch):
    root = os.path.join(scratch, "partial")
    df = spark.range(3).withColumnRenamed("id", "x")
    publish_snapshots(root, {"a": df, "b": df})
    # a writer that dies between tables leaves files but no commit marker
    df.write.parquet(os.path.join(root, "a", "v00000002"))
    assert latest_version(spark, root) == 1
    assert read_snapshot(spark, root, "a").count() == 3


def test_visit_registrations_publish_both_tables(spark, sf001, scratch):
    root = os.path.join(scratch, "visitor")
    visitors.publish_registrations(spark, sf001, root)
    t = Tables(spark, sf001)
    reg = visitors.register_visitors(spark, sf001).filter(F.col("error").isNull())
    assert read_snapshot(spark, root, "visitors").count() == t.visitors.count() + reg.count()
    opened = reg.filter(F.col("visit_log_id").isNotNull()).count()
    logs = read_snapshot(spark, root, "visit_logs")
    assert logs.count() == t.visit_logs.count() + opened
    assert logs.filter(F.col("check_out").isNull()).count() == t.visit_logs.filter(F.col("check_out").isNull()).count() + opened


def test_typed_requests_and_exports_are_written(spark, sf001, scratch):
    out = os.path.join(scratch, "requests")
    requests.write_parsed_requests(spark, sf001, out)
    acc = spark.read.parquet(os.path.join(out, "accepted"))
    rej = spark.read.parquet(os.path.join(out, "rejected"))
    assert acc.count() + rej.count() == Tables(spark, sf001).api_requests.count()
    assert "route_key" in acc.columns and rej.filter(F.col("error").isNull()).count() == 0
    ex = os.path.join(scratch, "export")
    requests.write_json_exports(spark, sf001, ex)
    assert spark.read.text(os.path.join(ex, "rooms")).count() == Tables(spark, sf001).rooms.count()


def test_booking_history_resumes_after_a_stop(spark, sf001, scratch):
    """Replaying the log in two runs (a stop after half the requests) equals one run."""
    from staydesk.session import snapshot_meta
    from staydesk.sources.tables import read_table

    whole = bookings.booking_history_replay(spark, sf001)
    # the first run sees only the first half of the log, as if stopped there
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    reqs = read_table(spark, sf001, "api_requests")
    cut = reqs.approxQuantile("req_id", [0.5], 0.0)[0]
    for name in ("bookings", "rooms", "guests"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(half, f"{name}.parquet"))
    reqs.filter(F.col("req_id") <= cut).write.parquet(os.path.join(half, "api_requests.parquet"))
    root = os.path.join(scratch, "history")
    assert bookings.publish_booking_history(spark, half, root) == 1
    assert snapshot_meta(spark, root)["last_req_id"] <= cut
    assert bookings.publish_booking_history(spark, sf001, root) == 2
    got = read_snapshot(spark, root, "bookings").select(*whole.columns)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_publishing_goes_on_after_a_half_written_version(spark, scratch):
    root = os.path.join(scratch, "crashed")
    df = spark.range(3).withColumnRenamed("id", "x")
    publish_snapshots(root, {"a": df})
    # a writer died after its tables and while it wrote the marker
    df.write.parquet(os.path.join(root, "a", "v00000002"))
    os.makedirs(os.path.join(root, "_commits", "v00000002"))
    assert publish_snapshots(root, {"a": df.limit(1)}, {"last": 7}) == 2
    assert read_snapshot(spark, root, "a").count() == 1
    assert read_snapshot(spark, root, "a", 1).count() == 3
