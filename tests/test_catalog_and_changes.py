"""Table creation, keyed upserts, templates and the topic envelope."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staydesk.functions.text import render_template
from staydesk.operators.keyed import upsert_by_key
from staydesk.plans import bookings, messages
from staydesk.sources.catalog import create_tables
from staydesk.sources.tables import Tables
from staydesk.sources.topics import HOTEL_TOPIC, publish
from tests.compare import bag


def test_create_tables_only_if_absent(spark, scratch):
    names = create_tables(spark, os.path.join(scratch, "wh"), ["rooms", "topic_records", "violations"])
    again = create_tables(spark, os.path.join(scratch, "wh"), ["rooms", "topic_records", "violations"])
    assert names == again
    assert spark.table("topic_records").columns == ["topic", "partition", "offset", "ts", "key", "value"]
    assert dict(spark.table("rooms").dtypes)["category_id"] == "bigint"
    for n in names:
        spark.sql(f"DROP TABLE {n}")


def test_upsert_last_write_wins(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    # made-up changes: put 2, remove 3, put 4 then remove it, put 4 again
    changes = spark.createDataFrame(
        [(5, 2, "B", False), (6, 3, None, True), (7, 4, "d", False), (8, 4, None, True), (9, 4, "D", False), (1, 1, "x", True)],
        "seq bigint, k bigint, v string, gone boolean",
    )
    out = {r.k: r.v for r in upsert_by_key(table, changes, "k", "seq", "gone").collect()}
    assert out == {2: "B", 4: "D"}


def test_render_template_is_null_safe(spark):
    df = spark.createDataFrame([("Ana", "B12"), (None, "C3")], "name string, room string")
    got = [r[0] for r in df.select(render_template("Dear {name}, room {room} (100%)", {"name": F.col("name"), "room": F.col("room")})).collect()]
    assert got == ["Dear Ana, room B12 (100%)", "Dear , room C3 (100%)"]


def test_published_checkins_decode_back(spark, sf001, scratch):
    t = Tables(spark, sf001)
    ev = bookings.checkin_events(t.api_requests, t.bookings, t.guests, t.rooms)
    folder = os.path.join(scratch, "topic")
    publish(ev, HOTEL_TOPIC, folder)
    decoded = messages.decode_hotel(spark.read.parquet(folder))
    assert decoded.count() == ev.filter(F.col("error").isNull()).count()
    assert bag(decoded.select("event").distinct().collect()) == bag([("CHECK_IN",)])


def test_people_fail_fast_stops_on_a_bad_record(spark, sf001):
    import pytest

    with pytest.raises(Exception, match="invalid person record"):
        messages.decode_people(spark, sf001, fail_fast=True).collect()


def test_published_visitor_events_decode_back(spark, sf001, scratch):
    from staydesk.plans import visitors

    folder = os.path.join(scratch, "vtopic")
    visitors.publish_visitor_events(spark, sf001, folder)
    recs = spark.read.parquet(folder)
    decoded = messages.decode_visitor(recs)
    assert decoded.count() == recs.count()
    assert decoded.filter(F.col("visitor_id").isNull()).count() == 0


def test_command_line_runs_a_job(spark, sf001, scratch):
    from staydesk.__main__ import main, resolve

    out = os.path.join(scratch, "report")
    main(["stays.guest_stay_report", sf001, out])
    assert spark.read.parquet(out).count() == Tables(spark, sf001).guests.count()
    import pytest

    with pytest.raises(SystemExit):
        resolve("nowhere.job")
