"""Requests through the topic and back, the stored people directory and the traffic office's database."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from staydesk.plans import flows, messages, traffic
from staydesk.session import latest_version, read_snapshot
from staydesk.sources.tables import Tables
from staydesk.streaming import jobs
from tests import models
from tests.compare import bag, diff
from tests.test_booking_replay import write_tables

NOON = dt.datetime(2025, 5, 1, 12)


def guests_by_loop(base):
    """Apply check-ins and check-outs one at a time, in the order of their requests."""
    bookings, guests, rooms = ({r["id"]: r for r in models.load(base, t)} for t in ("bookings", "guests", "rooms"))
    present = {}
    events = [(d["req_id"], kind, d["fields"]["booking_id"]) for kind, route in ((True, "POST /api/kafka/booking"), (False, "POST /api/kafka/checkout")) for d in models.requests_of(base, "hotel", route)]
    for req, comes, booking in sorted(events):
        b = bookings.get(booking)
        guest = guests.get(b["guest_id"]) if b else None
        if guest is None or (comes and b["room_id"] not in rooms):
            continue
        if comes:
            present[str(guest["id"])] = (guest["email"], rooms[b["room_id"]]["room_number"], req)
        else:
            present.pop(str(guest["id"]), None)
    return bag((g, *rest) for g, rest in present.items())


def test_presence_flow_equals_a_loop(spark, sf001):
    got, want = bag(flows.hotel_presence_flow(spark, sf001).collect()), guests_by_loop(sf001)
    assert got == want, diff(got, want)


def test_presence_through_the_stored_topic_survives_stops(spark, sf001, scratch):
    topic, failed, out, checkpoint = (os.path.join(scratch, x) for x in ("topic", "failed", "out", "checkpoint"))
    half = os.path.join(scratch, "half")
    os.makedirs(half)
    t = Tables(spark, sf001)
    for name in ("bookings", "guests", "rooms"):
        os.symlink(f"{sf001}/{name}.parquet", f"{half}/{name}.parquet")
    middle = t.api_requests.agg(F.expr("percentile(req_id, 0.5)")).first()[0]
    t.api_requests.filter(F.col("req_id") <= middle).write.parquet(f"{half}/api_requests.parquet")
    flows.publish_hotel_flow(spark, half, topic, failed)
    jobs.run_hotel_events(spark, topic, out, checkpoint)
    # The next run stopped after it had sent some of its messages; it is then repeated as a whole.
    sent = flows.as_envelope(flows.hotel_events(t), messages.HOTEL_TOPIC, "req_id", "received_at", "payload")
    sent.filter((F.col("offset") > middle) & (F.col("offset") % 3 == 0)).write.mode("append").parquet(topic)
    flows.publish_hotel_flow(spark, sf001, topic, failed)
    flows.publish_hotel_flow(spark, sf001, topic, failed)
    jobs.run_hotel_events(spark, topic, out, checkpoint)
    events = spark.read.parquet(out)
    assert bag(events.select("offset").collect()) == bag(sent.select("offset").collect())
    got, want = bag(flows.guests_in_house(events).collect()), guests_by_loop(sf001)
    assert got == want, diff(got, want)
    wrong = flows.hotel_events(t).filter("error IS NOT NULL").select("req_id", "error")
    assert bag(spark.read.parquet(failed).select("req_id", "error").collect()) == bag(wrong.collect())


def people_by_loop(base):
    latest, count = {}, {}
    for r in models.distinct_topic(base, "people-topic"):
        v = models.parse_json(r["value"])
        if isinstance(v, dict) and models.is_int(v.get("sno")) and abs(v["sno"]) < 1 << 31 and models.is_str(v.get("name")) and models.is_str(v.get("city")):
            count[v["sno"]] = count.get(v["sno"], 0) + 1
            own = (r["ts"], r["partition"], r["offset"], v["name"], v["city"])
            latest[v["sno"]] = max(latest.get(v["sno"], own), own)
    return bag((sno, name, city, ts, count[sno]) for sno, (ts, _, _, name, city) in latest.items())


def test_people_directory_equals_a_loop(spark, sf001):
    got, want = bag(messages.people_directory(spark, sf001).collect()), people_by_loop(sf001)
    assert got == want, diff(got, want)


def test_stored_directory_counts_a_repeated_batch_once(spark, sf001, scratch, monkeypatch):
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "people")
    recs = Tables(spark, sf001).topic_records
    recs.filter(F.hash("value") % 2 == 0).coalesce(1).write.mode("append").parquet(inbox)
    publish = jobs.publish_snapshots

    def publish_and_stop(*args):
        publish(*args)
        raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(jobs, "publish_snapshots", publish_and_stop)
    with pytest.raises(Exception, match="stopped after the commit"):
        jobs.run_people_directory(spark, inbox, root)
    monkeypatch.setattr(jobs, "publish_snapshots", publish)
    jobs.run_people_directory(spark, inbox, root)
    assert latest_version(spark, root) == 1
    # The rest comes later, together with copies of everything.
    recs.coalesce(1).write.mode("append").parquet(inbox)
    jobs.run_people_directory(spark, inbox, root)
    got = bag(read_snapshot(spark, root, "people").select("sno", "name", "city", "changed_at", "records").collect())
    want = people_by_loop(sf001)
    assert got == want, diff(got, want)


def test_traffic_tables_reject_what_does_not_fit(spark, sf0001, scratch):
    write_tables(
        sf0001,
        scratch,
        vehicles=[{"vehicle_id": 1, "license_plate": "x" * 20}, {"vehicle_id": 2, "license_plate": "x" * 20 + " "}, {"vehicle_id": 3, "owner_name": "é" * 100}],
        traffic_signals=[{"signal_id": 5, "status": "green     "}, {"signal_id": 6, "status": "green      "}, {"signal_id": 7}],
        violations=[
            {"violation_id": 1, "vehicle_id": 1, "signal_id": 5, "timestamp": NOON}, {"violation_id": 2, "vehicle_id": 2, "signal_id": 5},
            {"violation_id": 3, "vehicle_id": 3, "signal_id": 6}, {"violation_id": 4}, {"violation_id": 5, "vehicle_id": 9},
            {"violation_id": 6, "violation_type": "y" * 51, "vehicle_id": 9},
        ],
    )
    got = traffic.load_traffic_tables(spark, scratch, "office_of_the_test")
    assert bag(got.collect()) == bag([("vehicles", 3, 2, 1), ("traffic_signals", 3, 2, 1), ("violations", 6, 2, 4)])
    table = lambda name: spark.table(f"office_of_the_test.{name}")
    assert bag(table("violations").collect()) == bag([(1, 1, 5, None, NOON), (4, None, None, None, None)])
    assert {r["status"] for r in table("traffic_signals").collect()} == {"green     ", None}
    reasons = {(r["table_name"], next(iter(json.loads(r["record"]).values()))): r["reason"] for r in table("rejected_rows").collect()}
    assert reasons == {
        ("vehicles", 2): "license_plate has more than 20 characters",
        ("traffic_signals", 6): "status has more than 10 characters",
        ("violations", 2): "Unknown vehicle",
        ("violations", 3): "Unknown signal",
        ("violations", 5): "Unknown vehicle",
        ("violations", 6): "violation_type has more than 50 characters",
    }
    spark.sql("DROP DATABASE office_of_the_test CASCADE")


def test_traffic_counts_add_up(spark, sf001):
    t = Tables(spark, sf001)
    for r in traffic.load_traffic_tables(spark, sf001).collect():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_rejected"] == getattr(t, r["table_name"]).count()
