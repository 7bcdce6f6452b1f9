"""Receipts, room properties, the night grid with given dates, and the jobs that write next versions."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from staydesk.plans import bookings, guests, stays, traffic, visitors
from staydesk.session import read_snapshot
from tests import models
from tests.compare import bag, diff
from tests.test_booking_replay import START, hotel, write_tables


def test_receipts_fill_every_field(spark, sf001, scratch):
    template = "{nights}|{amount}|{full_name}|{room_number}|{other}|100%|{nights}"
    by_id = lambda t: {r["id"]: r for r in models.load(sf001, t)}
    people, rooms, categories = by_id("guests"), by_id("rooms"), by_id("room_categories")
    want = []
    for b in models.load(sf001, "bookings"):
        guest, room = people.get(b["guest_id"]), rooms.get(b["room_id"])
        category = categories.get(room["category_id"]) if room else None
        if b["status"] == "CHECKED_OUT" and guest and category:
            nights = max((b["check_out"].date() - b["check_in"].date()).days, 0)
            values = {"nights": nights, "amount": f"{nights * category['price_per_night']:.2f}", "full_name": guest["full_name"], "room_number": room["room_number"]}
            want.append((b["id"], guest["email"], re.sub(r"{(\w+)}", lambda m: str(values.get(m[1], m[0])), template)))
    got = bag(stays.stay_receipts(spark, sf001, template).collect())
    assert got == bag(want), diff(got, bag(want))
    folder = os.path.join(scratch, "receipts")
    for _ in range(2):
        stays.append_receipts(spark, sf001, folder, template)
    assert bag(spark.read.parquet(folder).select("offset", "recipient", "body").collect()) == bag(want)


def test_room_properties_after_changes(spark, sf001):
    changes = sorted(models.load(sf001, "property_changes"), key=lambda c: c["seq"])
    want = []
    for r in models.load(sf001, "room_properties"):
        own = {p["name"]: p["value"] for p in r["properties"] or () if p["name"] is not None}
        for c in changes:
            if c["room_id"] == r["room_id"]:
                own.pop(c["name"], None)
                if c["value"] is not None:
                    own[c["name"]] = c["value"]
        view = own.get("view")
        want.append((r["room_id"], tuple(sorted((n, v or "") for n, v in own.items())), "none" if view is None else view))
    rows = stays.patched_room_properties(spark, sf001).collect()
    got = bag((r["room_id"], tuple(sorted((p["name"], p["value"] or "") for p in r["properties"])), r["view"]) for r in rows)
    assert got == bag(want), diff(got, bag(want))


def test_night_grid_cuts_endless_stays(spark, sf0001, scratch):
    tables = hotel([])
    tables["bookings"] += [{"id": 11, "room_id": 1, "check_in": START, "check_out": dt.datetime(9999, 12, 31)}, {"id": 12, "room_id": 2, "check_in": START, "check_out": START + dt.timedelta(days=1)}]
    write_tables(sf0001, scratch, **tables)
    got = {(r["room_id"], r["night"].day): r["occupied"] for r in stays.room_night_grid(spark, scratch, "2025-02-01", "2025-02-04").collect()}
    assert got == {(room, day): room == 1 or (room, day) == (2, 1) for room in range(1, 6) for day in (1, 2, 3)}
    assert stays.room_night_grid(spark, scratch, "2025-02-04", "2025-02-04").count() == 0


WRITERS = {
    "created guests": (guests.publish_created_guests, "guests", guests.create_guests),
    "updated guests": (guests.publish_updated_guests, "guests", guests.update_guests),
    "guest deletions": (guests.publish_guest_deletions, "guests", guests.guests_after_deletes),
    "visitor deletions": (visitors.publish_visitor_deletions, "visitors", visitors.visitors_after_deletes),
    "replaces": (bookings.publish_replaces, "bookings", bookings.replace_bookings),
    "check-outs": (bookings.publish_checkouts, "bookings", bookings.apply_checkouts),
    "closed visits": (visitors.publish_closed_visits, "visit_logs", visitors.close_visits),
    "signal status": (traffic.publish_signal_status, "traffic_signals", traffic.update_signal_status),
}


@pytest.mark.parametrize("name", WRITERS)
def test_written_versions_hold_the_job_result(spark, sf0001, scratch, name):
    write, table, job = WRITERS[name]
    assert write(spark, sf0001, scratch) == 1
    want = job(spark, sf0001)
    got = bag(read_snapshot(spark, scratch, table).select(*want.columns).collect())
    assert got == bag(want.collect())


def test_freed_and_repaired_rooms(spark, sf0001, scratch):
    checkouts, repaired = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    bookings.publish_checkouts(spark, sf0001, checkouts)
    rooms = {b["id"]: b["room_id"] for b in models.load(sf0001, "bookings")}
    freed = {rooms[r["booking_id"]] for r in bookings.hotel_checkout_events(spark, sf0001).filter("error IS NULL").collect()}
    stored = {r["id"]: r["is_available"] for r in models.load(sf0001, "rooms")}
    assert {r["id"]: r["is_available"] for r in read_snapshot(spark, checkouts, "rooms").collect()} == {i: a or i in freed for i, a in stored.items()}
    stays.publish_room_availability(spark, sf0001, repaired)
    taken = {b["room_id"] for b in models.load(sf0001, "bookings") if b["status"] == "CHECKED_IN"}
    assert {r["id"]: r["is_available"] for r in read_snapshot(spark, repaired, "rooms").collect()} == {i: i not in taken for i in stored}


def test_recorded_violations_are_parted(spark, sf0001, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    traffic.write_recorded_violations(spark, sf0001, good, bad)
    rows = traffic.record_violations(spark, sf0001)
    assert bag(spark.read.parquet(good).collect()) == bag(rows.filter("error IS NULL").drop("error").collect())
    assert bag(spark.read.parquet(bad).collect()) == bag(rows.filter("error IS NOT NULL").collect())
