"""The booking replay on rooms where guests come and go, against the one-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
import logging
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staydesk.plans import bookings
from staydesk.sources.tables import Tables
from tests import models
from tests.compare import bag, diff

START = dt.datetime(2025, 2, 1, 8)


def write_tables(like: str, folder: str, **rows: list[dict]) -> None:
    """Tables of these rows, typed as those in the folder ``like``; columns that a row leaves out are null."""
    for name, own in rows.items():
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        pq.write_table(pa.Table.from_pylist([{c: r.get(c) for c in schema.names} for r in own], schema), f"{folder}/{name}.parquet")


def request(req_id: int, method: str, path: str, body: dict) -> dict:
    return {"req_id": req_id, "received_at": START + dt.timedelta(minutes=req_id), "app": "hotel", "method": method, "path": path, "body": json.dumps(body)}


def stay(guest: int, room: int, **more) -> dict:
    return {"guestId": guest, "roomId": room, "checkIn": "2025-03-01 14:00:00", "checkOut": "2025-03-02 10:00:00", **more}


def hotel(log: list[dict]) -> dict[str, list[dict]]:
    now = {"created_at": START, "updated_at": START}
    return {
        "rooms": [{"id": i, "room_number": f"A{i}", "floor": 1, "category_id": 1, "is_available": i != 3, **now} for i in range(1, 6)],
        "guests": [{"id": i, "full_name": "Made Up", "email": "a@example.org", "phone": "1", **now} for i in range(1, 5)],
        "bookings": [{"id": 10, "guest_id": 1, "room_id": 3, "check_in": START, "check_out": START, "status": "CHECKED_IN", **now}],
        "api_requests": log,
    }


def replayed(spark, folder, caplog, **kw):
    """(final bookings, final rooms, passes)."""
    t = Tables(spark, folder)
    with caplog.at_level(logging.INFO, logger=bookings.__name__):
        b, r = bookings.replay_booking_history(t.bookings, t.rooms, t.guests, t.api_requests, **kw)
    passes = int(re.search(r"after (\d+) passes", caplog.messages[-1])[1])
    return bag(b.collect()), bag(r.select("id", "is_available", "updated_at").collect()), passes


def expected(folder):
    b, r, _ = models.replay_bookings(folder)
    return bag(tuple(x[c] for c in bookings.BOOKING_COLUMNS) for x in b.values()), bag((x["id"], x["is_available"], x["updated_at"]) for x in r.values())


def test_many_stays_of_one_room_take_no_more_passes(spark, sf0001, scratch, caplog):
    log = []
    for i in range(50):
        log += [request(3 * i, "POST", "/api/bookings", stay(1 + i % 4, 1)), request(3 * i + 1, "POST", "/api/bookings", stay(2, 1)), request(3 * i + 2, "POST", "/api/kafka/checkout", {"bookingId": 11 + i})]
    write_tables(sf0001, scratch, **hotel(log))
    b, r, passes = replayed(spark, scratch, caplog)
    want_b, want_r = expected(scratch)
    assert b == want_b, diff(b, want_b)
    assert r == want_r and sum(b.values()) == 51
    assert passes == 2


@pytest.mark.parametrize("window", [60, 1000])
def test_random_logs_equal_the_model(spark, sf0001, scratch, caplog, window):
    rng, log, top = random.Random(window), [], 10
    for i in range(240):
        kind = rng.random()
        if kind < 0.5:
            log.append(request(i, "POST", "/api/bookings", stay(rng.randint(1, 5), rng.randint(1, 6))))
            top += rng.random() < 0.5
        elif kind < 0.6:
            log.append(request(i, "PUT", f"/api/bookings/{rng.randint(9, top + 1)}", stay(rng.randint(1, 5), rng.randint(1, 6), status="CHECKED_IN")))
        else:
            log.append(request(i, "POST", "/api/kafka/checkout", {"bookingId": rng.randint(max(10, top - 6), top + 1)}))
    write_tables(sf0001, scratch, **hotel(log))
    b, r, passes = replayed(spark, scratch, caplog, window=window)
    want_b, want_r = expected(scratch)
    assert b == want_b, diff(b, want_b)
    assert r == want_r, diff(r, want_r)
    assert passes <= 2 + 240 // window
