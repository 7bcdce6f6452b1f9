"""Bulk jobs against one-at-a-time models of the same request log."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from staydesk.plans import bookings, guests, messages, visitors
from tests import models
from tests.compare import bag, diff


def _rows(df, cols):
    return bag(df.select(*cols).collect())


def test_sync_guest_snapshot_equals_sequential_model(spark, sf001):
    want = models.replay_guests(sf001)
    cols = ["id", "full_name", "email", "phone", "address", "id_proof_path", "created_at", "updated_at"]
    got = _rows(guests.sync_guest_snapshot(spark, sf001), cols)
    exp = bag([tuple(g[c] for c in cols) for g in want.values()])
    assert got == exp, diff(got, exp)


def test_booking_history_replay_equals_sequential_model(spark, sf001):
    want, _, _ = models.replay_bookings(sf001)
    cols = ["id", "guest_id", "room_id", "check_in", "check_out", "status", "created_at", "updated_at"]
    got = _rows(bookings.booking_history_replay(spark, sf001), cols)
    exp = bag([tuple(b[c] for c in cols) for b in want.values()])
    assert got == exp, diff(got, exp)


def test_admissions_equal_model_without_checkouts(spark, sf001):
    rooms = {r["id"]: dict(r) for r in models.load(sf001, "rooms")}
    guest_ids = {g["id"] for g in models.load(sf001, "guests")}
    next_id = max(b["id"] for b in models.load(sf001, "bookings")) + 1
    exp = []
    for d in models.requests_of(sf001, "hotel", "POST /api/bookings"):
        f = d["fields"]
        ci, co = models.parse_ts(f["check_in_text"]), models.parse_ts(f["check_out_text"])
        if ci is None or co is None:
            continue
        room = rooms.get(f["room_id"])
        err = ("Room not found" if room is None else "Room is not available for booking" if not room["is_available"]
               else "Guest not found" if f["guest_id"] not in guest_ids else None)
        bid = None
        if err is None:
            room["is_available"] = False
            bid, next_id = next_id, next_id + 1
        exp.append((d["req_id"], bid, f["guest_id"], f["room_id"], ci, co, "CHECKED_IN" if err is None else None, err))
    got = bag(bookings.admit_bookings(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def test_delete_guests_outcomes(spark, sf001):
    ids = {g["id"] for g in models.load(sf001, "guests")}
    referenced = {b["guest_id"] for b in models.load(sf001, "bookings")}
    exp = []
    for d in models.requests_of(sf001, "hotel", "DELETE /api/guests/{id}"):
        gid = d["path_id"]
        if gid is None:
            continue
        if gid not in ids:
            exp.append((d["req_id"], gid, "not found", 0))
        elif gid in referenced:
            exp.append((d["req_id"], gid, "referenced", 0))
        else:
            ids.discard(gid)
            exp.append((d["req_id"], gid, "deleted", 1))
    got = bag(guests.delete_guests(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def test_visitor_checkouts_close_visits_in_order(spark, sf001):
    visitor_ids = {v["id"] for v in models.load(sf001, "visitors")}
    logs = {v["id"]: dict(v) for v in models.load(sf001, "visit_logs")}
    exp = []
    for d in models.requests_of(sf001, "visitor", "POST /api/kafka/checkout"):
        vid = d["fields"]["visitor_id"]
        if vid not in visitor_ids:
            exp.append((d["req_id"], vid, None, "Visitor not found"))
            continue
        open_ids = sorted(i for i, v in logs.items() if v["visitor_id"] == vid and v["check_out"] is None)
        if not open_ids:
            exp.append((d["req_id"], vid, None, "No active visit found for this visitor"))
            continue
        logs[open_ids[0]]["check_out"] = d["received_at"]
        exp.append((d["req_id"], vid, open_ids[0], None))
    got = bag(visitors.visitor_checkout_events(spark, sf001).select("req_id", "visitor_id", "visit_log_id", "error").collect())
    assert got == bag(exp), diff(got, bag(exp))
    closed = bag(visitors.close_visits(spark, sf001).collect())
    want = bag([(v["id"], v["visitor_id"], v["host_employee_id"], v["check_in"], v["check_out"]) for v in logs.values()])
    assert closed == want, diff(closed, want)


def test_decode_hotel_events_equals_python_decoder(spark, sf001):
    exp = []
    for r in models.distinct_topic(sf001, "hotel_notifications"):
        e = models.hotel_event(r["value"])
        if e is not None:
            exp.append((r["partition"], r["offset"], r["ts"], *e))
    got = bag(messages.decode_hotel_events(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def _hotel_events_in_order(base):
    evs = []
    for r in models.distinct_topic(base, "hotel_notifications"):
        e = models.hotel_event(r["value"])
        if e is not None:
            evs.append((r["ts"], r["partition"], r["offset"], *e))
    return sorted(evs)


def test_active_guests_equals_sequential_model(spark, sf001):
    state = {}
    for ts, _, _, ev, gid, email, room in _hotel_events_in_order(sf001):
        if ev == "CHECK_IN":
            state[gid] = (gid, email, room, ts)
        else:
            state.pop(gid, None)
    got = bag(messages.active_guests(spark, sf001).collect())
    assert got == bag(state.values()), diff(got, bag(state.values()))
    summary = messages.active_guest_summary(spark, sf001).first()
    assert summary.active_count == len(state)
    assert summary.guest_ids == ",".join(sorted(state))


def test_daily_menu_digest_equals_tick_by_tick_model(spark, sf001):
    import datetime as dt

    evs = _hotel_events_in_order(sf001)
    as_of = max(r["ts"] for r in models.load(sf001, "topic_records"))
    first = evs[0][0]
    tick = dt.datetime.combine(first.date(), dt.time(8))
    if tick <= first:
        tick += dt.timedelta(days=1)
    exp, state, i = [], {}, 0
    while tick <= as_of:
        while i < len(evs) and evs[i][0] < tick:
            _, _, _, ev, gid, email, room = evs[i]
            if ev == "CHECK_IN":
                state[gid] = (email, room)
            else:
                state.pop(gid, None)
            i += 1
        exp.extend((tick, gid, email, room) for gid, (email, room) in state.items())
        tick += dt.timedelta(days=1)
    got = bag(messages.daily_menu_digest(spark, sf001).select("tick", "guest_id", "recipient", "room_number").collect())
    assert got == bag(exp), diff(got, bag(exp))


def test_outbox_counts_add_up(spark, sf001):
    out = messages.outbox_delivery(spark, sf001)
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts["hotel"] == messages.hotel_notifications(spark, sf001).count()
    assert counts["visitor"] == messages.visitor_notifications(spark, sf001).count()
    assert counts["digest"] == messages.daily_menu_digest(spark, sf001).count()
    keys = ["source", "partition", "offset", "tick", "guest_id", "kind"]
    assert out.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_parse_api_requests_equals_python_decoder(spark, sf001):
    from staydesk.plans import requests

    got = {r.req_id: r for r in requests.parse_api_requests(spark, sf001).collect()}
    reqs = models.load(sf001, "api_requests")
    bad = []
    for r in reqs:
        d = models.decode_request(r)
        g = got[r["req_id"]]
        if (g.route, g.path_id, g.error) != (d["route"], d["path_id"], d["error"]):
            bad.append((r["req_id"], (g.route, g.path_id, g.error), (d["route"], d["path_id"], d["error"])))
            continue
        for col, v in d["fields"].items():
            if col.startswith("_"):
                continue
            if getattr(g, col) != v:
                bad.append((r["req_id"], col, getattr(g, col), v))
    assert not bad, bad[:5]
    assert len(got) == len(reqs)
    assert Counter(r.route for r in got.values())


def test_match_reports_and_tables_after_deletes(spark, sf001):
    guest_ids = {g["id"] for g in models.load(sf001, "guests")}
    exp = [(d["req_id"], d["path_id"], d["path_id"] in guest_ids) for d in models.requests_of(sf001, "hotel", "PUT /api/guests/{id}")
           if d["path_id"] is not None]
    assert bag(guests.update_guest_outcomes(spark, sf001).collect()) == bag(exp)
    booking_ids = {b["id"] for b in models.load(sf001, "bookings")}
    reps = bookings.replace_outcomes(spark, sf001).collect()
    assert reps and all(r.matched == (r.booking_id in booking_ids) for r in reps)
    deleted = {r.guest_id for r in guests.delete_guests(spark, sf001).collect() if r.outcome == "deleted"}
    left = {r.id for r in guests.guests_after_deletes(spark, sf001).collect()}
    assert left == guest_ids - deleted
    vdeleted = {r.visitor_id for r in visitors.delete_visitors(spark, sf001).collect() if r.outcome == "deleted"}
    vleft = {r.id for r in visitors.visitors_after_deletes(spark, sf001).collect()}
    assert vleft == {v["id"] for v in models.load(sf001, "visitors")} - vdeleted


def test_guest_log_reuses_ids_after_deleting_the_newest_guest(spark, scratch):
    """Made-up tables: a create, a delete of that newest guest, then more creates that
    must reuse its id (the table's maximum dropped), plus updates around them."""
    import datetime as dt
    import json
    import os

    from staydesk.sources.tables import SCHEMAS

    base = os.path.join(scratch, "tables")
    t0 = dt.datetime(2025, 1, 1)
    spark.createDataFrame(
        [(1, "Ana", "ana@example.test", "1", None, None, t0, None), (2, "Bo", "bo@example.test", "2", None, None, t0, None)],
        SCHEMAS["guests"],
    ).write.parquet(os.path.join(base, "guests.parquet"))
    spark.createDataFrame([(1, 1, 1, t0, t0, "CHECKED_IN", t0, None)], SCHEMAS["bookings"]).write.parquet(
        os.path.join(base, "bookings.parquet")
    )

    def create(name):
        return ("POST", "/api/guests", json.dumps({"name": name, "email": f"{name}@example.test", "phone": "5", "idProofPath": "/p"}))

    log = [
        create("Cy"),                                                     # id 3
        ("DELETE", "/api/guests/3", None),                                # max drops back to 2
        create("Di"),                                                     # id 3 again
        ("PUT", "/api/guests/3", json.dumps({"name": "Dee", "phone": "6"})),
        ("DELETE", "/api/guests/2", None),
        ("DELETE", "/api/guests/3", None),                                # max drops to 1
        create("Ed"),                                                     # id 2
        ("DELETE", "/api/guests/1", None),                                # referenced by a booking: refused
        create("Fay"),                                                    # id 3
        ("PUT", "/api/guests/9", json.dumps({"name": "Nobody", "phone": "0"})),
    ]
    rows = [(i + 1, t0 + dt.timedelta(minutes=i), "hotel", m, p, b) for i, (m, p, b) in enumerate(log)]
    spark.createDataFrame(rows, SCHEMAS["api_requests"]).write.parquet(os.path.join(base, "api_requests.parquet"))

    want = models.replay_guests(base)
    assert sorted(want) == [1, 2, 3]
    cols = ["id", "full_name", "email", "phone", "address", "id_proof_path", "created_at", "updated_at"]
    got = bag(guests.sync_guest_snapshot(spark, base).select(*cols).collect())
    exp = bag([tuple(g[c] for c in cols) for g in want.values()])
    assert got == exp, diff(got, exp)
