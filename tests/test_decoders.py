"""Decoders and message jobs against plain Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from staydesk.plans import bookings, messages, quality, requests, stays, traffic, visitors
from tests import models
from tests.compare import bag, diff


def _visitor_event(value):
    v = models.parse_json(value)
    if not isinstance(v, dict) or v.get("event") not in ("VISITOR_CHECK_IN", "VISITOR_CHECK_OUT"):
        return None
    vis = v.get("visitor")
    if not isinstance(vis, dict):
        return None
    host = v.get("host") if isinstance(v.get("host"), dict) else {}

    def s(d, k):
        return d[k] if models.is_str(d.get(k)) else ""

    def i(d, k):
        return d[k] if models.is_int(d.get(k)) else None

    return (v["event"], i(vis, "id"), s(vis, "fullName"), s(vis, "email"), s(vis, "purpose"), i(host, "id"), s(host, "name"), s(host, "email"))


def _person(value):
    v = models.parse_json(value)
    if not isinstance(v, dict):
        return None
    sno = v.get("sno")
    if not (models.is_int(sno) and -(2**31) <= sno < 2**31 and models.is_str(v.get("name")) and models.is_str(v.get("city"))):
        return None
    return (sno, v["name"], v["city"])


def test_decode_visitor_events(spark, sf001):
    exp = []
    for r in models.distinct_topic(sf001, "visitor_notifications"):
        e = _visitor_event(r["value"])
        if e is not None:
            exp.append((r["partition"], r["offset"], r["ts"], *e))
    got = bag(messages.decode_visitor_events(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def test_decode_people_and_number_checks(spark, sf001):
    recs = models.distinct_topic(sf001, "people-topic")
    exp = [(r["partition"], r["offset"], *p) for r in recs if (p := _person(r["value"])) is not None]
    got = bag(messages.decode_people(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))
    doubled = []
    for r in recs:
        v = models.parse_json(r["value"])
        if isinstance(v, dict) and models.is_int(v.get("sno")):
            doubled.append((r["partition"], r["offset"], 2 * v["sno"]))
    got = bag(messages.select_integer_sno(spark, sf001).collect())
    assert got == bag(doubled), diff(got, bag(doubled))


def test_dead_letters_cover_every_invalid_record(spark, sf001):
    exp = []
    for t in ("hotel_notifications", "visitor_notifications", "people-topic"):
        for r in models.distinct_topic(sf001, t):
            v = models.parse_json(r["value"])
            if not isinstance(v, dict):
                reason = "invalid json"
            elif t != "people-topic" and v.get("event") not in (
                ("CHECK_IN", "CHECK_OUT") if t == "hotel_notifications" else ("VISITOR_CHECK_IN", "VISITOR_CHECK_OUT")
            ):
                reason = "unknown event type"
            elif t == "hotel_notifications":
                reason = None if models.hotel_event(r["value"]) else "invalid fields"
            elif t == "visitor_notifications":
                reason = None if _visitor_event(r["value"]) else "invalid fields"
            else:
                reason = None if _person(r["value"]) else "invalid fields"
            if reason:
                exp.append((t, r["partition"], r["offset"], r["ts"], r["value"], reason))
    got = bag(messages.topic_dead_letters(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def test_checkin_payloads_round_trip(spark, sf001):
    guests = {g["id"]: g for g in models.load(sf001, "guests")}
    rooms = {r["id"]: r for r in models.load(sf001, "rooms")}
    bk = {b["id"]: b for b in models.load(sf001, "bookings")}
    exp = []
    for d in models.requests_of(sf001, "hotel", "POST /api/kafka/booking"):
        b = bk.get(d["fields"]["booking_id"])
        if b is None:
            exp.append((d["req_id"], d["fields"]["booking_id"], None, "Booking not found"))
        elif b["guest_id"] not in guests:
            exp.append((d["req_id"], b["id"], None, "Guest not found"))
        elif b["room_id"] not in rooms:
            exp.append((d["req_id"], b["id"], None, "Room not found"))
        else:
            payload = {"event": "CHECK_IN", "guest": {"id": str(b["guest_id"]), "email": guests[b["guest_id"]]["email"]},
                       "room": {"roomNumber": rooms[b["room_id"]]["room_number"]}}
            exp.append((d["req_id"], b["id"], payload, None))
    got = [(r.req_id, r.booking_id, json.loads(r.payload) if r.payload else None, r.error)
           for r in bookings.hotel_checkin_events(spark, sf001).collect()]
    key = lambda x: x[0]
    assert sorted(got, key=key) == sorted(exp, key=key)
    for r in bookings.hotel_checkin_events(spark, sf001).filter("payload is not null").limit(50).collect():
        assert r.payload == json.dumps(json.loads(r.payload), separators=(",", ":"), ensure_ascii=False)


def test_validate_logins(spark, sf001):
    exp = []
    for r in models.load(sf001, "api_requests"):
        if r["method"] != "POST" or r["path"] != "/api/auth/login":
            continue
        v = models.parse_json(r["body"])
        if not (isinstance(v, dict) and models.is_str(v.get("username")) and models.is_str(v.get("password"))):
            exp.append((r["req_id"], None, "Invalid request"))
        elif v["username"] == "":
            exp.append((r["req_id"], "", "Username missing"))
        elif v["password"] == "":
            exp.append((r["req_id"], v["username"], "Password missing"))
        else:
            exp.append((r["req_id"], v["username"], None))
    got = bag(requests.validate_logins(spark, sf001).collect())
    assert got == bag(exp), diff(got, bag(exp))


def _db_text(ts):
    if ts is None:
        return None
    s = ts.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0")
    return s + "0" if s.endswith(".") else s


def test_export_json_matches_rows(spark, sf001):
    rows = {(r.table_name, r.id): json.loads(r.json) for r in requests.export_json(spark, sf001).collect()}
    for g in models.load(sf001, "guests")[:200]:
        j = rows[("guests", g["id"])]
        assert j.get("fullName") == g["full_name"] and j.get("email") == g["email"]
        assert j.get("createdAt") == _db_text(g["created_at"])
        assert ("address" in j) == (g["address"] is not None)
    for c in models.load(sf001, "room_categories"):
        assert round(rows[("room_categories", c["id"])]["pricePerNight"], 2) == float(c["price_per_night"])


def test_serve_lookups(spark, sf001):
    guests = {g["id"] for g in models.load(sf001, "guests")}
    bk = {b["id"] for b in models.load(sf001, "bookings")}
    got = {r.req_id: r for r in requests.serve_lookups(spark, sf001).collect()}
    n = 0
    for route, entity, ids in (("GET /api/guests/{id}", "Guest", guests), ("GET /api/bookings/{id}", "Booking", bk)):
        for d in models.requests_of(sf001, "hotel", route, valid_only=False):
            r = got[d["req_id"]]
            n += 1
            assert r.entity == entity and r.entity_id == d["path_id"]
            assert r.found == (d["path_id"] in ids)
            assert (r.error is None) == r.found and (r.row_json is None) == (not r.found)
    assert n == len(got)


def test_request_retries_equal_pairwise_check(spark, sf001):
    reqs = models.load(sf001, "api_requests")
    groups = defaultdict(list)
    for r in reqs:
        groups[(r["app"], r["method"], r["path"], r["body"])].append(r)
    retry = set()
    for rs in groups.values():
        for a in rs:
            for b in rs:
                gap = (b["received_at"] - a["received_at"]).total_seconds()
                if a["req_id"] < b["req_id"] and 0 <= gap <= 60:
                    retry.add(b["req_id"])
    got = requests.retry_flags(models_df(spark, sf001))
    assert {r.req_id for r in got.collect() if r.retry} == retry


def models_df(spark, base):
    from staydesk.sources.tables import read_table

    return read_table(spark, base, "api_requests")


def test_approximate_aggregates_within_bounds(spark, sf001):
    bk = models.load(sf001, "bookings")
    per_day = defaultdict(set)
    for b in bk:
        per_day[b["check_in"].date()].add(b["guest_id"])
    got = {r.day: r.distinct_guests for r in stays.approx_distinct_guests_by_day(spark, sf001).collect()}
    errs = [abs(got[d] - len(s)) / len(s) for d, s in per_day.items()]
    assert max(errs) <= 0.05 and sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)
    top = {r.signal_id: r.estimated_count for r in traffic.approx_top_signals(spark, sf001).collect()}
    true = Counter(v["signal_id"] for v in models.load(sf001, "violations") if v["signal_id"] is not None)
    n = len(models.load(sf001, "violations"))
    kth = sorted(true.values(), reverse=True)[19]
    for sid, est in top.items():
        assert true[sid] <= est <= true[sid] + 0.001 * n
    assert all(sid in top for sid, c in true.items() if c > kth + 0.001 * n)


def test_identity_clusters_equal_union_find(spark, sf001):
    import re

    gs = models.load(sf001, "guests")
    parent = {g["id"]: g["id"] for g in gs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for g in gs:
        by_key["e:" + g["email"].strip().lower()].append(g["id"])
        digits = re.sub(r"[^0-9]", "", g["phone"] or "")
        if digits:
            by_key["p:" + digits].append(g["id"])
    for ids in by_key.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for g in gs:
        comps[find(g["id"])].append(g["id"])
    exp = bag([(i, min(m), len(m)) for m in comps.values() for i in m])
    got = bag(quality.guest_identity_clusters(spark, sf001).collect())
    assert got == exp, diff(got, exp)


def test_visitor_checkin_payloads(spark, sf001):
    vis = {v["id"]: v for v in models.load(sf001, "visitors")}
    emp = {e["id"]: e for e in models.load(sf001, "employees")}
    for r in visitors.visitor_checkin_events(spark, sf001).collect():
        v = vis.get(r.visitor_id)
        if v is None:
            assert r.error == "Visitor not found"
        elif v["host_employee_id"] is None:
            assert r.error == "hostEmployeeId not provided"
        elif v["host_employee_id"] not in emp:
            assert r.error == "Host employee not found"
        else:
            p = json.loads(r.payload)
            e = emp[v["host_employee_id"]]
            assert p == {"event": "VISITOR_CHECK_IN",
                         "visitor": {"id": v["id"], "fullName": v["full_name"], "email": v["email"], "phone": v["phone"],
                                     "purpose": v["purpose"], "idProof": v["id_proof"]},
                         "host": {"id": e["id"], "name": e["full_name"], "email": e["email"], "departmentId": e["department_id"]}}


def test_next_daily_slot_and_timestamps(spark, sf001):
    for r in messages.next_daily_slot(spark, sf001).collect():
        assert r.slot > r.ts and r.slot - r.ts <= dt.timedelta(days=1) and r.slot.hour == 8 and r.slot.minute == 0
        assert r.wait_seconds == int((r.slot - r.ts).total_seconds())
    for r in requests.normalize_timestamps(spark, sf001).collect():
        assert r.parsed == models.parse_ts(r.check_in_text) or (r.parsed and "-" in r.check_in_text)
        assert r.rendered == _db_text(r.parsed)


def test_stay_quantiles_within_rank_bound(spark, sf001):
    rooms = {r["id"]: r["category_id"] for r in models.load(sf001, "rooms")}
    per_cat = defaultdict(list)
    for b in models.load(sf001, "bookings"):
        n = max((b["check_out"].date() - b["check_in"].date()).days, 0)
        if n > 0 and b["room_id"] in rooms:
            per_cat[rooms[b["room_id"]]].append(n)
    got = {r.category_id: (r.p50, r.p90, r.p99) for r in stays.approx_stay_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_cat)
    for cat, values in per_cat.items():
        values.sort()
        n = len(values)
        for q, x in zip((0.5, 0.9, 0.99), got[cat]):
            lo = sum(v < x for v in values)
            hi = sum(v <= x for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q, x)
