"""Plain one-at-a-time Python models of the ordered jobs, for comparison.

They read the small test tables into memory and apply requests in log order,
exactly as the services would, with no attempt at scale.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb

from staydesk.sources.requests import ROUTES


def load(base: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_json(text):
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def is_str(v) -> bool:
    return isinstance(v, str)


def route_of(method: str, path: str) -> str:
    return method + " " + re.sub(r"/[0-9]+(?=/|$)", "/{id}", path)


def path_id(path: str):
    m = re.search(r"/([0-9]+)(/|$)", path)
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**63 else None


def decode_request(r: dict) -> dict:
    """Route, path id, error and fields of one request, following the route table."""
    route = route_of(r["method"], r["path"])
    out = {"req_id": r["req_id"], "received_at": r["received_at"], "app": r["app"], "route": route,
           "path_id": path_id(r["path"]), "error": None, "fields": {}}
    spec = ROUTES.get((r["app"], route), ())
    if not spec:
        return out
    body = parse_json(r["body"])
    if not isinstance(body, dict):
        out["error"] = "Invalid JSON"
        return out
    for f in spec:
        v = body.get(f.name)
        good = is_int(v) if f.kind == "int" else is_str(v)
        if not good and not (not f.required and v is None):
            out["error"] = f"Missing or invalid field: {f.name}"
            out["fields"] = {}
            return out
        out["fields"][f.column] = v if good else None
    return out


def requests_of(base: str, app: str, route: str, valid_only: bool = True) -> list[dict]:
    rs = sorted(load(base, "api_requests"), key=lambda r: r["req_id"])
    out = [decode_request(r) for r in rs]
    out = [d for d in out if d["app"] == app and d["route"] == route]
    return [d for d in out if d["error"] is None] if valid_only else out


_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def parse_ts(text):
    if text is None or not _TS.match(text):
        return None
    head, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int((frac + "000000")[:6])) if frac else t


def replay_guests(base: str) -> dict[int, dict]:
    guests = {g["id"]: dict(g) for g in load(base, "guests")}
    referenced = {b["guest_id"] for b in load(base, "bookings")}
    events = []
    for kind, route in (("c", "POST /api/guests"), ("u", "PUT /api/guests/{id}"), ("d", "DELETE /api/guests/{id}")):
        for d in requests_of(base, "hotel", route):
            events.append((d["req_id"], kind, d))
    for _, kind, d in sorted(events, key=lambda e: e[0]):
        f = d["fields"]
        if kind == "c":
            new_id = (max(guests) if guests else 0) + 1
            guests[new_id] = {"id": new_id, "full_name": f["full_name"], "email": f["email"], "phone": f["phone"],
                              "address": None, "id_proof_path": f["id_proof"], "created_at": d["received_at"], "updated_at": None}
        elif kind == "u":
            g = guests.get(d["path_id"])
            if g is not None:
                g["full_name"], g["phone"] = f["full_name"], f["phone"]
        else:
            if d["path_id"] in guests and d["path_id"] not in referenced:
                del guests[d["path_id"]]
    return guests


def replay_bookings(base: str):
    bookings = {b["id"]: dict(b) for b in load(base, "bookings")}
    rooms = {r["id"]: dict(r) for r in load(base, "rooms")}
    guest_ids = {g["id"] for g in load(base, "guests")}
    events = []
    for d in requests_of(base, "hotel", "POST /api/bookings"):
        f = d["fields"]
        ci, co = parse_ts(f["check_in_text"]), parse_ts(f["check_out_text"])
        if ci is not None and co is not None:
            events.append((d["req_id"], "a", d, ci, co))
    for d in requests_of(base, "hotel", "PUT /api/bookings/{id}"):
        f = d["fields"]
        ci, co = parse_ts(f["check_in_text"]), parse_ts(f["check_out_text"])
        if ci is not None and co is not None and d["path_id"] is not None:
            events.append((d["req_id"], "r", d, ci, co))
    for d in requests_of(base, "hotel", "POST /api/kafka/checkout"):
        events.append((d["req_id"], "c", d, None, None))
    outcomes = {}
    for req_id, kind, d, ci, co in sorted(events, key=lambda e: e[0]):
        f = d["fields"]
        if kind == "a":
            room = rooms.get(f["room_id"])
            if room is None:
                outcomes[req_id] = "Room not found"
            elif not room["is_available"]:
                outcomes[req_id] = "Room is not available for booking"
            elif f["guest_id"] not in guest_ids:
                outcomes[req_id] = "Guest not found"
            else:
                new_id = max(bookings) + 1
                bookings[new_id] = {"id": new_id, "guest_id": f["guest_id"], "room_id": f["room_id"], "check_in": ci,
                                    "check_out": co, "status": "CHECKED_IN", "created_at": d["received_at"], "updated_at": None}
                room["is_available"] = False
                outcomes[req_id] = None
        elif kind == "r":
            b = bookings.get(d["path_id"])
            if b is not None:
                b.update(guest_id=f["guest_id"], room_id=f["room_id"], check_in=ci, check_out=co, status=f["status"],
                         created_at=None, updated_at=None)
        else:
            b = bookings.get(f["booking_id"])
            if b is not None and b["guest_id"] in guest_ids:
                b["status"], b["updated_at"] = "CHECKED_OUT", d["received_at"]
                room = rooms.get(b["room_id"])
                if room is not None:
                    room["is_available"], room["updated_at"] = True, d["received_at"]
    return bookings, rooms, outcomes


def hotel_event(value):
    """Decoded hotel event or None, by the strict rules."""
    v = parse_json(value)
    if not isinstance(v, dict) or v.get("event") not in ("CHECK_IN", "CHECK_OUT"):
        return None
    guest = v.get("guest") if isinstance(v.get("guest"), dict) else {}
    room = v.get("room") if isinstance(v.get("room"), dict) else {}
    if not is_str(guest.get("id")):
        return None
    if v["event"] == "CHECK_IN":
        if not (is_str(guest.get("email")) and is_str(room.get("roomNumber"))):
            return None
        return ("CHECK_IN", guest["id"], guest["email"], room["roomNumber"])
    return ("CHECK_OUT", guest["id"], None, None)


def distinct_topic(base: str, topic: str) -> list[dict]:
    seen = {}
    for r in load(base, "topic_records"):
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return list(seen.values())
