"""Merged guests, signals at the time of a violation, and the masked request log, against plain loops."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from staydesk.functions.masking import mask_object
from staydesk.operators.prefix import keyed_running_max
from staydesk.plans import quality, requests, traffic
from staydesk.session import read_snapshot
from staydesk.sources.tables import Tables


def persons_by_loop(guests):
    """The smallest id of each guest's person."""
    label = {g.id: g.id for g in guests}
    holders = defaultdict(list)
    for g in guests:
        digits = "".join(c for c in g.phone or "" if c in "0123456789")
        for key in (("e", (g.email or "").strip().lower()), ("p", digits)):
            if key[1]:
                holders[key].append(g.id)
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            low = min(label[i] for i in ids)
            for i in ids:
                changed |= label[i] != low
                label[i] = low
    return label


def test_guests_merge_into_one_record_each(spark, sf001, scratch):
    t = Tables(spark, sf001)
    guests, bookings = t.guests.collect(), t.bookings.collect()
    label = persons_by_loop(guests)
    stays = Counter(label.get(b.guest_id) for b in bookings)
    want = {}
    for g in sorted(guests, key=lambda g: g.id):
        row = want.setdefault(label[g.id], g.asDict() | {"records": 0, "bookings": stays[label[g.id]]})
        row["records"] += 1
        for c in ("address", "id_proof_path"):
            row[c] = g[c] if row[c] is None else row[c]
    got = {r.id: r.asDict() for r in quality.merge_duplicate_guests(spark, sf001).collect()}
    assert got == want and len(got) < len(guests)

    quality.publish_merged_guests(spark, sf001, scratch)
    after = {name: read_snapshot(spark, scratch, name) for name in ("guests", "bookings", "merged_guests")}
    assert {(r.id, r.kept_id) for r in after["merged_guests"].collect()} == {(i, k) for i, k in label.items() if i != k}
    assert Counter(after["bookings"].collect()) == Counter(type(b)(**(b.asDict() | {"guest_id": label.get(b.guest_id, b.guest_id)})) for b in bookings)
    again = quality.merged_guests(after["guests"], after["bookings"], quality.same_persons(after["guests"], blank_emails=False))
    assert {r.id: r.bookings for r in again.collect()} == {i: r["bookings"] for i, r in want.items()}


def test_blank_emails_link_nobody(spark):
    guests = spark.createDataFrame([(1, " ", "1"), (2, "", "2"), (3, "", "2")], "id long, email string, phone string")
    assert {tuple(r) for r in quality.same_persons(guests, blank_emails=False).collect()} == {(1, 1), (2, 2), (3, 2)}


def test_signal_status_at_each_violation(spark, sf001):
    t = Tables(spark, sf001)
    stored = {s.signal_id: s.status for s in t.traffic_signals.collect()}
    changes = defaultdict(list)
    for c in t.signal_changes.collect():
        changes[c.signal_id].append((c.seq, c.changed_at, c.status))
    want = Counter()
    for v in t.violations.collect():
        status = seq = None
        if v.timestamp is not None and v.signal_id in stored:
            seq, status = max(((s, status) for s, at, status in changes[v.signal_id] if at <= v.timestamp), key=lambda x: x[0], default=(None, stored[v.signal_id]))
        want[v.violation_id, v.signal_id, status, seq] += 1
    assert Counter(map(tuple, traffic.violation_signal_status(spark, sf001).collect())) == want


@pytest.mark.parametrize("block", [7, None])
def test_running_maximum(spark, block):
    rows = [(i, i % 3, (i * 37) % 101 if i % 4 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "o long, k long, v long")
    got = {r.o: r.top for r in keyed_running_max(df, ["k"], "o", df["v"], "top", block=block).collect()}
    assert got == {o: max((v for p, q, v in rows if q == k and p <= o and v is not None), default=None) for o, k, _ in rows}


def test_masked_objects_keep_their_fields():
    # Made-up body with values of every type.
    body = ' { "roomId" : 1.50, "email":"A@b.test", "x": "A@b.test","y":"a@b.test","password":"pw", "n":[1,{"a":"b"}],"t":true,"e":"","z":null, "password2":"\\u00e9"} '
    shown = mask_object(body, b"key", requests.OPEN_FIELDS, requests.HIDDEN_FIELDS)
    got = json.loads(shown)
    assert '"roomId":1.50' in shown and list(got) == list(json.loads(body))
    assert got["email"] == got["x"] != got["y"] and got["password"] == "***"
    assert (got["n"], got["t"], got["e"], got["z"]) == (0, 0, "", None)
    assert mask_object("{ }", b"", frozenset(), frozenset()) == "{}"
    assert mask_object(body, b"other", frozenset(), frozenset()) != shown


def test_masked_log_still_parses_alike(spark, sf001):
    log = Tables(spark, sf001).api_requests
    hidden = requests.masked_requests(log, b"key")
    assert hidden.schema == log.schema
    errors = lambda rows: Counter((r.req_id, r.route, r.error, r.guest_id) for r in requests.parsed_requests(rows).collect())
    assert errors(hidden) == errors(log)
    texts = lambda rows: {r.req_id: r.body for r in rows.collect()}
    before, after = texts(log), texts(hidden)
    assert len(set(before.values())) >= len(set(after.values())) > 100
    people = {json.loads(b)["email"] for b in before.values() if b and b.startswith('{"') and b.endswith("}") and '"email":"' in b and json.loads(b)["email"]}
    assert people and not any(p in (b or "") for b in after.values() for p in list(people)[:20])
