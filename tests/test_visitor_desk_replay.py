"""The visitor desk's whole log at once, against applying it one request at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from staydesk.plans import visitors
from staydesk.session import read_snapshot
from staydesk.sources.tables import Tables
from tests import models
from tests.compare import bag, diff
from tests.test_booking_replay import write_tables

START = dt.datetime(2025, 4, 1, 9)


def desk_by_loop(base):
    """(visit log, visitor ids, outcomes) after each request in turn."""
    people = {v["id"] for v in models.load(base, "visitors")}
    visits = {v["id"]: v for v in models.load(base, "visit_logs")}
    hosts = {e["id"] for e in models.load(base, "employees")}
    top, top_visit, outcomes = max(people, default=0), max(visits, default=0), []
    # An optional field of another type counts as absent, so only the required ones can spoil a registration.
    log = [(d["req_id"], kind, d) for kind, route in (("register", "POST /api/visitors"), ("check out", "POST /api/kafka/checkout"), ("delete", "DELETE /api/visitors/{id}")) for d in models.requests_of(base, "visitor", route, valid_only=False)]
    bodies = {r["req_id"]: r["body"] for r in models.load(base, "api_requests")}
    by_visitor = {}
    for v in visits.values():
        by_visitor.setdefault(v["visitor_id"], []).append(v)
    for req, kind, d in sorted(log, key=lambda e: e[:2]):
        if kind == "register":
            body = models.parse_json(bodies[req])
            if not isinstance(body, dict) or not all(models.is_str(body.get(f)) for f in ("fullName", "email", "phone")):
                continue
            host = body.get("hostEmployeeId")
            host = host if models.is_int(host) and abs(host) < 1 << 63 else None
            if host is not None and host not in hosts:
                outcomes.append((req, kind, None, "Host employee not found"))
                continue
            top += 1
            people.add(top)
            outcomes.append((req, kind, top, "registered"))
            if host is not None:
                top_visit += 1
                visits[top_visit] = {"id": top_visit, "visitor_id": top, "host_employee_id": host, "check_in": d["received_at"], "check_out": None}
                by_visitor.setdefault(top, []).append(visits[top_visit])
        elif kind == "check out":
            if d["error"] is not None:
                continue
            v = d["fields"]["visitor_id"]
            own = [x for x in by_visitor.get(v, ()) if x["check_out"] is None]
            if v in people and own:
                min(own, key=lambda x: x["id"])["check_out"] = d["received_at"]
            outcomes.append((req, kind, v, "Visitor not found" if v not in people else "closed" if own else "No active visit found for this visitor"))
        else:
            v = d["path_id"]
            referenced = v in by_visitor
            outcomes.append((req, kind, v, "not found" if v not in people else "referenced" if referenced else "deleted"))
            if v in people and not referenced:
                people.discard(v)
    return bag(tuple(v[c] for c in visitors.VISIT_COLUMNS) for v in visits.values()), people, bag(outcomes)


def made_up_desk(rng, n):
    """A log in which later requests often name visitors that earlier ones brought or removed."""
    log, top = [], 6
    for i in range(n):
        kind, who = rng.random(), rng.randint(max(1, top - 8), top + 2)
        row = {"req_id": i, "received_at": START + dt.timedelta(minutes=i), "app": "visitor"}
        if kind < 0.35:
            body = {"fullName": "Made Up", "email": "a@example.org", "phone": "1", "hostEmployeeId": rng.choice([None, 1, 2, 9, "1"])}
            log.append(row | {"method": "POST", "path": "/api/visitors", "body": json.dumps(body)})
            top += 1
        elif kind < 0.75:
            log.append(row | {"method": "POST", "path": "/api/kafka/checkout", "body": json.dumps({"visitorId": who})})
        else:
            log.append(row | {"method": "DELETE", "path": f"/api/visitors/{who}", "body": None})
    return {
        "api_requests": log,
        "employees": [{"id": i} for i in (1, 2)],
        "visitors": [{"id": i} for i in range(1, 7)],
        # Some visits name visitors who come only later.
        "visit_logs": [{"id": i, "visitor_id": rng.choice([1, 1, 2, 3, 9, 12, 400]), "host_employee_id": 1, "check_in": START, "check_out": rng.choice([None, None, START])} for i in range(1, 25)],
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_logs(spark, sf0001, scratch, seed):
    write_tables(sf0001, scratch, **made_up_desk(random.Random(seed), 300))
    t = Tables(spark, scratch)
    visits, people, outcomes = visitors.replay_desk(t.visitors, t.visit_logs, t.employees, t.api_requests)
    want_visits, want_people, want_outcomes = desk_by_loop(scratch)
    assert bag(outcomes.collect()) == want_outcomes, diff(bag(outcomes.collect()), want_outcomes)
    assert bag(visits.collect()) == want_visits, diff(bag(visits.collect()), want_visits)
    assert {r["id"] for r in people.collect()} == want_people


def test_the_request_log(spark, sf001):
    got, (want, _, _) = bag(visitors.visitor_desk_replay(spark, sf001).collect()), desk_by_loop(sf001)
    assert got == want, diff(got, want)


def test_goes_on_after_a_stop(spark, sf0001, scratch):
    whole, half, root = (os.path.join(scratch, x) for x in ("whole", "half", "root"))
    os.makedirs(whole)
    os.makedirs(half)
    tables = made_up_desk(random.Random(5), 200)
    write_tables(sf0001, whole, **tables)
    write_tables(sf0001, half, **tables | {"api_requests": tables["api_requests"][:90]})
    for folder in (half, whole, whole):
        visitors.publish_desk_replay(spark, folder, root)
    want_visits, want_people, _ = desk_by_loop(whole)
    got = bag(read_snapshot(spark, root, "visit_logs").collect())
    assert got == want_visits, diff(got, want_visits)
    assert {r["id"] for r in read_snapshot(spark, root, "visitors").select(F.col("id")).collect()} == want_people
