"""Daily headcounts and free rooms against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from staydesk.operators import intervals
from staydesk.operators.intervals import first_free_slot
from staydesk.plans import bookings, visitors
from tests import models
from tests.compare import bag, diff

MINUTE = dt.timedelta(minutes=1)
DAY = dt.datetime(2025, 3, 1)


def headcounts_by_minute(visits, first, last):
    """Each day's peak from looking at every minute; times of the visits must be whole minutes."""
    real = [(v, a, b) for v, a, b in visits if b is None or b > a]
    out = []
    for d in range((last - first).days):
        day = first + dt.timedelta(days=d)
        if not any(a.date() == day.date() for _, a, _ in real):
            continue
        counts = [(len({v for v, a, b in real if a <= t and (b is None or b > t)}), t) for t in (day + m * MINUTE for m in range(1440))]
        peak = max(n for n, _ in counts)
        out.append((day.date(), peak, next(t for n, t in counts if n == peak)))
    return bag(out)


def test_headcounts_equal_a_look_at_every_minute(spark):
    rng = random.Random(4)
    visits = [(7, DAY + i * 3 * MINUTE, DAY + (i * 3 + rng.choice([2, 3, 9])) * MINUTE) for i in range(200)]  # one visitor, over and over
    for v in range(60):
        a = DAY + rng.randint(0, 5 * 1440) * MINUTE
        visits.append((rng.randint(1, 40), a, rng.choice([None, a, a - MINUTE, a + rng.randint(1, 4000) * MINUTE, a + rng.randint(1, 90) * MINUTE])))
    rows = spark.createDataFrame(visits, "visitor_id long, check_in timestamp_ntz, check_out timestamp_ntz").repartition(3)
    got, want = bag(visitors.peak_headcounts(rows).collect()), headcounts_by_minute(visits, DAY, DAY + dt.timedelta(days=8))
    assert got == want, diff(got, want)


def test_headcounts_of_the_visit_log(spark, sf001):
    visits = [(v["visitor_id"], v["check_in"], v["check_out"]) for v in models.load(sf001, "visit_logs") if v["check_out"] is None or v["check_out"] > v["check_in"]]
    steps = {}
    for i, (_, a, b) in enumerate(visits):
        steps.setdefault(a, []).append((i, True))
        if b is not None:
            steps.setdefault(b, []).append((i, False))
    days = {a.date() for _, a, _ in visits}
    for d in days:
        steps.setdefault(dt.datetime.combine(d, dt.time()), [])
    open_visits, best = {}, {}
    for t in sorted(steps):
        for i, comes in steps[t]:
            own = open_visits.setdefault(visits[i][0], set())
            own.add(i) if comes else own.discard(i)
            if not own:
                del open_visits[visits[i][0]]
        if t.date() in days and len(open_visits) > best.get(t.date(), (-1,))[0]:
            best[t.date()] = (len(open_visits), t)
    got, want = bag(visitors.peak_visitors_by_day(spark, sf001).collect()), bag((d, *b) for d, b in best.items())
    assert got == want, diff(got, want)


def suggestions_by_loop(requests, rooms, stays):
    category = {r: c for r, c in rooms}
    out = []
    for req, room, a, b in requests:
        if room in category and b > a:
            free = [r for r in sorted(category) if category[r] == category[room] and not any(s == r and x < b and a < y and x < y for s, x, y in stays)]
            out.append((req, room, room if room in free else min(free, default=None)))
    return bag(out)


def test_suggested_rooms_equal_a_loop(spark):
    rng = random.Random(9)
    day = lambda n: DAY + dt.timedelta(days=n)
    rooms = [(i * 3, 1) for i in range(90)] + [(1000, 2), (1001, 2), (1002, 3)]
    stays = [(r, day(0), day(30)) for r, c in rooms[:80] if r != 30]  # most of category 1 is booked out
    stays += [(rng.choice(rooms)[0], day(a := rng.randint(0, 40)), day(a + rng.randint(-1, 6))) for _ in range(200)]
    stays += [(1000, day(3), dt.datetime(9999, 1, 1)), (1001, day(5), day(6)), (1002, day(1), day(2)), (None, day(1), day(2)), (4, day(1), day(9))]
    requests = [(i, rng.choice([*(r for r, _ in rooms), 1000, 1001, 5]), day(a := rng.randint(0, 40)), day(a + rng.randint(0, 5))) for i in range(150)]
    requests += [(500, 1002, day(2), day(3)), (501, 1002, day(0), day(9)), (502, 1000, day(4), dt.datetime(9999, 12, 31))]
    got = bookings.free_room_suggestions(
        spark.createDataFrame(requests, "req_id long, room_id long, check_in timestamp_ntz, check_out timestamp_ntz"),
        spark.createDataFrame(rooms, "id long, category_id long"),
        spark.createDataFrame(stays, "room_id long, check_in timestamp_ntz, check_out timestamp_ntz"),
    )
    got, want = bag(got.collect()), suggestions_by_loop(requests, rooms, stays)
    assert got == want, diff(got, want)
    assert any(r[2] is None for r in want) and any(r[2] not in (None, r[1]) and r[2] > 8 * 3 for r in want)


def test_suggested_rooms_of_the_request_log(spark, sf001):
    requests = []
    for d in models.requests_of(sf001, "hotel", "POST /api/bookings"):
        a, b = (models.parse_ts(d["fields"][c]) for c in ("check_in_text", "check_out_text"))
        if a is not None and b is not None:
            requests.append((d["req_id"], d["fields"]["room_id"], a, b))
    rooms = [(r["id"], r["category_id"]) for r in models.load(sf001, "rooms")]
    stays = {}
    for b in models.load(sf001, "bookings"):
        stays.setdefault(b["room_id"], []).append((b["check_in"], b["check_out"]))
    category, out = dict(rooms), []
    for req, room, a, b in requests:
        if room in category and b > a:
            free = lambda r: not any(x < b and a < y and x < y for x, y in stays.get(r, ()))
            out.append((req, room, room if free(room) else next((r for r in sorted(category) if category[r] == category[room] and free(r)), None)))
    got, want = bag(bookings.suggest_free_rooms(spark, sf001).collect()), bag(out)
    assert got == want, diff(got, want)


def test_nothing_asked_and_no_slots(spark):
    asked = spark.createDataFrame([], "req_id long, category_id long, a timestamp_ntz, b timestamp_ntz")
    slots, spans = spark.createDataFrame([(1, 1)], "room_id long, category_id long"), spark.createDataFrame([], "room_id long, a timestamp_ntz, b timestamp_ntz")
    names = {"group": "category_id", "slot": "room_id", "ask_id": "req_id", "start": "a", "end": "b"}
    assert first_free_slot(asked, slots, spans, **names).count() == 0
    assert first_free_slot(asked, slots.limit(0), spans, **names).count() == 0


def test_a_full_house_is_searched_without_meeting_each_slot(spark, monkeypatch):
    day = lambda n: DAY + dt.timedelta(days=n)
    slots = [(i, 1) for i in range(1200)]
    spans = [(i, day(0), day(20)) for i in range(1200) if i != 1130] + [(1130, day(3), day(4)), (1130, day(3), day(5)), (1130, day(8), day(7))]
    asked = [(i, 1, day(a := i % 9), day(a + 1 + i % 3)) for i in range(200)] + [(200, None, day(1), day(2)), (201, 1, day(19), day(21)), (202, 1, day(20), day(21))]
    scanned = []

    def counting(scan):
        def run(df, *args, **kwargs):
            scanned.append(df.count())
            return scan(df, *args, **kwargs)

        return run

    for name in ("keyed_prefix_sums", "keyed_running_max", "keyed_running_maxes"):
        if hasattr(intervals, name):
            monkeypatch.setattr(intervals, name, counting(getattr(intervals, name)))
    got = first_free_slot(
        spark.createDataFrame(asked, "req_id long, category_id long, a timestamp_ntz, b timestamp_ntz"),
        spark.createDataFrame(slots, "room_id long, category_id long"),
        spark.createDataFrame(spans, "room_id long, a timestamp_ntz, b timestamp_ntz"),
        group="category_id", slot="room_id", ask_id="req_id", start="a", end="b",
    )
    want = [(i, 1130) for i, c, a, b in asked[:202] if c and (b <= day(3) or a >= day(5))] + [(202, 0)]
    assert bag(got.collect()) == bag(want)
    assert sum(scanned) < 10 * (len(asked) + len(slots) + len(spans))
