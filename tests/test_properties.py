"""Keyed bulk operators equal a one-at-a-time loop on random made-up change logs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staydesk.operators.keyed import first_request_outcomes, last_change, patch_by_key, upsert_by_key
from staydesk.operators.prefix import keyed_prefix_sums

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=6)
changes = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None]), st.booleans()), max_size=25)
table_keys = st.sets(keys, max_size=6)


@SETTINGS
@given(table_keys, changes)
def test_upsert_equals_loop(spark, existing, log):
    state = {k: f"v{k}" for k in existing}
    rows = []
    for seq, (k, v, gone) in enumerate(log):
        rows.append((seq, k, v, gone))
        if gone:
            state.pop(k, None)
        else:
            state[k] = v
    table = spark.createDataFrame([(k, f"v{k}") for k in existing], "k bigint, v string")
    ch = spark.createDataFrame(rows, "seq bigint, k bigint, v string, gone boolean")
    got = {r.k: r.v for r in upsert_by_key(table, ch, "k", "seq", "gone").collect()}
    assert got == state


@SETTINGS
@given(table_keys, changes)
def test_patch_of_last_change_equals_loop(spark, existing, log):
    state = {k: f"v{k}" for k in existing}
    rows = []
    for seq, (k, v, _) in enumerate(log):
        rows.append((seq, k, v))
        if k in state:
            state[k] = v
    table = spark.createDataFrame([(k, f"v{k}") for k in existing], "k bigint, v string")
    ch = spark.createDataFrame(rows, "seq bigint, k bigint, v string")
    last = last_change(ch, "k", "seq", ["v"])
    got = {r.k: r.v for r in patch_by_key(table, last, "k", "k", {"v": "v"}).collect()}
    assert got == state


@SETTINGS
@given(table_keys, st.sets(keys, max_size=4), st.lists(keys, max_size=20))
def test_delete_outcomes_equal_loop(spark, existing, referenced, targets):
    alive = set(existing)
    exp = []
    for req, k in enumerate(targets):
        if k not in alive:
            exp.append((req, k, "not found"))
        elif k in referenced:
            exp.append((req, k, "referenced"))
        else:
            alive.discard(k)
            exp.append((req, k, "deleted"))
    reqs = spark.createDataFrame([(i, k) for i, k in enumerate(targets)], "req bigint, k bigint")
    table = spark.createDataFrame([(k,) for k in existing], "id bigint")
    refs = spark.createDataFrame([(k,) for k in referenced], "ref bigint")
    got = first_request_outcomes(reqs, "req", "k", table, "id", refs, "ref").select("req", "k", "outcome").collect()
    assert sorted(tuple(r) for r in got) == sorted(exp)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=40))
def test_running_sums_equal_loop(spark, rows):
    data = [(i * 7 + 3, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k bigint, v bigint")
    got = {r.id: (r.s, r.n, r.t) for r in keyed_prefix_sums(df, ["k"], "id", {"s": "v", "n": "v"}, totals={"s": "t"}, block=20).select("id", "s", "n", "t").collect()}
    run, tot = {}, {}
    for _, k, v in data:
        tot[k] = tot.get(k, 0) + v
    for i, k, v in data:
        run[k] = run.get(k, 0) + v
        assert got[i] == (run[k], run[k], tot[k])


@SETTINGS
@given(
    st.dictionaries(st.integers(0, 3), st.booleans(), max_size=4),
    st.sets(st.integers(0, 3), max_size=4),
    st.lists(st.one_of(st.tuples(st.just("req"), st.integers(0, 4), st.integers(0, 4)),
                       st.tuples(st.just("free"), st.integers(0, 4), st.just(0))), max_size=25),
)
def test_admissions_with_frees_equal_loop(spark, rooms, guest_ids, log):
    from staydesk.plans.bookings import NOT_AVAILABLE, annotate_requests, decide_admissions

    avail = dict(rooms)
    exp, reqs, frees = {}, [], []
    for seq, (kind, room, guest) in enumerate(log):
        if kind == "free":
            frees.append((room, seq))
            if room in avail:
                avail[room] = True
            continue
        reqs.append((seq, guest, room))
        if room not in avail:
            exp[seq] = "Room not found"
        elif not avail[room]:
            exp[seq] = NOT_AVAILABLE
        elif guest not in guest_ids:
            exp[seq] = "Guest not found"
        else:
            avail[room] = False
            exp[seq] = None
    r = spark.createDataFrame(reqs, "req_id bigint, guest_id bigint, room_id bigint")
    rm = spark.createDataFrame(list(rooms.items()), "id bigint, is_available boolean")
    g = spark.createDataFrame([(x,) for x in guest_ids], "id bigint")
    f = spark.createDataFrame(frees, "room_id bigint, req_id bigint")
    got = {row.req_id: row.error for row in decide_admissions(annotate_requests(r, rm, g), f).collect()}
    assert got == exp
