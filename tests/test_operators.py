"""Operators against brute-force versions on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from staydesk.operators.components import connected_components, contract, edge_components
from staydesk.operators.intervals import overlapping_pairs
from staydesk.operators.keyed import with_new_ids
from staydesk.operators.prefix import STRETCHES, _with_block, keyed_last_before, keyed_prefix_sum, keyed_row_index
from staydesk.operators.sketches import heavy_hitters


def _rows(n=400, keys=5, seed=1):
    """Made-up (id, key, value) rows."""
    rnd = random.Random(seed)
    # one key holds about half the rows, as a hot guest would
    return [(i, 0 if rnd.random() < 0.5 else rnd.randrange(1, keys), rnd.randrange(-3, 10)) for i in rnd.sample(range(5000), n)]


@pytest.mark.parametrize("block", [16, None])
def test_prefix_sums_equal_plain_scan(spark, block):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, k bigint, v bigint")
    got = keyed_prefix_sum(df, ["k"], "id", "v", "run", total="tot", block=block)
    got = keyed_row_index(got, ["k"], "id", "pos", block=block)
    res = {r.id: (r.run, r.tot, r.pos) for r in got.collect()}
    by = defaultdict(list)
    for i, k, v in sorted(rows):
        by[k].append((i, v))
    for k, items in by.items():
        run, tot = 0, sum(v for _, v in items)
        for pos, (i, v) in enumerate(items):
            run += v
            assert res[i] == (run, tot, pos)


def test_far_off_values_leave_blocks_evenly_filled(spark):
    ids = [*range(20_000), -(1 << 62), 1 << 62]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    sizes = [r["count"] for r in _with_block(df, "id", "block", None).groupBy("block").count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) <= 2 * len(ids) / STRETCHES
    got = {r.id: r.pos for r in keyed_row_index(df, [], "id", "pos").collect()}
    assert got == {i: pos for pos, i in enumerate(sorted(ids))}


def test_last_before_with_small_blocks(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randrange(3), rnd.random() < 0.3, rnd.randrange(100)) for i in rnd.sample(range(3000), 300)]
    df = spark.createDataFrame(rows, "o bigint, k bigint, p boolean, x bigint")
    got = {r.o: (r.prev_x, r.prev_o) for r in keyed_last_before(df, ["k"], "o", ["x"], "p", block=8).collect()}
    for o, k, _, _ in rows:
        earlier = [(o2, x2) for o2, k2, p2, x2 in rows if k2 == k and p2 and o2 < o]
        want = max(earlier) if earlier else None
        assert got[o] == ((want[1], want[0]) if want else (None, None))


def test_new_ids_are_dense_after_the_max(spark):
    table = spark.createDataFrame([(3,), (10,)], "id bigint")
    rows = spark.createDataFrame([(r,) for r in (50, 7, 99, 8)], "req bigint")
    got = sorted((r.req, r.id) for r in with_new_ids(rows, table, "req", "id").collect())
    assert got == [(7, 11), (8, 12), (50, 13), (99, 14)]
    empty = spark.createDataFrame([], "id bigint")
    assert sorted(r.id for r in with_new_ids(rows, empty, "req", "id").collect()) == [1, 2, 3, 4]


def test_overlapping_pairs_equal_all_pairs_check(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(150):
        s = base + dt.timedelta(hours=rnd.randrange(0, 24 * 20))
        e = s + dt.timedelta(hours=rnd.randrange(-10, 24 * 5))  # some end before they start
        rows.append((i, rnd.randrange(3), s, e))
    rows.append((1000, 0, base, base + dt.timedelta(days=1)))  # touching stays do not overlap
    rows.append((1001, 0, base + dt.timedelta(days=1), base + dt.timedelta(days=2)))
    df = spark.createDataFrame(rows, "id bigint, room_id bigint, check_in timestamp_ntz, check_out timestamp_ntz")
    got = Counter(tuple(r) for r in overlapping_pairs(df).collect())
    want = Counter()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and a[3] > a[2] and b[3] > b[2] and a[2] < b[3] and b[2] < a[3]:
                want[(a[1], a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))] += 1
    assert got == want


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(4)
    values = [1] * 3000 + [2] * 800 + [rnd.randrange(3, 2000) for _ in range(6000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "s bigint").repartition(6)
    cap = 100
    got = {r.item: r.estimated_count for r in heavy_hitters(df, "s", 5, capacity=cap).collect()}
    true = Counter(v for v in values if v is not None)
    n = sum(true.values())
    assert 1 in got and 2 in got
    for item, est in got.items():
        assert true[item] <= est <= true[item] + n / cap
    assert heavy_hitters(df.limit(0), "s", 5).collect() == []


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(40, 50)]
    parent = list(range(60))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"), spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert {r.id: r.component for r in got.collect()} == want


def test_a_long_chain_contracts_in_few_rounds(spark):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    parents, rounds = contract(edges)
    assert rounds < 20
    assert {r["component"] for r in edge_components(edges).collect()} == {0}
