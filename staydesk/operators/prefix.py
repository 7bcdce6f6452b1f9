"""Ordered scans per key (running sums, row positions, ranks) without hot partitions.

A window partitioned only by the key sends every row of a key to one task, and
one guest or one room may hold a large share of all rows. Here the range of the
order column is cut into at most ``MAX_BLOCKS`` blocks: rows are scanned
inside (key, block), and the totals of earlier blocks of the same key are
added afterwards. A key therefore never has more than MAX_BLOCKS block rows to
scan, and a (key, block) partition holds only the key's rows of one slice of
the range, so a key with a third of all rows is spread over many tasks.

The cuts come from a quantile sketch, a one-row aggregate that is broadcast to the
rows. ``STRETCHES`` stretches hold about equally many rows each, however unevenly the values lie,
and each is cut further into blocks of equal width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 16
STRETCHES = 1 << 9  # a power of two


def _order_number(df: DataFrame, order: str) -> Column:
    dt = dict(df.dtypes)[order]
    if dt.startswith("timestamp"):
        return F.unix_micros(F.col(order).cast("timestamp"))
    return F.col(order).cast("bigint")


def _with_block(df: DataFrame, order: str, out: str, block: int | None) -> DataFrame:
    """Add the block number of each row: fixed-width ranges when ``block`` is
    given, else blocks that hold at most about one row in STRETCHES, unless
    more rows share one value. A null order value has a null block."""
    x = _order_number(df, order)
    if block is not None:
        return df.withColumn(out, F.floor(x / F.lit(block)))
    shares = [i / STRETCHES for i in range(STRETCHES + 1)]
    cuts = df.agg(F.percentile_approx(x, shares, 10 * STRETCHES).alias("_blk_cuts"))  # one row
    d = df.crossJoin(F.broadcast(cuts))
    cut = lambda i: F.get(F.col("_blk_cuts"), i)
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(STRETCHES.bit_length() - 1))])
    stretch = F.aggregate(halves, F.lit(0), lambda i, step: F.when(cut(i + step) <= x, i + step).otherwise(i))
    d = d.withColumn("_blk_at", stretch)
    low, high = (cut(F.col("_blk_at") + i).cast("double") for i in (0, 1))
    per_stretch = MAX_BLOCKS // STRETCHES
    part = F.floor((x.cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * per_stretch)
    inside = F.when(part < 0, 0).when(part >= per_stretch, per_stretch - 1).otherwise(part)
    return d.withColumn(out, F.col("_blk_at") * per_stretch + inside).drop("_blk_cuts", "_blk_at")


def keyed_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: dict[str, Column | str],
    *,
    ties: Sequence[str] = (),
    inclusive: bool = True,
    totals: dict[str, str] | None = None,
    block: int | None = None,
) -> DataFrame:
    """Add running sums per key in (order, *ties) order, one column per entry of
    ``values`` (output name -> value), all from a single blocked scan.

    ``inclusive=False`` sums only earlier rows. ``totals`` (output name ->
    total column name) adds each key's grand total. ``order`` must be numeric
    or a timestamp (blocks are ranges of it); ``ties`` break equal order
    values. Keys match null-safely. ``block`` fixes the block width in order
    units instead of deriving it from the range.
    """
    keys = list(keys)
    totals = totals or {}
    blk = "_pfx_block"
    d = df
    vcols = {}
    for i, (out, val) in enumerate(values.items()):
        c = F.col(val) if isinstance(val, str) else val
        vcols[out] = f"_pfx_v{i}"
        d = d.withColumn(vcols[out], F.coalesce(c.cast("bigint"), F.lit(0)))
    d = _with_block(d, order, blk, block)
    w_rows = Window.partitionBy(*keys, blk).orderBy(F.col(order), *[F.col(t) for t in ties])
    frame = w_rows.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    for out, v in vcols.items():
        d = d.withColumn(f"{v}_local", F.coalesce(F.sum(v).over(frame), F.lit(0)))

    # Block totals come from the windowed rows, which are already partitioned
    # by (key, block), so adding them up takes no extra shuffle.
    bt = d.groupBy(*keys, blk).agg(*[F.sum(v).alias(f"{v}_bt") for v in vcols.values()])
    w_blocks = Window.partitionBy(*keys).orderBy(blk)
    before = w_blocks.rowsBetween(Window.unboundedPreceding, -1)
    for out, v in vcols.items():
        bt = bt.withColumn(f"{v}_off", F.coalesce(F.sum(f"{v}_bt").over(before), F.lit(0)))
        if out in totals:
            bt = bt.withColumn(f"{v}_tot", F.sum(f"{v}_bt").over(Window.partitionBy(*keys)))
    bt = bt.drop(*[f"{v}_bt" for v in vcols.values()])
    o = bt.select(*[F.col(c).alias(f"_o_{c}") for c in bt.columns])
    cond = [d[c].eqNullSafe(o[f"_o_{c}"]) for c in keys + [blk]]
    j = d.join(o, cond, "left")
    for out, v in vcols.items():
        j = j.withColumn(out, (F.col(f"{v}_local") + F.coalesce(F.col(f"_o_{v}_off"), F.lit(0))).cast("bigint"))
        if out in totals:
            j = j.withColumn(totals[out], F.col(f"_o_{v}_tot").cast("bigint"))
    return j.drop(*[c for c in j.columns if c.startswith("_o_") or c.startswith("_pfx_")])


def keyed_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    out: str,
    *,
    ties: Sequence[str] = (),
    inclusive: bool = True,
    total: str | None = None,
    block: int | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key (see keyed_prefix_sums);
    ``total`` names an optional column with the key's grand total."""
    return keyed_prefix_sums(
        df, keys, order, {out: value}, ties=ties, inclusive=inclusive, totals={out: total} if total else None, block=block
    )


def keyed_row_index(
    df: DataFrame, keys: Sequence[str], order: str, out: str, *, ties: Sequence[str] = (), block: int | None = None
) -> DataFrame:
    """Zero-based position of each row among the rows of its key, in order."""
    return keyed_prefix_sum(df, keys, order, F.lit(1), out, ties=ties, inclusive=False, block=block)


def dense_sequence(
    df: DataFrame, order: str, out: str, *, start: Column | int = 1, ties: Sequence[str] = (), block: int | None = None
) -> DataFrame:
    """Number all rows 1, 2, ... in order, plus ``start - 1``: gap-free ids.

    Unlike monotonically_increasing_id the numbers are dense and stable, and
    unlike a window without partitioning no single task sees all rows.
    """
    d = keyed_prefix_sum(df, [], order, F.lit(1), out, ties=ties, inclusive=True, block=block)
    base = F.lit(start) if isinstance(start, int) else start
    return d.withColumn(out, (F.col(out) + base - F.lit(1)).cast("bigint"))


def keyed_last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    present: str,
    *,
    prefix: str = "prev_",
    block: int | None = None,
) -> DataFrame:
    """As-of lookup per key: for each row, ``values`` of the latest earlier row
    (strictly smaller ``order``) of the same key whose ``present`` flag is true.

    Same blocking as keyed_prefix_sum: the latest match inside the row's own
    block comes from a bounded window, the latest match of earlier blocks from
    a per-key scan over one summary row per block.
    """
    keys = list(keys)
    blk = "_lb_block"
    d = _with_block(df, order, blk, block)
    pack = F.when(F.col(present), F.struct(F.col(order).alias("_o"), *[F.col(v).alias(v) for v in values]))
    d = d.withColumn("_lb_pack", pack)
    w = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_lb_local", F.last("_lb_pack", ignorenulls=True).over(w))
    # one row per (key, block): the latest present row of each block, then the
    # latest of all earlier blocks
    allb = d.select(*keys, blk).distinct()
    blocks = d.filter(F.col(present)).groupBy(*keys, blk).agg(F.max("_lb_pack").alias("_lb_bl"))
    ub = allb.join(blocks, keys + [blk], "left")
    wub = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    ub = ub.withColumn("_lb_prev", F.last("_lb_bl", ignorenulls=True).over(wub)).drop("_lb_bl")
    o = ub.select(*[F.col(c).alias(f"_u_{c}") for c in keys], F.col(blk).alias("_u_blk"), "_lb_prev")
    cond = [d[c].eqNullSafe(o[f"_u_{c}"]) for c in keys] + [d[blk] == o["_u_blk"]]
    j = d.join(o, cond, "left")
    got = F.coalesce(F.col("_lb_local"), F.col("_lb_prev"))
    j = j.select(*df.columns, *[got[v].alias(f"{prefix}{v}") for v in values], got["_o"].alias(f"{prefix}{order}"))
    return j


def keyed_running_maxes(
    df: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column], *, ties: Sequence[str] = (), inclusive: bool = True, block: int | None = None
) -> DataFrame:
    """Add running maxima per key in (order, *ties) order, one column per entry of ``values`` (output name -> value), all from a single blocked scan.

    Null values are left aside. A value may be a struct, to carry columns of the row that holds the maximum.
    ``inclusive=False`` looks at earlier rows only. Same blocking as keyed_prefix_sum.
    """
    blk = "_rm_block"
    d = _with_block(df, order, blk, block).select("*", *[v.alias(f"_rm_v_{out}") for out, v in values.items()])
    w = Window.partitionBy(*keys, blk).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.select("*", *[F.max(f"_rm_v_{out}").over(w).alias(f"_rm_l_{out}") for out in values])
    tops = d.groupBy(*keys, blk).agg(*[F.max(f"_rm_v_{out}").alias(f"_rm_t_{out}") for out in values])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    o = tops.select(*[F.col(c).alias(f"_o_{c}") for c in [*keys, blk]], *[F.max(f"_rm_t_{out}").over(before).alias(f"_rm_b_{out}") for out in values])
    j = d.join(o, [d[c].eqNullSafe(o[f"_o_{c}"]) for c in [*keys, blk]], "left")
    return j.select(*df.columns, *[F.greatest(f"_rm_l_{out}", f"_rm_b_{out}").alias(out) for out in values])


def keyed_running_max(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, *, ties: Sequence[str] = (), inclusive: bool = True, block: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the key's rows up to each row (see keyed_running_maxes)."""
    return keyed_running_maxes(df, keys, order, {out: value}, ties=ties, inclusive=inclusive, block=block)
