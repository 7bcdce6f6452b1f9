"""Interval operators: nights covered by stays, overlapping stay pairs, how many are present, and free slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staydesk.operators.prefix import keyed_prefix_sum, keyed_prefix_sums, keyed_running_max, keyed_running_maxes
from staydesk.session import cut_lineage

DAY = 24 * 3600 * 1_000_000  # microseconds
WEEK = 7 * DAY  # a key's events of a week are scanned together
ALWAYS, NEVER = "-100000-01-01", "+100000-01-01"  # before and after every time
FAN = 32  # slots, or sets of slots, that are compared in one scan


def night_dates(start: Column, stop: Column) -> Column:
    """Dates d with start <= d < stop; empty when start >= stop.

    Spark's sequence(a, b) counts down when a > b, so the guard is needed.
    """
    return F.when(start < stop, F.sequence(start, F.date_sub(stop, 1))).otherwise(
        F.array().cast("array<date>")
    )


def explode_nights(df: DataFrame, check_in: str = "check_in", check_out: str = "check_out") -> DataFrame:
    """One row per (row, night) the stay occupies: date(check_in) <= night < date(check_out)."""
    return df.withColumn(
        "night", F.explode(night_dates(F.to_date(F.col(check_in)), F.to_date(F.col(check_out))))
    )


def overlapping_pairs(
    stays: DataFrame, key: str = "room_id", id_col: str = "id", start: str = "check_in", end: str = "check_out"
) -> DataFrame:
    """Pairs (a, b), a.id < b.id, of the same key whose [start, end) intervals overlap.

    A range join by bucketing: the stay that starts first is listed under every
    calendar day it touches, the one that starts later only under its first day,
    which is where their overlap starts. So a pair meets once, however many days
    it spans. Work grows with the stays that start while another runs, never
    with all pairs of a key, so a heavily booked room does not turn into a
    quadratic task.
    """
    s = stays.filter(F.col(end) > F.col(start)).select(
        F.col(key).alias("k"), F.col(id_col).alias("i"), F.col(start).alias("s"), F.col(end).alias("e")
    )
    running = s.withColumn("day", F.explode(F.sequence(F.to_date("s"), F.to_date("e"))))
    starting = s.withColumn("day", F.to_date("s"))
    a = running.select(*[F.col(c).alias(f"a_{c}") for c in running.columns])
    b = starting.select(*[F.col(c).alias(f"b_{c}") for c in starting.columns])
    first = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_i") < F.col("b_i")))
    j = a.join(
        b,
        (F.col("a_k") == F.col("b_k"))
        & (F.col("a_day") == F.col("b_day"))
        & (F.col("a_i") != F.col("b_i"))
        & first
        & (F.col("b_s") < F.col("a_e")),
    )
    return j.select(
        F.col("a_k").alias(key),
        F.least("a_i", "b_i").alias("booking_a"),
        F.greatest("a_i", "b_i").alias("booking_b"),
        F.col("b_s").alias("overlap_start"),
        F.least("a_e", "b_e").alias("overlap_end"),
    )


def present_keys(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(at, change): by how much the number of distinct keys with a running span changes at each moment.

    A span covers start <= t < end; a null end never comes, and spans with end <= start cover nothing. A key's overlapping
    or touching spans count once: it comes when its number of running spans leaves 0 and goes when that returns to 0.
    """
    real = spans.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    steps = real.select(key, F.col(start).alias("at"), F.lit(1).alias("step")).unionByName(
        real.filter(F.col(end).isNotNull()).select(key, F.col(end).alias("at"), F.lit(-1).alias("step"))
    )
    steps = steps.groupBy(key, "at").agg(F.sum("step").alias("step"))
    running = keyed_prefix_sum(steps, [key], "at", "step", "running", block=WEEK)
    there, before = F.col("running") > 0, F.col("running") > F.col("step")
    return running.groupBy("at").agg(F.sum(there.cast("int") - before.cast("int")).alias("change"))


def overlap_counts(asked: DataFrame, spans: DataFrame, key: str, ask_id: str, start: str, end: str) -> DataFrame:
    """(ask_id, key, overlaps): how many spans of the same key overlap [start, end) of each asked row.

    That is the number of spans that start before the asked end, less those that end by the asked start. Both are running counts per key, so
    no span meets an asked row, and a span of a thousand years costs as much as one of an hour. Asked rows need end > start; spans without that overlap nothing.
    """
    real = spans.filter(F.col(end) > F.col(start))
    none = F.lit(None).cast(dict(asked.dtypes)[ask_id])

    def marks(df: DataFrame, asks: Column, at: str, order: int, begun: int, over: int) -> DataFrame:
        # At one moment, spans end first, then the questions are put, then spans start.
        return df.select(key, asks.alias("ask"), F.col(at).alias("at"), F.lit(order).alias("order"), F.lit(begun).alias("begun"), F.lit(over).alias("over"))

    rows = (
        marks(real, none, start, 3, 1, 0)
        .unionByName(marks(real, none, end, 0, 0, 1))
        .unionByName(marks(asked, F.col(ask_id), start, 1, 0, 0))
        .unionByName(marks(asked, F.col(ask_id), end, 2, 0, 0))
    )
    seen = keyed_prefix_sums(rows, [key], "at", {"n_begun": "begun", "n_over": "over"}, ties=["order"], block=WEEK).filter(F.col("order").isin(1, 2))
    overlaps = F.sum(F.when(F.col("order") == 2, F.col("n_begun")).otherwise(-F.col("n_over")))
    return seen.groupBy(F.col("ask").alias(ask_id), key).agg(overlaps.alias("overlaps"))


def free_gaps(slots: DataFrame, spans: DataFrame, slot: str, start: str, end: str) -> DataFrame:
    """(slot, start, end): the longest times in which no span covers a slot of ``slots``, open ends being ALWAYS and NEVER.

    Spans with end <= start cover nothing.
    """
    kind = dict(spans.dtypes)[start]
    slots = slots.select(slot).distinct()
    real = spans.filter(F.col(end) > F.col(start)).select(slot, start, end).join(slots, slot, "left_semi")
    seen = keyed_running_max(real, [slot], start, F.col(end), "covered", inclusive=False, block=WEEK)
    since = F.coalesce("covered", F.lit(ALWAYS).cast(kind))
    between = seen.filter(F.col(start) > since).select(slot, since.alias("since"), F.col(start).alias(end))
    last = slots.join(real.groupBy(slot).agg(F.max(end).alias("covered")), slot, "left").select(slot, since.alias("since"), F.lit(NEVER).cast(kind).alias(end))
    return between.unionByName(last).withColumnRenamed("since", start)


def _narrowed(asked: DataFrame, gaps: DataFrame, width: int, group: str, start: str, end: str) -> DataFrame:
    """asked with ``place``, the set of slots in which it looks, narrowed to the first of the FAN parts of that set with a gap that holds [start, end).

    gaps: group, place (of the slot), start, end. width: slots in a part. Rows without such a part are left out.

    A part has a gap for a row if the latest end of its gaps that begin by the row's start is not before the row's end: a
    running maximum for each part, so a row costs the same whether few or many slots are taken.
    """
    own = [c for c in asked.columns if c not in (group, "place", start)]
    rows = asked.select("*", F.lit(1).alias("order")).unionByName(
        gaps.select(
            group, F.floor(F.col("place") / (width * FAN)).alias("place"), start, F.lit(0).alias("order"),
            (F.floor(F.col("place") / width) % FAN).alias("part"), F.col(end).alias("until"),
        ),
        allowMissingColumns=True,
    )
    latest = {f"until_{i}": F.when(F.col("part") == i, F.col("until")) for i in range(FAN)}
    seen = keyed_running_maxes(rows, [group, "place"], start, latest, ties=["order"], block=DAY).filter("order = 1")
    part = F.coalesce(*[F.when(F.col(c) >= F.col(end), i) for i, c in enumerate(latest)])
    return seen.select(group, start, *own, (F.col("place") * FAN + part).alias("place")).filter("place IS NOT NULL")


def first_free_slot(asked: DataFrame, slots: DataFrame, spans: DataFrame, *, group: str, slot: str, ask_id: str, start: str, end: str) -> DataFrame:
    """(ask_id, slot): the lowest slot of the asked row's group that no span overlaps; asked rows without one are left out.

    asked: ask_id, group, start, end. slots: slot, group. spans: slot, start, end. Columns start and end are times.

    The slots of each group are numbered in order, and asked rows look for a gap in portions of them: the first FAN ones, then the next
    FAN * FAN, and so on. Only rows that found nothing free go on. Within a portion the search narrows FAN-fold with
    each scan. So an asked row never meets the slots one by one, and the number of scans grows with the logarithm of the largest group.
    """
    numbers = slots.select(group, slot).dropna().distinct()
    numbers = cut_lineage(keyed_prefix_sum(numbers, [group], slot, F.lit(1), "number", inclusive=False))
    largest = numbers.agg(F.max("number")).first()[0]
    rest, done, low, levels = asked.select(ask_id, group, start, end).distinct(), None, 0, 1
    while largest is not None and low <= largest:
        size = FAN**levels
        portion = numbers.filter((F.col("number") >= low) & (F.col("number") < low + size)).select(group, slot, (F.col("number") - low).alias("place"))
        shortest = rest.groupBy(group).agg(F.min(F.col(end) - F.col(start)).alias("shortest"))
        gaps = free_gaps(portion, spans, slot, start, end).join(portion, slot).join(shortest, group)
        gaps = cut_lineage(gaps.filter(F.col(end) - F.col(start) >= F.col("shortest")).select(group, "place", start, end))
        at = rest.withColumn("place", F.lit(0).cast("bigint"))
        for level in reversed(range(levels)):
            at = cut_lineage(_narrowed(at, gaps, FAN**level, group, start, end))
        found = at.join(portion, [group, "place"]).groupBy(ask_id).agg(F.min(slot).alias(slot))
        done = found if done is None else done.unionByName(found)
        low, levels = low + size, levels + 1
        if low <= largest:
            rest = cut_lineage(rest.join(at.select(ask_id), ask_id, "left_anti"))
            if rest.isEmpty():
                break
    return done if done is not None else asked.select(ask_id, F.lit(None).cast(dict(slots.dtypes)[slot]).alias(slot)).limit(0)
