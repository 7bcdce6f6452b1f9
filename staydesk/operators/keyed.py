"""Keyed table changes applied in bulk: inserts with generated ids, patches,
whole-row replaces and deletes, each equal to applying the changes one at a time
in order.

"Last change per key wins" is computed with max over a struct led by the change
sequence number. That aggregate is decomposable, so partial aggregation
collapses a hot key on the map side before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.operators.prefix import dense_sequence


def max_id(table: DataFrame, key: str = "id") -> DataFrame:
    """One row, column ``_max_id``: the largest key, 0 for an empty table."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_max_id"))


def with_new_ids(rows: DataFrame, table: DataFrame, order: str, out: str, key: str = "id") -> DataFrame:
    """Number rows max(table.key) + 1, + 2, ... in ``order``: auto-increment ids in bulk."""
    r = rows.crossJoin(F.broadcast(max_id(table, key)))  # one row
    r = dense_sequence(r, order, out, start=F.col("_max_id") + 1)
    return r.drop("_max_id")


def last_change(changes: DataFrame, key: str, seq: str, values: Sequence[str]) -> DataFrame:
    """Per key, the values of the change with the highest seq (plus that seq)."""
    s = F.struct(F.col(seq).alias("_seq"), *[F.col(v).alias(v) for v in values])
    m = changes.groupBy(key).agg(F.max(s).alias("_last"))
    return m.select(key, F.col("_last._seq").alias(seq), *[F.col(f"_last.{v}").alias(v) for v in values])


def patch_by_key(table: DataFrame, changes: DataFrame, key: str, change_key: str, columns: dict[str, str]) -> DataFrame:
    """Set ``columns`` (table column -> change column) where a change matches the key.

    ``changes`` holds at most one row per key. Unmatched changes do nothing and
    all other columns keep their values.
    """
    c = changes.select(
        F.col(change_key).alias("_ck"), F.lit(True).alias("_hit"), *[F.col(v).alias(f"_new_{k}") for k, v in columns.items()]
    )
    j = table.join(c, table[key] == c["_ck"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        *[F.when(hit, F.col(f"_new_{col}")).otherwise(F.col(col)).alias(col) if col in columns else F.col(col) for col in table.columns]
    )


def match_report(changes: DataFrame, table: DataFrame, change_key: str, key: str, cols: Sequence[str]) -> DataFrame:
    """The change rows with ``matched``: whether their key exists in the table."""
    keys = table.select(F.col(key).alias("_k")).withColumn("_m", F.lit(True))
    j = changes.join(keys, changes[change_key] == keys["_k"], "left")
    return j.select(*cols, F.coalesce("_m", F.lit(False)).alias("matched"))


def first_request_outcomes(
    requests: DataFrame, req: str, target: str, existing: DataFrame, key: str, referenced: DataFrame, ref_key: str
) -> DataFrame:
    """Outcome of delete requests applied in order against a table with references.

    'not found' when the key is absent or an earlier request deleted it,
    'referenced' when a child row still points at it (refused), else 'deleted'.
    Only the first request of an existing, unreferenced key deletes.
    """
    ids = requests.select(F.col(target).alias("_t")).distinct()
    ex = existing.select(F.col(key).alias("_t")).join(ids, "_t", "left_semi").withColumn("_exists", F.lit(True))
    rf = (
        referenced.select(F.col(ref_key).alias("_t"))
        .join(ids, "_t", "left_semi")
        .groupBy("_t")
        .agg(F.lit(True).alias("_ref"))
    )
    first = requests.groupBy(F.col(target).alias("_t")).agg(F.min(req).alias("_first"))
    j = (
        requests.join(ex, requests[target] == ex["_t"], "left").drop("_t")
        .join(rf, requests[target] == rf["_t"], "left").drop("_t")
        .join(first, requests[target] == first["_t"], "left").drop("_t")
    )
    outcome = (
        F.when(F.col("_exists").isNull(), F.lit("not found"))
        .when(F.col("_ref").isNotNull(), F.lit("referenced"))
        .when(F.col(req) == F.col("_first"), F.lit("deleted"))
        .otherwise(F.lit("not found"))
    )
    return j.withColumn("outcome", outcome).withColumn(
        "deleted_rows", F.when(F.col("outcome") == "deleted", 1).otherwise(0).cast("int")
    ).drop("_exists", "_ref", "_first")


def upsert_by_key(table: DataFrame, changes: DataFrame, key: str, seq: str, remove: str) -> DataFrame:
    """Put or remove rows by key; the change with the highest seq wins.

    ``changes`` has the table's columns plus ``seq`` and a boolean ``remove``
    (a tombstone). Table rows count as the oldest writes. The winner per key
    is a max over (seq, row), a decomposable aggregate, and tombstones are
    dropped afterwards.
    """
    cols = table.columns
    old = table.select(F.lit(-1).cast("bigint").alias(seq), F.lit(False).alias(remove), *cols)
    new = changes.select(F.col(seq).cast("bigint").alias(seq), F.col(remove).alias(remove), *cols)
    last = last_change(old.unionByName(new), key, seq, [remove] + [c for c in cols if c != key])
    return last.filter(~F.col(remove)).select(*cols)
