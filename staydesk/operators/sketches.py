"""Bounded-memory frequency sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 2000) -> DataFrame:
    """The k most frequent non-null values of an integer column, estimated with
    bounded memory per task.

    Every estimate is at least the true count and exceeds it by at most
    rows / capacity. Only the sketches are shuffled, never the rows.
    """
    # A sketch that tracks n items errs by at most 3.5 / (4n / 3) of the rows.
    tracked = max(k, 3 * capacity)
    items = df.select(F.col(column).cast("bigint").alias("item")).filter(F.col("item").isNotNull())
    top = items.agg(F.call_function("approx_top_k", F.col("item"), F.lit(k), F.lit(tracked)).alias("top"))
    found = top.select(F.inline("top")).select("item", F.col("count").alias("estimated_count"))
    return found.orderBy(F.col("estimated_count").desc(), F.col("item"))
