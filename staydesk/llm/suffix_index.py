"""A stored index of a growing corpus, against which each new batch is checked for repeated byte strings.

Batches are numbered from 1. With each, its texts are stored and a level: the sampled suffixes of its texts, merged
with those of earlier levels as equal numbers of batches meet. So n batches are
searched in at most log2(n) + 1 levels, and a suffix is written again log2(n) times at most.

A level holds each suffix once for every different text, however many copies of the text there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.llm.repeated_bytes import remove_repeats, sampled_suffixes
from staydesk.session import latest_version, publish_snapshots, read_snapshot


def levels_of(batches: int) -> list[int]:
    """The batches whose levels together hold the first so many batches; each level ends with its own batch."""
    out = []
    while batches:
        out.append(batches)
        batches &= batches - 1
    return out


def add_batch(docs: DataFrame, root: str, batch: int) -> None:
    """Store docs (column text) as the batch of that number; one that is there already is not stored again.

    root: folder of the index. It has one writer at a time, and a writer that stops midway leaves the index as it was.
    """
    done = latest_version(docs.sparkSession, root) or 0
    if batch <= done:
        return
    if batch > done + 1:
        raise ValueError(f"batch {batch} can't follow batch {done}")
    read = lambda name, b: read_snapshot(docs.sparkSession, root, name, b)
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    own = sampled_suffixes(texts).withColumn("batch", F.lit(batch))
    merged = [read("level", b) for b in levels_of(batch - 1) if b > batch & (batch - 1)]
    level = reduce(DataFrame.unionByName, merged, own).groupBy("suffix", "text_key").agg(F.min("batch").alias("batch"))
    publish_snapshots(root, {"texts": texts.dropDuplicates(), "level": level.repartitionByRange("suffix").sortWithinPartitions("suffix")})


def remove_known(docs: DataFrame, root: str, batch: int, slices: int) -> DataFrame:
    """``remove_repeats`` of a batch beside all earlier ones: strings that start anywhere in those go, too.

    The result equals what one run over all batches gives for this one's rows. Earlier batches stay as they were delivered. Only their
    texts that share a sampled suffix with the new ones are read again. It doesn't matter whether the batch itself has been added yet.
    """
    spark = docs.sparkSession
    if batch > (latest_version(spark, root) or 0) + 1:
        raise ValueError(f"the batches before {batch} are not all in the index")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(True).alias("new"))
    if batch > 1:
        asked = sampled_suffixes(rows).select("suffix").distinct()
        levels = reduce(DataFrame.unionByName, [read_snapshot(spark, root, "level", b) for b in levels_of(batch - 1)])
        shared = levels.join(asked, "suffix", "left_semi").select("text_key", "batch").distinct()
        for r in shared.select("batch").distinct().collect():
            texts = read_snapshot(spark, root, "texts", r["batch"]).withColumn("text_key", F.xxhash64("text"))
            known = texts.join(shared.where(F.col("batch") == r["batch"]), "text_key", "left_semi")
            rows = rows.unionByName(known.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(False).alias("new")))
    return remove_repeats(rows, slices, ["new"]).where("rest.new").drop("rest")
