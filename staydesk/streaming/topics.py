"""Reading the topics as a stream and dropping redelivered copies.

A file source stands in for the broker here: each new Parquet file in the
folder is a new set of records, in the capture's (topic, partition, offset,
ts, key, value) envelope. With a broker connector on the classpath the same
envelope comes from ``readStream.format("kafka")`` and everything downstream
is unchanged.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from staydesk.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["topic_records"]
SEEN_SCHEMA = "los array<bigint>, his array<bigint>"
OFFSETS_PER_GROUP = 10_000


def read_topic_files(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream the captured records from Parquet files arriving in a folder."""
    r = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def first_delivery_function():
    """State function for a block of one partition's offsets: emit each offset the first time.

    The state is the set of offsets already emitted, kept as merged ranges
    [lo, hi]. Offsets of a partition are dense, so the ranges collapse into a
    few and the state stays small however long the stream runs, while late
    and out-of-order records are still judged exactly. Built as a closure so
    executors receive it by value.
    """

    def fn(key, batches, state):
        import bisect

        los, his = ([], []) if not state.exists else (list(state.get[0]), list(state.get[1]))

        def seen(o):
            i = bisect.bisect_right(los, o) - 1
            return i >= 0 and his[i] >= o

        def add(o):
            i = bisect.bisect_right(los, o)
            if i > 0 and his[i - 1] + 1 >= o:
                his[i - 1] = max(his[i - 1], o)
                i -= 1
            else:
                los.insert(i, o)
                his.insert(i, o)
            while i + 1 < len(los) and his[i] + 1 >= los[i + 1]:
                his[i] = max(his[i], his[i + 1])
                del los[i + 1], his[i + 1]

        pdf = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        keep = []
        for idx, o in zip(pdf.index, pdf["offset"].tolist()):
            if not seen(o):
                add(o)
                keep.append(idx)
        state.update((los, his))
        yield pdf.loc[keep].drop(columns="_block")

    return fn


def first_deliveries(stream: DataFrame, offsets_per_group: int = OFFSETS_PER_GROUP) -> DataFrame:
    """The stream without redelivered copies: one row per (topic, partition, offset),
    whatever the arrival order and however late a copy comes.

    Each block of offsets_per_group offsets is a group with a state of its own, so the backlog of
    one partition is spread over many tasks. A checkpoint is tied to the value it began with.
    """
    blocked = stream.withColumn("_block", F.floor(F.col("offset") / F.lit(offsets_per_group)))
    return blocked.groupBy("topic", "partition", "_block").applyInPandasWithState(
        first_delivery_function(), RECORD_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def read_topic_broker(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream the topics from a Kafka-compatible broker in the capture's envelope.

    ``starting`` is 'earliest' or 'latest'. Needs the Kafka connector on the
    classpath; everything downstream is the same as for the file source.
    """
    r = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load().select(
        "topic", F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def write_topic_broker(messages: DataFrame, servers: str, topic: str, key: str | None = None):
    """Publish a stream of JSON payloads (column ``value``) to a broker topic.

    Records are keyed by entity id when ``key`` names a column, so a guest's or
    visitor's events stay in order within one partition.
    """
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    return messages.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
