"""The captured message topics: one record per (topic, partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.session import path_exists

HOTEL_TOPIC = "hotel_notifications"
VISITOR_TOPIC = "visitor_notifications"
PEOPLE_TOPIC = "people-topic"
TOPICS = (HOTEL_TOPIC, VISITOR_TOPIC, PEOPLE_TOPIC)
RECORD_KEY = ("topic", "partition", "offset")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical, so any serves.

    dropDuplicates has a map-side partial step, so a record delivered many
    times collapses before the shuffle.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def topic(records: DataFrame, name: str) -> DataFrame:
    """Distinct records of one topic (the topic filter reaches the Parquet scan)."""
    return distinct_records(records.filter(F.col("topic") == name))


def as_envelope(messages: DataFrame, topic_name: str, seq: str, ts: str, value: str, partitions: int = 1) -> DataFrame:
    """Wrap payloads in the (topic, partition, offset, ts, key, value) envelope.

    The producer's sequence number is the offset; with several partitions a
    record's partition is its sequence number modulo the partition count.
    """
    return messages.filter(F.col(value).isNotNull()).select(
        F.lit(topic_name).alias("topic"),
        (F.col(seq) % F.lit(partitions)).cast("int").alias("partition"),
        F.col(seq).cast("bigint").alias("offset"),
        F.col(ts).alias("ts"),
        F.lit(None).cast("string").alias("key"),
        F.col(value).alias("value"),
    )


def publish(messages: DataFrame, topic_name: str, folder: str, seq: str = "req_id", ts: str = "received_at",
            value: str = "payload") -> None:
    """Append payloads to a topic kept as Parquet files of the envelope: one
    new file set per publish, which a streaming reader picks up as new data."""
    as_envelope(messages, topic_name, seq, ts, value).write.mode("append").parquet(folder)


def append_new(rows: DataFrame, folder: str, key: list[str]) -> None:
    """Append the rows whose key the Parquet folder doesn't hold yet.

    A run that stopped half-way can be repeated: rows that it wrote stay as they are, and the others follow. Only the
    key columns of the folder are read. Assumes one writer at a time.
    """
    spark = rows.sparkSession
    if path_exists(spark, folder):
        there = spark.read.schema(rows.schema).parquet(folder).select(*key)
        rows = rows.join(there, key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(folder)


def publish_once(messages: DataFrame, topic_name: str, folder: str, seq: str = "req_id", ts: str = "received_at", value: str = "payload") -> None:
    """Like ``publish``, but messages that the topic already holds are not sent again."""
    append_new(as_envelope(messages, topic_name, seq, ts, value), folder, list(RECORD_KEY))
