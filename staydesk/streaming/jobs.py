"""Streaming jobs with checkpoints: each resumes after a stop without losing
or repeating output, because sources, state and the file sinks commit together
per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staydesk.plans.messages import (
    DIRECTORY_SCHEMA,
    dead_letter_rows,
    decode_hotel,
    decode_person,
    decode_visitor,
    event_messages,
    merge_people,
    record_events,
    security_entries,
)
from staydesk.session import latest_version, publish_snapshots, read_snapshot, snapshot_meta
from staydesk.streaming.presence import guest_changes
from staydesk.streaming.topics import first_deliveries, read_topic_files

OUTBOX_COLUMNS = ["source", "partition", "offset", "tick", "guest_id", "kind", "recipient", "subject", "body"]


def _sink(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").queryName(name).trigger(availableNow=True).start()
    )


def outbox_stream(records: DataFrame, wifi_password: str = "ask-at-reception", wifi_user: str = "visitor",
                  visitor_password: str = "ask-at-front-desk") -> DataFrame:
    """Event messages of the deduplicated stream in the outbox layout."""
    return event_messages(first_deliveries(records), wifi_password, wifi_user, visitor_password)


def run_outbox(spark: SparkSession, source_folder: str, outbox: str, checkpoint: str, glob: str = "*.parquet",
               files_per_batch: int | None = None) -> None:
    """Process every record available now into the outbox table, exactly once."""
    q = _sink(outbox_stream(read_topic_files(spark, source_folder, glob, files_per_batch)), outbox, checkpoint, "outbox")
    q.awaitTermination()


def run_dead_letters(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> None:
    """Append rejected records with their reason to the dead-letter table."""
    recs = first_deliveries(read_topic_files(spark, source_folder, glob, files_per_batch))
    _sink(dead_letter_rows(recs), out, checkpoint, "dead_letters").awaitTermination()


def run_security_log(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> None:
    """Append ENTERED and EXITED rows to the security log table."""
    recs = first_deliveries(read_topic_files(spark, source_folder, glob, files_per_batch))
    _sink(security_entries(decode_visitor(recs)), out, checkpoint, "security_log").awaitTermination()


def run_hotel_events(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> None:
    """Append the decoded hotel events to a table, each once; run_dead_letters keeps the records that can't be decoded."""
    recs = first_deliveries(read_topic_files(spark, source_folder, glob, files_per_batch))
    _sink(decode_hotel(recs), out, checkpoint, "hotel_events").awaitTermination()


def run_into_table(stream: DataFrame, root: str, table: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge every micro-batch available now into the next version of a stored table.

    merge gets the stored table (empty at first) and the batch's rows. A version is committed together with the number
    of its batch. If a run stops after that but before the stream notes the batch as done, the next run gets the same batch again
    and passes over it. The stream's checkpoint lies in the same root, since its batch numbers belong to these versions.

    Each batch writes the whole table, so this suits tables that are small beside the stream.
    """

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        started = latest_version(spark, root) is not None
        if started and number <= snapshot_meta(spark, root)["batch"]:
            batch.write.format("noop").mode("overwrite").save()  # the stream's own state still needs the rows
            return
        stored = read_snapshot(spark, root, table) if started else spark.createDataFrame([], schema)
        publish_snapshots(root, {table: merge(stored, batch)}, {"batch": number})

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_stream").queryName(table)
    query.trigger(availableNow=True).start().awaitTermination()


def run_people_directory(spark: SparkSession, source_folder: str, root: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Insert or update people in the stored directory from the people topic; read it with read_snapshot(spark, root, "people")."""
    recs = first_deliveries(read_topic_files(spark, source_folder, glob, files_per_batch))
    run_into_table(decode_person(recs), root, "people", DIRECTORY_SCHEMA, merge_people)


def run_guest_presence(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> None:
    """Append per-guest change rows; keyed state lives in the checkpoint."""
    # No separate deduplication: the state function already skips any event at
    # or before the last one it applied, which covers redelivered copies.
    recs = read_topic_files(spark, source_folder, glob, files_per_batch)
    _sink(guest_changes(decode_hotel(recs)), out, checkpoint, "guest_presence").awaitTermination()


def active_from_changes(changes: DataFrame) -> DataFrame:
    """The active guests implied by change rows: each guest's latest change, if active."""
    last = changes.groupBy("guest_id").agg(F.max(F.struct("ts", "partition", "offset", "active", "email", "room_number", "since")).alias("l"))
    return last.filter("l.active").select("guest_id", "l.email", "l.room_number", "l.since")


def hourly_counts_stream(records: DataFrame, lateness: str = "3 days 1 hour") -> DataFrame:
    """Records per hour, topic and event from a stream.

    Redelivered copies are identical, including ts, so they are dropped within
    the watermark; a window is closed and emitted once the watermark passes its
    end plus the allowed lateness, so records up to that late still count in
    the window of their own ts.
    """
    r = records.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", lateness)
    r = r.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    ev = record_events(r)
    counts = ev.groupBy(F.window("event_time", "1 hour"), "topic", "event").agg(F.count(F.lit(1)).alias("records"))
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"), "topic", "event", "records"
    )


def run_hourly_counts(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                      lateness: str = "3 days 1 hour") -> None:
    """Append closed hourly windows to the counts table."""
    counts = hourly_counts_stream(read_topic_files(spark, source_folder, glob), lateness)
    _sink(counts, out, checkpoint, "hourly_counts").awaitTermination()


def read_outbox(spark: SparkSession, events_path: str, digest_path: str, receipts_path: str | None = None) -> DataFrame:
    """The outbox as one table: event messages, daily digests and, from their folder if given, receipts.

    The two are written by separate streaming queries (each keeps its own
    keyed state and checkpoint), into separate folders of the outbox.
    """
    ev = spark.read.parquet(events_path).select(*OUTBOX_COLUMNS)
    dg = spark.read.parquet(digest_path).select(
        F.lit("digest").alias("source"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        "tick", "guest_id", F.lit("menu").alias("kind"), "recipient", "subject", "body",
    )
    out = ev.unionByName(dg)
    return out if receipts_path is None else out.unionByName(spark.read.parquet(receipts_path))


def run_deduplicated_records(spark: SparkSession, source_folder: str, out: str, checkpoint: str,
                             glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Append each captured record once; the offsets already seen are kept in the
    checkpoint, so a copy arriving after a restart is still recognised."""
    recs = first_deliveries(read_topic_files(spark, source_folder, glob, files_per_batch))
    _sink(recs, out, checkpoint, "deduplicated_records").awaitTermination()
