"""Streams give the batch answer across micro-batch splits and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staydesk.plans import messages
from staydesk.sources.tables import read_table
from staydesk.streaming import jobs, topics
from tests.compare import bag, diff


def _split_capture(spark, base, folder, parts):
    """Write the captured records as several files at random per row, so copies of
    a record and a guest's events arrive in different batches and out of order."""
    recs = read_table(spark, base, "topic_records").withColumn("_part", (F.rand(11) * parts).cast("int")).cache()
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        recs.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    recs.unpersist()
    return paths


def _split_by_arrival(spark, base, folder, parts):
    """Write the captured records as consecutive arrival periods, all partitions together.

    A record arrives when its partition has reached it; the latest ts seen so
    far in its partition (offset order) stands in for that moment, so a late
    record travels with its neighbours, as it would from a broker.
    """
    from pyspark.sql import Window

    recs = read_table(spark, base, "topic_records")
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    recs = recs.withColumn("_arrival", F.unix_micros(F.max("ts").over(w).cast("timestamp")))
    lo, hi = recs.agg(F.min("_arrival"), F.max("_arrival")).first()
    recs = recs.withColumn("_part", F.least(F.lit(parts - 1), F.floor((F.col("_arrival") - lo) * parts / (hi - lo + 1))).cast("int"))
    for i in range(parts):
        recs.filter(F.col("_part") == i).drop("_part", "_arrival").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _feed(folder, chunk_dir, i):
    src = [f for f in os.listdir(chunk_dir) if f.endswith(".parquet")][0]
    os.link(os.path.join(chunk_dir, src), os.path.join(folder, f"batch{i:03d}.parquet"))


def test_outbox_stream_survives_restart(spark, sf001, scratch):
    chunks = _split_capture(spark, sf001, os.path.join(scratch, "chunks"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "outbox"), os.path.join(scratch, "ckpt")
    _feed(inbox, chunks[0], 0)
    _feed(inbox, chunks[1], 1)
    jobs.run_outbox(spark, inbox, out, ckpt, files_per_batch=1)
    # a stop here, then more files and a restart from the same checkpoint
    _feed(inbox, chunks[2], 2)
    _feed(inbox, chunks[3], 3)
    jobs.run_outbox(spark, inbox, out, ckpt, files_per_batch=1)
    got = bag(spark.read.parquet(out).select(*jobs.OUTBOX_COLUMNS).collect())
    want_df = messages.outbox_delivery(spark, sf001).filter(F.col("source") != "digest")
    want = bag(want_df.select(*jobs.OUTBOX_COLUMNS).collect())
    assert got == want, diff(got, want)


def test_presence_state_equals_batch(spark, sf001, scratch):
    chunks = _split_capture(spark, sf001, os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")
    for i, c in enumerate(chunks):
        _feed(inbox, c, i)
        jobs.run_guest_presence(spark, inbox, out, ckpt)  # one run per file: restarts between batches
    got = bag(jobs.active_from_changes(spark.read.parquet(out)).collect())
    want = bag(messages.active_guests(spark, sf001).collect())
    assert got == want, diff(got, want)


def test_hourly_counts_stream_closes_windows_with_lateness(spark, sf001, scratch):
    chunks = _split_by_arrival(spark, sf001, os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for i, c in enumerate(chunks):
        _feed(inbox, c, i)
        jobs.run_hourly_counts(spark, inbox, out, ckpt)
    got = bag(spark.read.parquet(out).collect())
    full = bag(messages.hourly_event_counts(spark, sf001).collect())
    # only windows the watermark has closed are emitted, and each of those is complete
    assert got
    assert not (got - full), list((got - full).elements())[:5]


def test_digest_stream_emits_each_tick_once_and_matches_batch(spark, sf001, scratch):
    from staydesk.streaming import digest

    chunks = _split_by_arrival(spark, sf001, os.path.join(scratch, "chunks"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "digest"), os.path.join(scratch, "ckpt")
    for i, c in enumerate(chunks):
        _feed(inbox, c, i)
        digest.run_daily_digest(spark, inbox, out, ckpt)  # a restart after every file
    got_df = spark.read.parquet(out).select("tick", "guest_id", "recipient", "room_number")
    got = bag(got_df.collect())
    assert got and max(got.values()) == 1
    last = max(k[0] for k in got)
    want_df = messages.daily_menu_digest(spark, sf001).filter(F.col("tick") <= F.lit(last))
    want = bag(want_df.select("tick", "guest_id", "recipient", "room_number").collect())
    assert got == want, diff(got, want)


def test_dead_letter_and_security_streams_equal_batch(spark, sf001, scratch):
    chunks = _split_capture(spark, sf001, os.path.join(scratch, "chunks"), 2)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    dl, dl_ck = os.path.join(scratch, "dead"), os.path.join(scratch, "dead_ck")
    sl, sl_ck = os.path.join(scratch, "security"), os.path.join(scratch, "security_ck")
    for i, c in enumerate(chunks):
        _feed(inbox, c, i)
        jobs.run_dead_letters(spark, inbox, dl, dl_ck, files_per_batch=1)
        jobs.run_security_log(spark, inbox, sl, sl_ck, files_per_batch=1)
    got = bag(spark.read.parquet(dl).collect())
    want = bag(messages.topic_dead_letters(spark, sf001).collect())
    assert got == want, diff(got, want)
    got = bag(spark.read.parquet(sl).collect())
    want = bag(messages.security_log(spark, sf001).collect())
    assert got == want, diff(got, want)


def test_deduplication_survives_restarts(spark, sf001, scratch):
    # the capture itself holds redelivered copies; the random split sends copies of one
    # record to different files, so many copies arrive after a restart
    chunks = _split_capture(spark, sf001, os.path.join(scratch, "chunks"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "distinct"), os.path.join(scratch, "ckpt")
    for i, c in enumerate(chunks):
        _feed(inbox, c, i)
        jobs.run_deduplicated_records(spark, inbox, out, ckpt)
    got = bag(spark.read.parquet(out).collect())
    want = bag(messages.deduplicate_topic_records(spark, sf001).collect())
    assert got == want, diff(got, want)


def test_deduplication_spreads_one_partition_over_groups(spark, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    # made-up records of a single partition, each delivered twice
    for _ in range(2):
        made = spark.range(95).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                      F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("string").alias("key"), F.lit("{}").alias("value"))
        made.write.mode("append").parquet(inbox)
    first = topics.first_deliveries(topics.read_topic_files(spark, inbox), offsets_per_group=10)
    query = first.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == list(range(95))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 10
