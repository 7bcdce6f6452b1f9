"""The daily menu digest from a live stream, with event-time timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from staydesk.plans.messages import MENU_SUBJECT, decode_hotel
from staydesk.streaming.topics import read_topic_files

DIGEST_SCHEMA = "tick timestamp_ntz, guest_id string, recipient string, room_number string"
DIGEST_STATE = (
    "active boolean, email string, room string, next_tick timestamp_ntz, "
    "last_ts timestamp_ntz, last_partition int, last_offset bigint, "
    "buf_ts array<timestamp_ntz>, buf_partition array<int>, buf_offset array<bigint>, "
    "buf_event array<string>, buf_email array<string>, buf_room array<string>"
)


def digest_state_function(hour: int = 8, minute: int = 0):
    """State function for one guest.

    The state holds the guest's presence as of the last tick emitted, the
    first tick not yet emitted, and the events not yet due (ts at or after that
    tick). When the watermark passes a tick, events before it are applied in
    (ts, partition, offset) order and a row is emitted if the guest is active.
    An event timer at the next tick fires even when the guest sends nothing
    more. Events older than one already applied are ignored, so a tick is
    never revised. Built as a closure so executors receive it by value.
    """

    def fn(key, batches, state):
        import datetime as dt

        import pandas as pd

        gid = key[0]
        if state.exists:
            s = state.get
            active, email, room, next_tick, lts, lp, lo = s[:7]
            buf = list(zip(s[7], s[8], s[9], s[10], s[11], s[12]))
        else:
            active, email, room, next_tick, lts, lp, lo, buf = False, None, None, None, None, None, None, []
        seen = {(b[1], b[2]) for b in buf}
        if not state.hasTimedOut:
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    ts = pd.Timestamp(r.ts).to_pydatetime()
                    if lts is not None and (ts, r.partition, r.offset) <= (lts, lp, lo):
                        continue
                    if (r.partition, r.offset) in seen:
                        continue
                    seen.add((r.partition, r.offset))
                    buf.append((ts, int(r.partition), int(r.offset), r.event, r.email, r.room_number))
        buf.sort(key=lambda b: (b[0], b[1], b[2]))
        wm = pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms").to_pydatetime()

        def slot_after(t):
            s = dt.datetime.combine(t.date(), dt.time(hour, minute))
            return s if s > t else s + dt.timedelta(days=1)

        if next_tick is None and buf:
            next_tick = slot_after(buf[0][0])
        t = next_tick
        out = []
        i = 0
        while t is not None and t <= wm:
            while i < len(buf) and buf[i][0] < t:
                ts, p, o, ev, em, rm = buf[i]
                if ev == "CHECK_IN":
                    active, email, room = True, em, rm
                else:
                    active, email, room = False, None, None
                lts, lp, lo = ts, p, o
                i += 1
            if active:
                out.append((t, gid, email, room))
            elif i >= len(buf):
                t = slot_after(wm)
                break
            t = t + dt.timedelta(days=1)
        buf = buf[i:]
        next_tick = t
        cols = list(zip(*buf)) if buf else [[], [], [], [], [], []]
        state.update((active, email, room, next_tick, lts, lp, lo, *[list(c) for c in cols]))
        if next_tick is not None and (active or buf):
            state.setTimeoutTimestamp(int(pd.Timestamp(next_tick).value // 1_000_000))
        yield pd.DataFrame(out, columns=["tick", "guest_id", "recipient", "room_number"])

    return fn


def digest_stream(events: DataFrame, delay: str = "3 days 1 hour", hour: int = 8, minute: int = 0) -> DataFrame:
    """Decoded hotel events (a stream) to digest rows, each tick emitted once the
    event-time watermark (max ts minus ``delay``) passes it."""
    e = events.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", delay)
    rows = e.groupBy("guest_id").applyInPandasWithState(
        digest_state_function(hour, minute), DIGEST_SCHEMA, DIGEST_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return rows.select(
        "tick", "guest_id", "recipient", "room_number", F.lit(MENU_SUBJECT).alias("subject"),
        F.concat(F.lit("Good morning! Room "), F.coalesce("room_number", F.lit("")), F.lit(": today's menu is ready in the restaurant.")).alias("body"),
    )


def run_daily_digest(spark: SparkSession, source_folder: str, out: str, checkpoint: str, glob: str = "*.parquet",
                     delay: str = "3 days 1 hour") -> None:
    """Append digest rows for every tick the watermark has passed; state and timers
    live in the checkpoint, so a restart continues without repeating a tick."""
    events = decode_hotel(read_topic_files(spark, source_folder, glob))
    q = (
        digest_stream(events, delay).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint).outputMode("append").queryName("daily_digest")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
