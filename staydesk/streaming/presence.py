"""Who is checked in, kept as keyed streaming state."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

CHANGE_SCHEMA = (
    "guest_id string, ts timestamp_ntz, partition int, offset bigint, active boolean, "
    "email string, room_number string, since timestamp_ntz"
)
GUEST_STATE = (
    "active boolean, email string, room_number string, since timestamp_ntz, "
    "last_ts timestamp_ntz, last_partition int, last_offset bigint"
)


def guest_state_function():
    """State function for one guest: apply its events in (ts, partition, offset)
    order and emit one change row per applied event.

    A check-in sets (email, room); a check-out removes the guest; an event
    older than the last applied one is ignored, so late arrivals never undo
    newer news. Built as a closure so executors receive it by value.
    """

    def fn(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["ts", "partition", "offset"], kind="stable")
        if state.exists:
            active, email, room, since, lts, lp, lo = state.get
        else:
            active, email, room, since, lts, lp, lo = False, None, None, None, None, None, None
        out = []
        for r in pdf.itertuples(index=False):
            order = (r.ts, r.partition, r.offset)
            if lts is not None and order <= (lts, lp, lo):
                continue
            if r.event == "CHECK_IN":
                active, email, room, since = True, r.email, r.room_number, r.ts
            elif active:
                active, email, room, since = False, None, None, None
            lts, lp, lo = order
            out.append((key[0], r.ts, r.partition, r.offset, active, email, room, since))
        state.update((active, email, room, since, lts, lp, lo))
        yield pd.DataFrame(out, columns=["guest_id", "ts", "partition", "offset", "active", "email", "room_number", "since"])

    return fn


def guest_changes(events: DataFrame) -> DataFrame:
    """Decoded hotel events (stream or batch) to per-guest change rows with an active flag."""
    return events.groupBy("guest_id").applyInPandasWithState(
        guest_state_function(), CHANGE_SCHEMA, GUEST_STATE, "append", GroupStateTimeout.NoTimeout
    )
