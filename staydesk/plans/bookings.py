"""Booking jobs: admissions, replaces, check-in and check-out events, and the
replay of the whole booking history in log order."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.functions.timetext import parse_db_timestamp
from staydesk.operators.intervals import first_free_slot, overlap_counts
from staydesk.operators.keyed import last_change, match_report, with_new_ids
from staydesk.operators.prefix import keyed_last_before, keyed_prefix_sum
from staydesk.session import cut_lineage, latest_version, publish_snapshots, read_snapshot, snapshot_meta
from staydesk.sources.requests import accepted
from staydesk.sources.tables import SCHEMAS, Tables
from staydesk.sources.topics import HOTEL_TOPIC, publish

BOOKING_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["bookings"].split(", ")]
ROOM_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["rooms"].split(", ")]

NOT_AVAILABLE = "Room is not available for booking"

log = logging.getLogger(__name__)


def _strict_ts(c: Column) -> Column:
    # booking bodies carry yyyy-MM-dd HH:mm:ss with an optional fraction
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} "), parse_db_timestamp(c))


def booking_requests(requests: DataFrame) -> DataFrame:
    """Valid POST /api/bookings requests with parsed stay times."""
    r = accepted(requests, "hotel", "POST /api/bookings")
    r = r.select(
        "req_id", "received_at", "guest_id", "room_id",
        _strict_ts(F.col("check_in_text")).alias("check_in"), _strict_ts(F.col("check_out_text")).alias("check_out"),
    )
    return r.filter(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())


def replace_requests(requests: DataFrame) -> DataFrame:
    """Valid PUT /api/bookings/{id} requests with parsed stay times."""
    r = accepted(requests, "hotel", "PUT /api/bookings/{id}")
    r = r.select(
        "req_id", "received_at", F.col("path_id").alias("booking_id"), "guest_id", "room_id",
        _strict_ts(F.col("check_in_text")).alias("check_in"), _strict_ts(F.col("check_out_text")).alias("check_out"),
        "status",
    )
    return r.filter(F.col("booking_id").isNotNull() & F.col("check_in").isNotNull() & F.col("check_out").isNotNull())


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(F.col(key).alias(f"_{name}_key")).distinct().withColumn(name, F.lit(True))


def annotate_requests(requests: DataFrame, rooms: DataFrame, guests: DataFrame) -> DataFrame:
    """Booking requests with what does not change while the log is replayed:
    whether the room exists and its stored flag, and whether the guest exists."""
    rm = rooms.select(F.col("id").alias("_room"), F.col("is_available").alias("_avail"))
    r = requests.join(rm, F.col("room_id") == F.col("_room"), "left")
    g = _flag(guests, "id", "_guest_ok")
    r = r.join(g, F.col("guest_id") == F.col("__guest_ok_key"), "left").drop("__guest_ok_key")
    return r.withColumn("_guest_ok", F.coalesce("_guest_ok", F.lit(False)))


def decide_admissions(annotated: DataFrame, frees: DataFrame | None = None) -> DataFrame:
    """Admission outcome per annotated request, given the moments rooms are freed.

    Per room the log splits into segments at each moment the room is freed
    (``frees``: room_id, req_id). The first request of a segment with a known
    guest takes the room if the segment starts with the room available: the
    first segment starts with the stored flag, later ones start free. Later
    requests of the segment find the room taken. Segment numbers are a
    skew-safe running count, and the first taker is a min per (room, segment),
    so one very busy room never lands in one task.
    """
    r = annotated.withColumn("_free", F.lit(0))
    if frees is not None:
        f = frees.select("room_id", "req_id").withColumn("_free", F.lit(1))
        both = r.select("req_id", "room_id", "_free").unionByName(f)
        seg = keyed_prefix_sum(both, ["room_id"], "req_id", "_free", "_seg", inclusive=True).filter(F.col("_free") == 0)
        r = r.join(seg.select("req_id", "_seg"), "req_id")
    else:
        r = r.withColumn("_seg", F.lit(0).cast("bigint"))
    cand = r.filter(F.col("_room").isNotNull() & F.col("_guest_ok"))
    first = cand.groupBy("room_id", "_seg").agg(F.min("req_id").alias("_first"))
    r = r.join(first, ["room_id", "_seg"], "left")
    open_at_start = (F.col("_seg") > 0) | F.coalesce(F.col("_avail"), F.lit(False))
    error = (
        F.when(F.col("_room").isNull(), F.lit("Room not found"))
        .when(~open_at_start, F.lit(NOT_AVAILABLE))
        .when(F.col("_first").isNotNull() & (F.col("req_id") > F.col("_first")), F.lit(NOT_AVAILABLE))
        .when(~F.col("_guest_ok"), F.lit("Guest not found"))
    )
    return r.withColumn("error", error).drop("_room", "_avail", "_guest_ok", "_free", "_seg", "_first")


def admission_outcomes(requests: DataFrame, rooms: DataFrame, guests: DataFrame, frees: DataFrame | None = None) -> DataFrame:
    """Decide every booking request in req_id order: admitted or an error."""
    return decide_admissions(annotate_requests(requests, rooms, guests), frees)


def admit(requests: DataFrame, rooms: DataFrame, guests: DataFrame, bookings: DataFrame, frees: DataFrame | None = None) -> DataFrame:
    """Admission outcome per request with booking ids for the admitted ones."""
    o = admission_outcomes(requests, rooms, guests, frees)
    ok = o.filter(F.col("error").isNull())
    ids = with_new_ids(ok.select("req_id"), bookings, "req_id", "booking_id")
    return o.join(ids, "req_id", "left")


def admit_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Admit booking requests for free rooms in log order, rejecting the rest with a reason."""
    t = Tables(spark, base)
    a = admit(booking_requests(t.api_requests), t.rooms, t.guests, t.bookings)
    return a.select(
        "req_id", "booking_id", "guest_id", "room_id", "check_in", "check_out",
        F.when(F.col("error").isNull(), F.lit("CHECKED_IN")).alias("status"), "error",
    )


def _admitted_rows(a: DataFrame) -> DataFrame:
    return a.filter(F.col("error").isNull()).select(
        F.col("booking_id").alias("id"), "guest_id", "room_id", "check_in", "check_out",
        F.lit("CHECKED_IN").alias("status"), F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def publish_admissions(spark: SparkSession, base: str, root: str) -> int:
    """Append admitted bookings and mark their rooms taken; publish both tables together."""
    t = Tables(spark, base)
    a = admit(booking_requests(t.api_requests), t.rooms, t.guests, t.bookings)
    new_bookings = t.bookings.unionByName(_admitted_rows(a))
    taken = a.filter(F.col("error").isNull()).select(F.col("room_id").alias("_r")).distinct()
    rooms = t.rooms.join(taken, F.col("id") == F.col("_r"), "left").select(
        *[F.when(F.col("_r").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_available" else F.col(c) for c in ROOM_COLUMNS]
    )
    return publish_snapshots(root, {"bookings": new_bookings, "rooms": rooms})


def free_room_suggestions(requests: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each booking request of a known room and a real stay, a room that no stored stay overlaps: the requested one if
    it is free, else the one of its category with the lowest id, else none. Availability flags play no part."""
    of_category = rooms.select(F.col("id").alias("room_id"), "category_id")
    stays = bookings.select("room_id", "check_in", "check_out")
    asked = requests.filter("check_out > check_in").select("req_id", "room_id", "check_in", "check_out").join(of_category, "room_id")
    taken = overlap_counts(asked, stays.join(asked.select("room_id").distinct(), "room_id", "left_semi"), "room_id", "req_id", "check_in", "check_out")
    asked = cut_lineage(asked.join(taken, ["req_id", "room_id"]))
    other = first_free_slot(
        asked.filter("overlaps > 0"), of_category, stays, group="category_id", slot="room_id", ask_id="req_id", start="check_in", end="check_out"
    )
    found = asked.join(other.select("req_id", F.col("room_id").alias("other")), "req_id", "left")
    return found.select("req_id", "room_id", F.when(F.col("overlaps") == 0, F.col("room_id")).otherwise(F.col("other")).alias("suggested_room_id"))


def suggest_free_rooms(spark: SparkSession, base: str) -> DataFrame:
    """A room that is free for the whole stay of each booking request: the requested one or another of its category."""
    t = Tables(spark, base)
    return free_room_suggestions(booking_requests(t.api_requests), t.rooms, t.bookings)


def apply_replaces(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Next bookings table: the latest replace per id overwrites the whole row;
    created_at and updated_at become null because the body omits them."""
    last = last_change(replace_requests(requests), "booking_id", "req_id", ["guest_id", "room_id", "check_in", "check_out", "status"])
    c = last.select(*[F.col(x).alias(f"_n_{x}") for x in last.columns], F.lit(True).alias("_hit"))
    j = bookings.join(c, F.col("id") == F.col("_n_booking_id"), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for x in BOOKING_COLUMNS:
        if x in ("guest_id", "room_id", "check_in", "check_out", "status"):
            cols.append(F.when(hit, F.col(f"_n_{x}")).otherwise(F.col(x)).alias(x))
        elif x in ("created_at", "updated_at"):
            cols.append(F.when(hit, F.lit(None).cast("timestamp_ntz")).otherwise(F.col(x)).alias(x))
        else:
            cols.append(F.col(x))
    return j.select(*cols)


def replace_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite whole booking rows from replace requests."""
    t = Tables(spark, base)
    return apply_replaces(t.bookings, t.api_requests)


def publish_replaces(spark: SparkSession, base: str, root: str) -> int:
    """Write the bookings after all replace requests as the next version."""
    return publish_snapshots(root, {"bookings": replace_bookings(spark, base)})


def replace_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each replace request with whether its booking id exists."""
    t = Tables(spark, base)
    return match_report(replace_requests(t.api_requests), t.bookings, "booking_id", "id", ["req_id", "booking_id"])


def _payload_checkin(guest_id: Column, email: Column, room_number: Column) -> Column:
    return F.to_json(
        F.struct(
            F.lit("CHECK_IN").alias("event"),
            F.struct(guest_id.cast("string").alias("id"), email.alias("email")).alias("guest"),
            F.struct(room_number.alias("roomNumber")).alias("room"),
        ),
        {"ignoreNullFields": "false"},
    )


def checkin_events(requests: DataFrame, bookings: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """CHECK_IN payload per check-in request, or the first failing lookup."""
    r = accepted(requests, "hotel", "POST /api/kafka/booking").select("req_id", "received_at", "booking_id")
    b = bookings.select(F.col("id").alias("_b"), F.col("guest_id").alias("_g"), F.col("room_id").alias("_r"))
    g = guests.select(F.col("id").alias("_gid"), F.col("email").alias("_email"))
    rm = rooms.select(F.col("id").alias("_rid"), F.col("room_number").alias("_num"))
    j = (
        r.join(b, F.col("booking_id") == F.col("_b"), "left")
        .join(g, F.col("_g") == F.col("_gid"), "left")
        .join(rm, F.col("_r") == F.col("_rid"), "left")
    )
    error = (
        F.when(F.col("_b").isNull(), F.lit("Booking not found"))
        .when(F.col("_gid").isNull(), F.lit("Guest not found"))
        .when(F.col("_rid").isNull(), F.lit("Room not found"))
    )
    return j.select(
        "req_id", "received_at", "booking_id",
        F.when(error.isNull(), _payload_checkin(F.col("_g"), F.col("_email"), F.col("_num"))).alias("payload"),
        error.alias("error"),
    )


def hotel_checkin_events(spark: SparkSession, base: str) -> DataFrame:
    """Turn check-in requests into CHECK_IN messages or a per-request error."""
    t = Tables(spark, base)
    return checkin_events(t.api_requests, t.bookings, t.guests, t.rooms).drop("received_at")


def checkout_events(requests: DataFrame, bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """CHECK_OUT payload per hotel check-out request, or the first failing lookup."""
    r = accepted(requests, "hotel", "POST /api/kafka/checkout").select("req_id", "received_at", "booking_id")
    b = bookings.select(F.col("id").alias("_b"), F.col("guest_id").alias("_g"), F.col("room_id").alias("room_id"))
    g = guests.select(F.col("id").alias("_gid"))
    j = r.join(b, F.col("booking_id") == F.col("_b"), "left").join(g, F.col("_g") == F.col("_gid"), "left")
    error = F.when(F.col("_b").isNull(), F.lit("Booking not found")).when(F.col("_gid").isNull(), F.lit("Guest not found"))
    payload = F.to_json(
        F.struct(F.lit("CHECK_OUT").alias("event"), F.struct(F.col("_g").cast("string").alias("id")).alias("guest"))
    )
    return j.select(
        "req_id", "received_at", "booking_id", "room_id",
        F.when(error.isNull(), payload).alias("payload"), error.alias("error"),
    )


def hotel_checkout_events(spark: SparkSession, base: str) -> DataFrame:
    """Turn hotel check-out requests into CHECK_OUT messages or a per-request error."""
    t = Tables(spark, base)
    return checkout_events(t.api_requests, t.bookings, t.guests).select("req_id", "booking_id", "payload", "error")


def checkout_effects(bookings: DataFrame, rooms: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next bookings and rooms after accepted check-outs: CHECKED_OUT and the room freed,
    both stamped with the latest accepted request."""
    ok = events.filter(F.col("error").isNull())
    last = ok.groupBy("booking_id").agg(F.max(F.struct("req_id", "received_at")).alias("_l")).select(
        F.col("booking_id").alias("_bid"), F.col("_l.received_at").alias("_at")
    )
    j = bookings.join(last, F.col("id") == F.col("_bid"), "left")
    hit = F.col("_bid").isNotNull()
    new_b = j.select(
        *[
            F.when(hit, F.lit("CHECKED_OUT")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in BOOKING_COLUMNS
        ]
    )
    freed = ok.groupBy("room_id").agg(F.max(F.struct("req_id", "received_at")).alias("_l")).select(
        F.col("room_id").alias("_rid"), F.col("_l.received_at").alias("_at")
    )
    k = rooms.join(freed, F.col("id") == F.col("_rid"), "left")
    hit_r = F.col("_rid").isNotNull()
    new_r = k.select(
        *[
            F.when(hit_r, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_available"
            else F.when(hit_r, F.col("_at")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in ROOM_COLUMNS
        ]
    )
    return new_b, new_r


def apply_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Bookings after accepted hotel check-outs: CHECKED_OUT and stamped."""
    t = Tables(spark, base)
    b, _ = checkout_effects(t.bookings, t.rooms, checkout_events(t.api_requests, t.bookings, t.guests))
    return b


def publish_checkouts(spark: SparkSession, base: str, root: str) -> int:
    """Write the checked-out bookings and freed rooms as one version."""
    t = Tables(spark, base)
    b, r = checkout_effects(t.bookings, t.rooms, checkout_events(t.api_requests, t.bookings, t.guests))
    return publish_snapshots(root, {"bookings": b, "rooms": r})


# ---------------------------------------------------------------------------
# Replay of the whole booking history


def _history_pass(bookings, guests, adm, annotated, reps, cos, outcome, touched_life, top_id):
    """Given which admissions succeed, derive booking states, check-out results,
    room frees and the admission outcomes those frees imply. ``top_id`` is a
    one-row table holding the largest existing booking id."""
    ok = outcome.filter(F.col("error").isNull()).select("req_id")
    born = with_new_ids(adm.join(ok, "req_id", "left_semi"), top_id, "req_id", "id")
    base_rows = bookings.select(*BOOKING_COLUMNS, F.lit(-1).cast("bigint").alias("birth")).unionByName(
        born.select(
            "id", "guest_id", "room_id", "check_in", "check_out", F.lit("CHECKED_IN").alias("status"),
            F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
            F.col("req_id").alias("birth"),
        )
    )
    # Lifetimes of the bookings the log touches: existing ones (found once, before
    # the passes) and the ones this pass's admissions create.
    life = touched_life.unionByName(
        born.select("id", F.col("req_id").alias("birth"), F.col("guest_id").alias("g0"), F.col("room_id").alias("r0"))
    )
    # Per booking, the events in log order: replaces carry new values, check-outs ask for the state.
    ev = reps.select(
        F.col("booking_id").alias("id"), "req_id", "received_at", F.lit(True).alias("is_rep"),
        "guest_id", "room_id", "check_in", "check_out", "status",
    ).unionByName(
        cos.select(
            F.col("booking_id").alias("id"), "req_id", "received_at", F.lit(False).alias("is_rep"),
            F.lit(None).cast("bigint").alias("guest_id"), F.lit(None).cast("bigint").alias("room_id"),
            F.lit(None).cast("timestamp_ntz").alias("check_in"), F.lit(None).cast("timestamp_ntz").alias("check_out"),
            F.lit(None).cast("string").alias("status"),
        )
    )
    ev = ev.join(life, "id", "left").withColumn("exists", F.col("birth").isNotNull() & (F.col("req_id") > F.col("birth")))
    ev = ev.withColumn("eff_rep", F.col("is_rep") & F.col("exists"))
    ev = keyed_last_before(ev, ["id"], "req_id", ["guest_id", "room_id"], "eff_rep")
    ev = ev.withColumn("cur_room", F.when(F.col("prev_req_id").isNotNull(), F.col("prev_room_id")).otherwise(F.col("r0")))
    ev = ev.withColumn("cur_guest", F.when(F.col("prev_req_id").isNotNull(), F.col("prev_guest_id")).otherwise(F.col("g0")))
    g = guests.select(F.col("id").alias("_gk")).withColumn("_gok", F.lit(True))
    ev = ev.join(g, F.col("cur_guest") == F.col("_gk"), "left")
    ev = ev.withColumn("co_ok", ~F.col("is_rep") & F.col("exists") & F.coalesce("_gok", F.lit(False)))
    ev = cut_lineage(ev.drop("_gk", "_gok"))  # read by the frees below and by the final rows
    frees = ev.filter("co_ok").select(F.col("cur_room").alias("room_id"), "req_id")
    new_outcome = decide_admissions(annotated, frees).select("req_id", "error")
    return base_rows, life, ev, new_outcome


WINDOW = 50_000  # log entries that are settled one by one where the passes disagree


def _settle(start: int, window: int, log_entries: DataFrame, annotated: DataFrame, guests: DataFrame, outcome: DataFrame, life: DataFrame, ev: DataFrame, top_id: DataFrame) -> DataFrame:
    """(req_id, error) of the booking requests among the next ``window`` log entries from ``start`` on, applied one by one.

    Everything before start is known: ``outcome``, ``life`` and ``ev`` are right there. Only these entries and the rooms and bookings
    that they name are gathered, so the size is the same however long the log is.
    """
    entries = log_entries.filter(F.col("req_id") >= start).orderBy("req_id").limit(window).collect()
    named = log_entries.filter(F.col("req_id").between(start, entries[-1]["req_id"]))
    admitted = outcome.filter(F.col("error").isNull() & (F.col("req_id") < start)).join(annotated.select("req_id", "room_id"), "req_id")
    freed = ev.filter(F.col("co_ok") & (F.col("req_id") < start)).select("req_id", F.col("cur_room").alias("room_id"), F.lit(True).alias("free"))
    moves = admitted.select("req_id", "room_id", F.lit(False).alias("free")).unionByName(freed)
    stored = annotated.select(F.lit(-1).cast("bigint").alias("req_id"), "room_id", F.coalesce("_avail", F.lit(False)).alias("free"))
    wanted = named.filter("kind = 'create'").select("room_id").distinct()
    last_move = moves.unionByName(stored).join(wanted, "room_id", "left_semi").groupBy("room_id").agg(F.max(F.struct("req_id", "free")).alias("last"))
    free = {r["room_id"]: r["last"]["free"] for r in last_move.collect()}

    replaced = ev.filter(F.col("eff_rep") & (F.col("req_id") < start)).select("id", "req_id", "guest_id", "room_id")
    born = life.filter(F.col("birth") < start).select("id", F.col("birth").alias("req_id"), F.col("g0").alias("guest_id"), F.col("r0").alias("room_id"))
    wanted = named.filter("kind <> 'create'").select(F.col("booking_id").alias("id")).distinct()
    state = last_change(born.unionByName(replaced).join(wanted, "id", "left_semi"), "id", "req_id", ["guest_id", "room_id"])
    known = guests.select(F.col("id").alias("guest_id"), F.lit(True).alias("known"))
    held = {r["id"]: (r["room_id"], bool(r["known"])) for r in state.join(known, "guest_id", "left").collect()}

    next_id = (top_id.first()["id"] or 0) + admitted.count() + 1
    decided = []
    for e in entries:
        if e["kind"] == "create":
            error = None if e["guest_known"] and free[e["room_id"]] else "Guest not found" if free[e["room_id"]] else NOT_AVAILABLE
            if error is None:
                free[e["room_id"]] = False
                held[next_id] = (e["room_id"], True)
                next_id += 1
            decided.append((e["req_id"], error))
        elif e["booking_id"] in held:
            if e["kind"] == "replace":
                held[e["booking_id"]] = (e["room_id"], e["guest_known"])
            elif held[e["booking_id"]][1]:
                free[held[e["booking_id"]][0]] = True
    return outcome.sparkSession.createDataFrame(decided, "req_id bigint, settled string")


def _log_entries(annotated: DataFrame, reps: DataFrame, cos: DataFrame, guests: DataFrame) -> DataFrame:
    """What a one-by-one replay needs of every request that can change or meet a room's state."""
    known = guests.select(F.col("id").alias("guest_id"), F.lit(True).alias("guest_known"))
    none = F.lit(None).cast("bigint")
    creates = annotated.filter(F.col("_room").isNotNull()).select("req_id", F.lit("create").alias("kind"), "room_id", none.alias("booking_id"), F.col("_guest_ok").alias("guest_known"))
    replaces = reps.join(known, "guest_id", "left").select("req_id", F.lit("replace").alias("kind"), "room_id", "booking_id", F.coalesce("guest_known", F.lit(False)).alias("guest_known"))
    checkouts = cos.select("req_id", F.lit("checkout").alias("kind"), none.alias("room_id"), "booking_id", F.lit(False).alias("guest_known"))
    return creates.unionByName(replaces).unionByName(checkouts)


def replay_booking_history(bookings: DataFrame, rooms: DataFrame, guests: DataFrame, requests: DataFrame, window: int = WINDOW):
    """Apply every booking create, replace and check-out in req_id order, one at a time.

    Whether a booking request is admitted depends on the room being free, which
    depends on earlier check-outs, which depend on booking ids handed out by
    earlier admissions. The replay starts from the admissions that ignore
    check-outs and recomputes outcomes from the frees they imply until nothing
    changes. An outcome depends only on earlier requests, so the fixed point
    is the one-at-a-time result. Every pass is a set of joins, aggregates and
    blocked scans; the outcome table is checkpointed between passes.

    A pass only sees the check-outs of bookings that the one before it knew, so alone it
    would move one stay ahead in a room where guests come and go. Where a pass disagrees
    with the last, the next ``window`` log entries are therefore applied one by one,
    which settles all their stays at once; the passes after it check and settle the rest.

    Returns (bookings, rooms) after the whole log.
    """
    # Decoded once and materialised: every pass reads them again.
    adm = cut_lineage(booking_requests(requests))
    reps = cut_lineage(replace_requests(requests))
    cos = cut_lineage(accepted(requests, "hotel", "POST /api/kafka/checkout").select("req_id", "received_at", "booking_id"))
    annotated = cut_lineage(annotate_requests(adm, rooms, guests))
    top_id = cut_lineage(bookings.agg(F.max("id").alias("id")))
    touched = reps.select(F.col("booking_id").alias("id")).union(cos.select(F.col("booking_id").alias("id"))).distinct()
    touched_life = cut_lineage(
        bookings.join(touched, "id", "left_semi").select(
            "id", F.lit(-1).cast("bigint").alias("birth"), F.col("guest_id").alias("g0"), F.col("room_id").alias("r0")
        )
    )
    outcome = cut_lineage(decide_admissions(annotated).select("req_id", "error"))
    log_entries = _log_entries(annotated, reps, cos, guests)
    passes = 1
    while True:
        base_rows, life, ev, new_outcome = _history_pass(bookings, guests, adm, annotated, reps, cos, outcome, touched_life, top_id)
        new_outcome = cut_lineage(new_outcome)
        diff = new_outcome.alias("n").join(outcome.alias("o"), "req_id").filter(
            ~F.col("n.error").eqNullSafe(F.col("o.error"))
        )
        wrong = diff.agg(F.min("req_id")).first()[0]
        if wrong is None:
            break
        settled = _settle(wrong, window, log_entries, annotated, guests, outcome, life, ev, top_id)
        outcome = cut_lineage(
            new_outcome.join(settled.withColumn("_done", F.lit(True)), "req_id", "left").select(
                "req_id", F.when(F.col("_done"), F.col("settled")).otherwise(F.col("error")).alias("error")
            )
        )
        passes += 1
    log.info("booking history converged after %d passes", passes)
    # Final booking rows: latest effective replace, then a later successful check-out.
    eff = ev.filter(F.col("eff_rep") | F.col("co_ok"))
    last = eff.groupBy("id").agg(
        F.max(F.when(F.col("eff_rep"), F.struct("req_id", "guest_id", "room_id", "check_in", "check_out", "status"))).alias("rep"),
        F.max(F.when(F.col("co_ok"), F.struct("req_id", "received_at"))).alias("co"),
    )
    j = base_rows.join(last, "id", "left")
    has_rep = F.col("rep").isNotNull()
    co_after = F.col("co").isNotNull() & (~has_rep | (F.col("co.req_id") > F.col("rep.req_id")))

    def pick(c):
        return F.when(has_rep, F.col(f"rep.{c}")).otherwise(F.col(c))

    final_b = j.select(
        "id", pick("guest_id").alias("guest_id"), pick("room_id").alias("room_id"),
        pick("check_in").alias("check_in"), pick("check_out").alias("check_out"),
        F.when(co_after, F.lit("CHECKED_OUT")).otherwise(pick("status")).alias("status"),
        F.when(has_rep, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(co_after, F.col("co.received_at")).when(has_rep, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    # Final rooms: the last availability change per room wins; only check-outs stamp the room.
    takes = outcome.filter(F.col("error").isNull()).join(adm.select("req_id", "room_id", "received_at"), "req_id").select(
        "room_id", "req_id", F.lit(False).alias("avail"), F.lit(None).cast("timestamp_ntz").alias("at")
    )
    frees = ev.filter("co_ok").select(F.col("cur_room").alias("room_id"), "req_id", F.lit(True).alias("avail"), F.col("received_at").alias("at"))
    lastr = takes.unionByName(frees).groupBy("room_id").agg(
        F.max(F.struct("req_id", "avail")).alias("l"), F.max(F.when(F.col("avail"), F.struct("req_id", "at"))).alias("freed")
    )
    k = rooms.join(lastr, F.col("id") == F.col("room_id"), "left")
    final_r = k.select(
        *[
            F.when(F.col("l").isNotNull(), F.col("l.avail")).otherwise(F.col(c)).alias(c) if c == "is_available"
            else F.when(F.col("freed").isNotNull(), F.col("freed.at")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else rooms[c]
            for c in ROOM_COLUMNS
        ]
    )
    return final_b, final_r


def booking_history_replay(spark: SparkSession, base: str) -> DataFrame:
    """Final bookings after replaying creates, replaces and check-outs in log order."""
    t = Tables(spark, base)
    b, _ = replay_booking_history(t.bookings, t.rooms, t.guests, t.api_requests)
    return b


def publish_booking_history(spark: SparkSession, base: str, root: str) -> int:
    """Replay the booking log into a new version of bookings and rooms.

    Each version records the last req_id it applied. When the root already
    holds a version, the replay resumes from that snapshot with only the
    later requests, so a stopped run continues where it left off.
    """
    t = Tables(spark, base)
    done = latest_version(spark, root)
    if done is None:
        bk, rm, reqs = t.bookings, t.rooms, t.api_requests
    else:
        last = snapshot_meta(spark, root, done).get("last_req_id", -1)
        bk, rm = read_snapshot(spark, root, "bookings", done), read_snapshot(spark, root, "rooms", done)
        reqs = t.api_requests.filter(F.col("req_id") > F.lit(last))
    top = reqs.agg(F.max("req_id")).first()[0]
    b, r = replay_booking_history(bk, rm, t.guests, reqs)
    meta = {"last_req_id": int(top)} if top is not None else snapshot_meta(spark, root)
    return publish_snapshots(root, {"bookings": b, "rooms": r}, meta)


def publish_hotel_events(spark: SparkSession, base: str, folder: str) -> None:
    """Publish CHECK_IN and CHECK_OUT payloads to the hotel topic; failed requests send nothing."""
    t = Tables(spark, base)
    ins = checkin_events(t.api_requests, t.bookings, t.guests, t.rooms).select("req_id", "received_at", "payload")
    outs = checkout_events(t.api_requests, t.bookings, t.guests).select("req_id", "received_at", "payload")
    publish(ins.unionByName(outs), HOTEL_TOPIC, folder)
