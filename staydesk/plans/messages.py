"""Jobs over the captured message topics: strict decoding, dead letters,
notification messages, the security log, presence and the daily digest.

The decoders are plain column expressions, so the same functions serve the
batch jobs here and the streaming jobs in ``staydesk.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.functions import jsonfields as J
from staydesk.functions.timetext import next_daily_slot as slot_after
from staydesk.functions.timetext import whole_seconds_between
from staydesk.operators.prefix import keyed_last_before
from staydesk.sources.tables import Tables
from staydesk.sources.topics import HOTEL_TOPIC, PEOPLE_TOPIC, TOPICS, VISITOR_TOPIC, distinct_records, topic

HOTEL_EVENTS = ("CHECK_IN", "CHECK_OUT")
VISITOR_EVENTS = ("VISITOR_CHECK_IN", "VISITOR_CHECK_OUT")
# Subjects of the notification messages, as guests and hosts receive them.
WELCOME_SUBJECT = "Welcome to the Hotel - Room "  # followed by the room number
WIFI_SUBJECT = "WiFi Login Details"
MENU_SUBJECT = "Today's Restaurant Menu"
HOST_NOTICE_SUBJECT = "Visitor Arrival Notification"
VISITOR_WIFI_SUBJECT = "Temporary WiFi Access"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# ---------------------------------------------------------------------------
# Classification of one record: the reason it is rejected, or null.


def _event_ok(v: Column, allowed: tuple[str, ...]) -> Column:
    return J.is_str(v, "$.event") & J.str_value(v, "$.event").isin(*allowed)


def _hotel_fields_ok(v: Column) -> Column:
    ev = J.str_value(v, "$.event")
    checkin_ok = J.is_str(v, "$.guest.id") & J.is_str(v, "$.guest.email") & J.is_str(v, "$.room.roomNumber")
    return F.when(ev == "CHECK_IN", checkin_ok).otherwise(J.is_str(v, "$.guest.id"))


def _visitor_fields_ok(v: Column) -> Column:
    return F.coalesce(J.type_of(v, "$.visitor").startswith("OBJECT<"), F.lit(False))


def _people_fields_ok(v: Column) -> Column:
    sno = J.int_value(v, "$.sno")
    in_range = F.coalesce(sno.between(INT_MIN, INT_MAX), F.lit(False))
    return in_range & J.is_str(v, "$.name") & J.is_str(v, "$.city")


def rejection_reason(topic_col: Column, v: Column) -> Column:
    """'invalid json', 'unknown event type', 'invalid fields' or null for a valid
    record, given its parsed value."""
    hotel = topic_col == HOTEL_TOPIC
    visitor = topic_col == VISITOR_TOPIC
    people = topic_col == PEOPLE_TOPIC
    return (
        F.when(~J.is_object(v), F.lit("invalid json"))
        .when(hotel & ~_event_ok(v, HOTEL_EVENTS), F.lit("unknown event type"))
        .when(visitor & ~_event_ok(v, VISITOR_EVENTS), F.lit("unknown event type"))
        .when(hotel & ~_hotel_fields_ok(v), F.lit("invalid fields"))
        .when(visitor & ~_visitor_fields_ok(v), F.lit("invalid fields"))
        .when(people & ~_people_fields_ok(v), F.lit("invalid fields"))
        .when(~(hotel | visitor | people), F.lit("unknown topic"))
    )


def with_reason(records: DataFrame) -> DataFrame:
    """Records with ``_v`` (the parsed value), ``reason`` and ``event``, each computed
    once per row (see jsonfields.materialize)."""
    r = records.withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    return J.materialize(r, {"reason": rejection_reason(F.col("topic"), v), "event": J.str_value(v, "$.event")})


# ---------------------------------------------------------------------------
# Decoders


def decode_hotel(records: DataFrame) -> DataFrame:
    """Valid hotel records as (partition, offset, ts, event, guest_id, email, room_number)."""
    r = with_reason(records.filter(F.col("topic") == HOTEL_TOPIC)).filter(F.col("reason").isNull())
    v = F.col("_v")
    checkin = F.col("event") == "CHECK_IN"
    return r.select(
        "partition", "offset", "ts", "event", J.str_value(v, "$.guest.id").alias("guest_id"),
        F.when(checkin, J.str_value(v, "$.guest.email")).alias("email"),
        F.when(checkin, J.str_value(v, "$.room.roomNumber")).alias("room_number"),
    )


def decode_visitor(records: DataFrame) -> DataFrame:
    """Valid visitor records; absent, null or non-string text fields become ''."""
    r = with_reason(records.filter(F.col("topic") == VISITOR_TOPIC)).filter(F.col("reason").isNull())
    v = F.col("_v")
    return r.select(
        "partition", "offset", "ts", "event",
        J.int_value(v, "$.visitor.id").alias("visitor_id"),
        J.str_or_empty(v, "$.visitor.fullName").alias("visitor_name"),
        J.str_or_empty(v, "$.visitor.email").alias("visitor_email"),
        J.str_or_empty(v, "$.visitor.purpose").alias("purpose"),
        J.int_value(v, "$.host.id").alias("host_id"),
        J.str_or_empty(v, "$.host.name").alias("host_name"),
        J.str_or_empty(v, "$.host.email").alias("host_email"),
    )


def decode_person(records: DataFrame) -> DataFrame:
    """Valid person records as (partition, offset, ts, sno, name, city)."""
    r = with_reason(records.filter(F.col("topic") == PEOPLE_TOPIC)).filter(F.col("reason").isNull())
    v = F.col("_v")
    return r.select(
        "partition", "offset", "ts", J.int_value(v, "$.sno").cast("int").alias("sno"),
        J.str_value(v, "$.name").alias("name"), J.str_value(v, "$.city").alias("city"),
    )


def dead_letter_rows(records: DataFrame) -> DataFrame:
    """Rejected records of the three topics with their reason."""
    r = with_reason(records.filter(F.col("topic").isin(*TOPICS)))
    return r.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "ts", "value", "reason")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).topic_records


def deduplicate_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per (topic, partition, offset) of the captured topics."""
    return distinct_records(_records(spark, base))


def decode_hotel_events(spark: SparkSession, base: str) -> DataFrame:
    """Hotel check-in and check-out messages as typed events."""
    return decode_hotel(topic(_records(spark, base), HOTEL_TOPIC))


def decode_visitor_events(spark: SparkSession, base: str) -> DataFrame:
    """Visitor check-in and check-out messages as typed events."""
    return decode_visitor(topic(_records(spark, base), VISITOR_TOPIC))


def decode_people(spark: SparkSession, base: str, fail_fast: bool = False) -> DataFrame:
    """Person records decoded strictly; with fail_fast an invalid record stops the job.

    In fail-fast mode the check sits in an output column, so it is evaluated
    for every record and cannot be pruned away.
    """
    recs = topic(_records(spark, base), PEOPLE_TOPIC)
    if not fail_fast:
        return decode_person(recs).drop("ts")
    r = with_reason(recs)
    v = F.col("_v")
    bad = F.raise_error(F.concat(F.lit("invalid person record at offset "), F.col("offset").cast("string")))
    return r.select(
        "partition", "offset",
        F.when(F.col("reason").isNotNull(), bad).otherwise(J.int_value(v, "$.sno")).cast("int").alias("sno"),
        J.str_value(v, "$.name").alias("name"), J.str_value(v, "$.city").alias("city"),
    )


def topic_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable records of all three topics with the reason."""
    return dead_letter_rows(distinct_records(_records(spark, base)))


# ---------------------------------------------------------------------------
# Messages


def _hotel_message_array(room: Column, wifi_password: str) -> Column:
    room = F.coalesce(room, F.lit(""))
    return F.array(
        F.struct(
            F.lit("welcome").alias("kind"),
            F.concat(F.lit(WELCOME_SUBJECT), room).alias("subject"),
            F.concat(F.lit("Welcome! Your room "), room, F.lit(" is ready. We hope you enjoy your stay.")).alias("body"),
        ),
        F.struct(
            F.lit("wifi").alias("kind"),
            F.lit(WIFI_SUBJECT).alias("subject"),
            F.concat(
                F.lit("Connect to the guest network with login user_"), room, F.lit(" and password "), F.lit(wifi_password), F.lit(".")
            ).alias("body"),
        ),
        F.struct(
            F.lit("menu").alias("kind"),
            F.lit(MENU_SUBJECT).alias("subject"),
            F.concat(F.lit("Room "), room, F.lit(": today's menu is served in the restaurant from 7:00 to 22:00.")).alias("body"),
        ),
    )


def hotel_messages(events: DataFrame, wifi_password: str) -> DataFrame:
    """Three messages per CHECK_IN: welcome, Wi-Fi login and the menu. Check-outs give none."""
    c = events.filter(F.col("event") == "CHECK_IN")
    keep = [x for x in c.columns if x not in ("kind", "subject", "body")]
    return c.select(*keep, F.inline(_hotel_message_array(F.col("room_number"), wifi_password))).withColumn(
        "recipient", F.col("email")
    )


def hotel_notifications(spark: SparkSession, base: str, wifi_password: str = "ask-at-reception") -> DataFrame:
    """Welcome, Wi-Fi and menu messages for each decoded hotel check-in."""
    m = hotel_messages(decode_hotel_events(spark, base), wifi_password)
    return m.select("partition", "offset", "kind", "recipient", "subject", "body")


def _visitor_message_array(host_email, host_name, visitor_name, visitor_email, purpose, wifi_user, wifi_password) -> Column:
    return F.array(
        F.struct(
            F.lit("host_notice").alias("kind"),
            host_email.alias("recipient"),
            F.lit(HOST_NOTICE_SUBJECT).alias("subject"),
            F.concat(
                F.lit("Dear "), host_name, F.lit(", your visitor "), visitor_name, F.lit(" has arrived. Purpose: "), purpose, F.lit("."),
            ).alias("body"),
        ),
        F.struct(
            F.lit("visitor_wifi").alias("kind"),
            visitor_email.alias("recipient"),
            F.lit(VISITOR_WIFI_SUBJECT).alias("subject"),
            F.concat(
                F.lit("Hello "), visitor_name, F.lit(", use login "), F.lit(wifi_user),
                F.lit(" and password "), F.lit(wifi_password), F.lit(" for today's visit."),
            ).alias("body"),
        ),
    )


def visitor_messages(events: DataFrame, wifi_user: str, wifi_password: str) -> DataFrame:
    """Two messages per VISITOR_CHECK_IN: an arrival notice to the host and Wi-Fi access for the visitor."""
    c = events.filter(F.col("event") == "VISITOR_CHECK_IN")
    arr = _visitor_message_array(
        F.col("host_email"), F.col("host_name"), F.col("visitor_name"), F.col("visitor_email"), F.col("purpose"),
        wifi_user, wifi_password,
    )
    return c.select("partition", "offset", "ts", F.inline(arr))


def event_messages(records: DataFrame, wifi_password: str, wifi_user: str, visitor_password: str) -> DataFrame:
    """Hotel and visitor messages of a record set in one pass, in the outbox layout.

    One projection decodes both topics and one generator emits the messages,
    so a streaming plan keeps a single branch after its stateful source.
    """
    r = with_reason(records.filter(F.col("topic").isin(HOTEL_TOPIC, VISITOR_TOPIC))).filter(F.col("reason").isNull())
    v = F.col("_v")
    ev = F.col("event")
    hotel_in = (F.col("topic") == HOTEL_TOPIC) & (ev == "CHECK_IN")
    visitor_in = (F.col("topic") == VISITOR_TOPIC) & (ev == "VISITOR_CHECK_IN")
    email = J.str_value(v, "$.guest.email")
    hotel = F.transform(
        _hotel_message_array(J.str_value(v, "$.room.roomNumber"), wifi_password),
        lambda m: F.struct(F.lit("hotel").alias("source"), J.str_value(v, "$.guest.id").alias("guest_id"), m["kind"].alias("kind"),
                           email.alias("recipient"), m["subject"].alias("subject"), m["body"].alias("body")),
    )
    visitor = F.transform(
        _visitor_message_array(
            J.str_or_empty(v, "$.host.email"), J.str_or_empty(v, "$.host.name"), J.str_or_empty(v, "$.visitor.fullName"),
            J.str_or_empty(v, "$.visitor.email"), J.str_or_empty(v, "$.visitor.purpose"), wifi_user, visitor_password,
        ),
        lambda m: F.struct(F.lit("visitor").alias("source"), F.lit(None).cast("string").alias("guest_id"), m["kind"].alias("kind"),
                           m["recipient"].alias("recipient"), m["subject"].alias("subject"), m["body"].alias("body")),
    )
    msgs = F.when(hotel_in, hotel).when(visitor_in, visitor)
    out = r.select("partition", "offset", F.inline(F.coalesce(msgs, F.array().cast(
        "array<struct<source:string,guest_id:string,kind:string,recipient:string,subject:string,body:string>>"))))
    return out.select("source", "partition", "offset", F.lit(None).cast("timestamp_ntz").alias("tick"), "guest_id", "kind",
                      "recipient", "subject", "body")


def visitor_notifications(
    spark: SparkSession, base: str, wifi_user: str = "visitor", wifi_password: str = "ask-at-front-desk"
) -> DataFrame:
    """Host notices and visitor Wi-Fi messages for each visitor check-in."""
    m = visitor_messages(decode_visitor_events(spark, base), wifi_user, wifi_password)
    return m.select("partition", "offset", "kind", "recipient", "subject", "body")


def security_entries(events: DataFrame) -> DataFrame:
    return events.select(
        "partition", "offset", "ts",
        F.when(F.col("event") == "VISITOR_CHECK_IN", F.lit("ENTERED")).otherwise(F.lit("EXITED")).alias("action"),
        "visitor_name",
    )


def security_log(spark: SparkSession, base: str) -> DataFrame:
    """One ENTERED or EXITED row with the visitor's name per visitor event."""
    return security_entries(decode_visitor_events(spark, base))


# ---------------------------------------------------------------------------
# Time and counts


def next_daily_slot(spark: SparkSession, base: str, hour: int = 8, minute: int = 0) -> DataFrame:
    """The next hour:minute strictly after each hotel record, and the whole seconds to wait."""
    r = topic(_records(spark, base), HOTEL_TOPIC)
    s = slot_after(F.col("ts"), hour, minute)
    return r.select("partition", "offset", "ts", s.alias("slot")).withColumn(
        "wait_seconds", whole_seconds_between(F.col("ts"), F.col("slot"))
    )


def record_events(records: DataFrame) -> DataFrame:
    """Each record with its event: the decoded type, 'person', or 'invalid'."""
    r = with_reason(records)
    ev = (
        F.when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(F.col("topic") == PEOPLE_TOPIC, F.lit("person"))
        .otherwise(F.col("event"))
    )
    return r.withColumn("event", ev)


def hourly_counts(records: DataFrame) -> DataFrame:
    return record_events(records).groupBy(
        F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("window_start"), "topic", "event"
    ).agg(F.count(F.lit(1)).alias("records"))


def hourly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per hour, topic and event over all captured records, late ones included."""
    return hourly_counts(distinct_records(_records(spark, base)))


def select_integer_sno(spark: SparkSession, base: str) -> DataFrame:
    """Person records whose sno is a JSON integer, doubled."""
    r = topic(_records(spark, base), PEOPLE_TOPIC).withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    r = J.materialize(r, {"_obj": J.is_object(v), "_sno": J.int_value(v, "$.sno")})
    return r.filter(F.col("_obj") & F.col("_sno").isNotNull()).select(
        "partition", "offset", F.try_multiply(F.col("_sno"), F.lit(2).cast("bigint")).alias("doubled")
    )


def parse_and_divide(spark: SparkSession, base: str) -> DataFrame:
    """Staged check of the person number: invalid text, then zero, else 100 div it."""
    r = topic(_records(spark, base), PEOPLE_TOPIC).withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    sno = J.field(v, "$.sno")
    text = (
        F.when(J.is_str(v, "$.sno"), J.str_value(v, "$.sno"))
        .when(J.is_int(v, "$.sno"), J.int_value(v, "$.sno").cast("string"))
        .otherwise(F.to_json(sno))
    )
    r = J.materialize(r, {"_keep": J.is_object(v) & sno.isNotNull(), "text": text})
    r = r.filter("_keep").select("partition", "offset", "text")
    n = F.when(F.col("text").rlike(r"^[+-]?[0-9]+\z"), F.col("text").try_cast("int"))
    error = F.when(n.isNull(), F.lit("Invalid number")).when(n == 0, F.lit("Division by zero"))
    return r.select(
        "partition", "offset", "text",
        F.when(error.isNull(), F.expr("100 div try_cast(text AS INT)")).cast("int").alias("result"),
        error.alias("error"),
    )


def nested_prefix_filter(spark: SparkSession, base: str, prefix: str = "C") -> DataFrame:
    """People whose city starts with a prefix (case-sensitive), as '<city> - <sno>'."""
    p = decode_people(spark, base)
    return p.filter(F.col("city").startswith(prefix)).select(
        "partition", "offset", F.concat(F.col("city"), F.lit(" - "), F.col("sno").cast("string")).alias("text")
    )


# ---------------------------------------------------------------------------
# Presence


def present_guests(events: DataFrame) -> DataFrame:
    """Guests whose latest event is a check-in, with its email, room and time.

    The latest event per guest is a max over a struct led by (ts, partition,
    offset): decomposable, so a very active guest collapses map-side.
    """
    last = events.groupBy("guest_id").agg(
        F.max(F.struct("ts", "partition", "offset", "event", "email", "room_number")).alias("l")
    )
    return last.filter(F.col("l.event") == "CHECK_IN").select(
        "guest_id", F.col("l.email").alias("email"), F.col("l.room_number").alias("room_number"), F.col("l.ts").alias("since")
    )


def active_guests(spark: SparkSession, base: str) -> DataFrame:
    """Guests checked in after all hotel events, with email, room and since."""
    return present_guests(decode_hotel_events(spark, base))


def summarize_ids(ids: DataFrame, column: str) -> DataFrame:
    """One row: the number of ids and the ids joined by ',' in text order.

    Ids are sorted and joined within ranges of their leading characters in
    parallel; only the per-range strings meet in the final row.
    """
    t = ids.select(F.col(column).cast("string").alias("t"))
    parts = t.groupBy(F.substring("t", 1, 2).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.array_join(F.sort_array(F.collect_list("t")), ",").alias("s")
    )
    return parts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("active_count"),
        F.coalesce(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("b", "s"))), lambda x: x["s"]), ","), F.lit("")).alias(
            "guest_ids"
        ),
    )


def active_guest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count of active guests and their ids in one row."""
    return summarize_ids(active_guests(spark, base), "guest_id")


def _last_slot_at_or_before(ts: Column, hour: int, minute: int) -> Column:
    today = F.date_trunc("day", ts) + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(minute), F.lit(0))
    return F.when(today <= ts, today).otherwise(today - F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")


def digest_rows(events: DataFrame, bound: DataFrame, hour: int = 8, minute: int = 0) -> DataFrame:
    """(tick, guest_id, email, room_number) for each daily tick and each guest active at it.

    A guest's state after an event holds until the guest's next event, so a
    check-in covers the ticks T with ts < T <= next event time (capped at
    as_of): an event at exactly T is not seen by tick T. The next event per
    guest comes from a skew-safe as-of scan in reverse time order.
    """
    # Events of one guest at the same ts: only the last in (partition, offset)
    # order is ever visible to a tick, so keep that one (a decomposable max).
    last = events.groupBy("guest_id", "ts").agg(
        F.max(F.struct("partition", "offset", "event", "email", "room_number")).alias("l")
    )
    e = last.select("guest_id", "ts", "l.event", "l.email", "l.room_number")
    e = e.withColumn("_rev", -F.unix_micros(F.col("ts").cast("timestamp"))).withColumn("_any", F.lit(True))
    e = keyed_last_before(e, ["guest_id"], "_rev", ["ts"], "_any", prefix="next_")
    e = e.filter(F.col("event") == "CHECK_IN").crossJoin(F.broadcast(bound))  # bound: one row, _as_of
    as_of = F.col("_as_of")
    end = F.least(F.coalesce(F.col("next_ts"), as_of), as_of)
    first = slot_after(F.col("ts"), hour, minute).cast("timestamp_ntz")
    last = _last_slot_at_or_before(end, hour, minute)
    ticks = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<timestamp_ntz>")
    )
    return e.select(F.explode(ticks).alias("tick"), "guest_id", "email", "room_number")


def daily_menu_digest(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """At each daily 08:00 up to as_of, a menu message to every guest active at that moment.

    Without as_of, the digest runs up to the latest captured record.
    """
    events = decode_hotel_events(spark, base)
    if as_of is None:
        bound = _records(spark, base).agg(F.max("ts").alias("_as_of"))
    else:
        bound = spark.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("_as_of"))
    rows = digest_rows(events, bound)
    return rows.select(
        "tick", "guest_id", F.col("email").alias("recipient"), "room_number", F.lit(MENU_SUBJECT).alias("subject"),
        F.concat(F.lit("Good morning! Room "), F.coalesce("room_number", F.lit("")), F.lit(": today's menu is ready in the restaurant.")).alias("body"),
    )


def outbox_rows(spark: SparkSession, base: str, as_of: str | None = None, wifi_password: str = "ask-at-reception",
                wifi_user: str = "visitor", visitor_password: str = "ask-at-front-desk") -> DataFrame:
    """All notification messages in one table: hotel, visitor and daily digest.

    Event messages of both topics come from one decoding pass over the
    distinct records; the digest is appended with its tick.
    """
    recs = distinct_records(_records(spark, base).filter(F.col("topic").isin(HOTEL_TOPIC, VISITOR_TOPIC)))
    ev = event_messages(recs, wifi_password, wifi_user, visitor_password)
    d = daily_menu_digest(spark, base, as_of)
    dd = d.select(
        F.lit("digest").alias("source"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        "tick", "guest_id", F.lit("menu").alias("kind"), "recipient", "subject", "body",
    )
    return ev.unionByName(dd)


def outbox_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Every notification message of the captured topics, once each."""
    return outbox_rows(spark, base)


DIRECTORY_SCHEMA = "sno INT, name STRING, city STRING, changed_at TIMESTAMP_NTZ, partition INT, offset BIGINT, records BIGINT"


def merge_people(directory: DataFrame, people: DataFrame) -> DataFrame:
    """The directory after more person records, each of which is new to it.

    Of one person's records the last by (ts, partition, offset) gives name and city, and all count. So
    neither the order of the records nor how they are split over several merges matters.
    """
    new = people.select("sno", "name", "city", F.col("ts").alias("changed_at"), "partition", "offset", F.lit(1).cast("bigint").alias("records"))
    latest = F.max(F.struct("changed_at", "partition", "offset", "name", "city")).alias("_last")
    d = directory.unionByName(new).groupBy("sno").agg(latest, F.sum("records").alias("records"))
    return d.select("sno", "_last.name", "_last.city", "_last.changed_at", "_last.partition", "_last.offset", "records")


def people_directory(spark: SparkSession, base: str) -> DataFrame:
    """One row per person number: its latest record, and how many valid records it has."""
    people = decode_person(topic(_records(spark, base), PEOPLE_TOPIC))
    return merge_people(spark.createDataFrame([], DIRECTORY_SCHEMA), people).drop("partition", "offset")


def presence_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Guests on whom the hotel topic and the open bookings differ."""
    t = Tables(spark, base)
    active = active_guests(spark, base).select("guest_id", F.col("room_number").alias("topic_room"), F.lit(True).alias("_active"))
    b = t.bookings.where("status = 'CHECKED_IN' AND guest_id IS NOT NULL").select(F.col("guest_id").cast("string").alias("guest_id"), "room_id")
    b = b.join(t.rooms.select(F.col("id").alias("room_id"), "room_number"), "room_id", "left")
    same = F.coalesce(F.col("room_number") == F.col("topic_room"), F.lit(False))
    per_guest = b.join(active, "guest_id", "left").groupBy("guest_id").agg(F.count(F.lit(1)).alias("open_bookings"), F.max(same).alias("_same"))
    j = active.join(per_guest, "guest_id", "full")
    issue = (
        F.when(F.col("open_bookings").isNull(), F.lit("not in bookings"))
        .when(F.col("_active").isNull(), F.lit("not in topic"))
        .when(~F.col("_same"), F.lit("other room"))
    )
    j = j.select("guest_id", issue.alias("issue"), "topic_room", F.coalesce("open_bookings", F.lit(0)).alias("open_bookings"))
    return j.where("issue IS NOT NULL")
