"""Hotel stay reports: nights, amounts, occupancy and per-guest scans of bookings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from staydesk.functions.text import render_template
from staydesk.functions.cleansing import convert_readings

from staydesk.functions import money
from staydesk.functions.stays import MONEY, nights, with_stay_amounts
from staydesk.operators.intervals import explode_nights, night_dates, overlapping_pairs
from staydesk.operators.prefix import keyed_prefix_sums, keyed_row_index
from staydesk.session import publish_snapshots
from staydesk.sources.topics import append_new
from staydesk.sources.tables import Tables


def _amounts(t: Tables) -> DataFrame:
    return with_stay_amounts(t.bookings, t.rooms, t.room_categories)


def stay_report(guests: DataFrame, stays: DataFrame) -> DataFrame:
    """Per guest: bookings, nights, amount and last check-in (zeros without bookings)."""
    per_guest = stays.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights").alias("nights"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.max("check_in").alias("last_check_in"),
    )
    g = guests.select(F.col("id").alias("guest_id"), "full_name")
    return g.join(per_guest, "guest_id", "left").select(
        "guest_id",
        "full_name",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("nights", F.lit(0)).cast("bigint").alias("nights"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).cast(MONEY).alias("amount"),
        "last_check_in",
    )


def guest_stay_report(spark: SparkSession, base: str) -> DataFrame:
    """Per guest: bookings, nights, spend and last stay."""
    t = Tables(spark, base)
    return stay_report(t.guests, _amounts(t))


def guest_booking_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per guest, the exact sum of booking amounts; 0.00 without bookings."""
    r = guest_stay_report(spark, base)
    return r.select("guest_id", F.col("amount").alias("total"))


def settle_amounts(spark: SparkSession, base: str, step: Decimal = Decimal("0.05")) -> DataFrame:
    """Each guest's total rounded to a cash step (halves up), then to two places."""
    r = guest_booking_totals(spark, base)
    return r.select("guest_id", "total", money.cash_round(F.col("total"), Decimal(step)).alias("settled"))


def _nights(t: Tables) -> DataFrame:
    return t.bookings.select("id", "guest_id", "room_id", nights(F.col("check_in"), F.col("check_out")).alias("nights"))


def fold_sum_nights(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """seed + total nights of all bookings; the seed alone for no bookings."""
    n = _nights(Tables(spark, base))
    return n.agg((F.lit(seed) + F.coalesce(F.sum("nights"), F.lit(0))).cast("bigint").alias("total"))


def nights_sum_and_mean(spark: SparkSession, base: str) -> DataFrame:
    """Total nights, booking count and the mean truncated toward zero (null for none)."""
    n = _nights(Tables(spark, base))
    a = n.agg(F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("total"), F.count(F.lit(1)).alias("bookings"))
    return a.select(
        "total", "bookings", F.when(F.col("bookings") > 0, F.expr("total div bookings")).cast("bigint").alias("mean")
    )


def max_booked_nights(spark: SparkSession, base: str) -> DataFrame:
    """The longest stay in nights; null when there are no bookings."""
    return _nights(Tables(spark, base)).agg(F.max("nights").cast("bigint").alias("max_nights"))


def running_nights(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Per guest, n+1 prefix sums of nights in booking-id order, the seed first."""
    n = _nights(Tables(spark, base))
    p = keyed_prefix_sums(n, ["guest_id"], "id", {"running": "nights", "position": F.lit(1)})
    rows = p.select(
        "guest_id",
        "position",
        (F.col("running") + F.lit(seed)).cast("bigint").alias("running_total"),
    )
    seeds = n.select("guest_id").distinct().select(
        "guest_id", F.lit(0).cast("bigint").alias("position"), F.lit(seed).cast("bigint").alias("running_total")
    )
    return rows.unionByName(seeds)


def remaining_nights(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Per guest, n+1 suffix sums of nights in booking-id order, the seed last."""
    n = _nights(Tables(spark, base))
    p = keyed_prefix_sums(n, ["guest_id"], "id", {"running": "nights", "position": F.lit(1)}, totals={"running": "key_total"})
    rows = p.select(
        "guest_id",
        "position",
        (F.lit(seed) + F.col("key_total") - F.col("running")).cast("bigint").alias("remaining_total"),
    )
    firsts = n.groupBy("guest_id").agg(F.sum("nights").alias("t")).select(
        "guest_id", F.lit(0).cast("bigint").alias("position"), (F.lit(seed) + F.col("t")).cast("bigint").alias("remaining_total")
    )
    return rows.unionByName(firsts)


def booking_row_index(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based position of each booking among its guest's bookings by id."""
    b = Tables(spark, base).bookings.select("id", "guest_id")
    return keyed_row_index(b, ["guest_id"], "id", "index").select("id", "guest_id", "index")


def first_match(spark: SparkSession, base: str) -> DataFrame:
    """Per guest, the lowest-id booking still CHECKED_IN."""
    b = Tables(spark, base).bookings.filter(F.col("status") == "CHECKED_IN")
    # min over a struct led by id is a decomposable aggregate: partial
    # aggregation collapses a hot guest before the shuffle.
    m = b.groupBy("guest_id").agg(F.min(F.struct("id", "room_id", "check_in")).alias("m"))
    return m.select(
        "guest_id", F.col("m.id").alias("booking_id"), F.col("m.room_id").alias("room_id"), F.col("m.check_in").alias("check_in")
    )


def high_value_stays(spark: SparkSession, base: str, threshold: Decimal = Decimal("500")) -> DataFrame:
    """Checked-out stays whose amount is strictly above a threshold, labelled."""
    a = _amounts(Tables(spark, base)).filter(
        (F.col("status") == "CHECKED_OUT") & (F.col("amount") > F.lit(Decimal(threshold)))
    )
    label = F.concat(
        F.lit("Booking #"), F.col("id").cast("string"), F.lit(" -> ₹"), F.col("amount").cast("decimal(38,2)").cast("string")
    )
    return a.select("id", F.col("amount").cast(MONEY).alias("amount"), label.alias("label"))


def filter_map_nights(spark: SparkSession, base: str, mode: str = "collect") -> DataFrame:
    """100 div nights where nights > 0: 'collect' drops other bookings, 'lift' keeps them as null."""
    n = _nights(Tables(spark, base))
    value = F.when(F.col("nights") > 0, F.expr("100 div nights")).cast("bigint")
    if mode == "collect":
        return n.filter(F.col("nights") > 0).select("id", value.alias("value"))
    if mode == "lift":
        return n.select("id", value.alias("value"))
    raise ValueError("mode must be 'collect' or 'lift'")


def occupancy_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Average nights per booking for each room; an error instead of dividing by zero."""
    t = Tables(spark, base)
    per_room = _nights(t).groupBy("room_id").agg(F.sum("nights").alias("a"), F.count(F.lit(1)).alias("b"))
    r = t.rooms.select(F.col("id").alias("room_id"))
    j = r.join(per_room, "room_id", "left").fillna(0, ["a", "b"])
    zero = F.col("b") == 0
    return j.select(
        "room_id",
        F.when(~zero, F.col("a").cast("double") / F.col("b")).alias("ratio"),
        F.when(zero, F.lit(-1)).otherwise(F.expr("a div b")).cast("bigint").alias("int_ratio"),
        F.when(zero, F.lit("Division by zero")).alias("error"),
    )


def stay_payment_fees(spark: SparkSession, base: str, kind: str = "payment") -> DataFrame:
    """Amount plus fee per booking: payment fee (2 below 100, else 2%) or refund fee (3%)."""
    a = _amounts(Tables(spark, base))
    amount = F.col("amount")
    if kind == "payment":
        fee = money.payment_fee(amount)
    elif kind == "refund":
        fee = money.refund_fee(amount)
    else:
        raise ValueError("kind must be 'payment' or 'refund'")
    fee = fee.cast("decimal(38,4)")
    return a.select("id", amount.cast(MONEY).alias("amount"), fee.alias("fee"), (amount + fee).cast("decimal(38,4)").alias("total"))


def tier_pricing(spark: SparkSession, base: str) -> DataFrame:
    """Category prices after the tier discount: gold 20% off, silver 10% off."""
    c = Tables(spark, base).room_categories
    tier = F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+\z", ""))
    rate = money.tier_rate(tier)
    price = F.col("price_per_night")
    return c.select("id", tier.alias("tier"), (price - price * rate).cast("decimal(38,4)").alias("price"))


def category_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Bookings, nights and exact revenue per category and check-in month."""
    a = _amounts(Tables(spark, base)).filter(F.col("category_known"))
    return a.groupBy(F.trunc("check_in", "month").alias("month"), "category_id").agg(
        F.first("category_name").alias("category_name"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights").cast("bigint").alias("nights"),
        F.sum("amount").cast(MONEY).alias("revenue"),
    ).select("month", "category_id", "category_name", "bookings", "nights", "revenue")


def occupancy_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Rooms occupied per night across the booking history, with the occupancy rate."""
    t = Tables(spark, base)
    per_night = explode_nights(t.bookings.select("room_id", "check_in", "check_out")).groupBy("night").agg(
        F.countDistinct("room_id").alias("occupied_rooms"), F.count(F.lit(1)).alias("bookings")
    )
    total = t.rooms.agg(F.count(F.lit(1)).alias("total_rooms"))
    return per_night.crossJoin(total).select(
        "night",
        "occupied_rooms",
        "bookings",
        "total_rooms",
        (F.col("occupied_rooms") / F.col("total_rooms")).cast("double").alias("occupancy"),
    )


def room_night_grid(spark: SparkSession, base: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Every room crossed with every night in [start, stop), marked occupied or free.

    Without dates the range is the whole booking history (first check-in date to
    last check-out date). Stays are cut to the range before their nights are listed, so one that
    never ends costs no more than the range.
    """
    t = Tables(spark, base)
    b = t.bookings.select("room_id", F.to_date("check_in").alias("from"), F.to_date("check_out").alias("to"))
    given = [F.lit(x).cast("date") for x in (start, stop)]
    if start is None or stop is None:
        span = b.agg(F.coalesce(given[0], F.min("from")).alias("lo"), F.coalesce(given[1], F.max("to")).alias("hi"))
    else:
        span = spark.range(1).select(given[0].alias("lo"), given[1].alias("hi"))
    span = F.broadcast(span)  # one row
    nights_of = lambda df, lo, hi: df.crossJoin(span).select("room_id", F.explode(night_dates(lo, hi)).alias("night"))
    occupied = nights_of(b, F.greatest("from", "lo"), F.least("to", "hi")).distinct().withColumn("occupied", F.lit(True))
    grid = nights_of(t.rooms.select(F.col("id").alias("room_id")), F.col("lo"), F.col("hi"))
    return grid.join(occupied, ["room_id", "night"], "left").select("room_id", "night", F.coalesce("occupied", F.lit(False)).alias("occupied"))


def overlapping_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of bookings of the same room whose stays overlap (double bookings)."""
    b = Tables(spark, base).bookings.select("id", "room_id", "check_in", "check_out")
    return overlapping_pairs(b, key="room_id")


def approx_distinct_guests_by_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct guests per check-in day (relative sd ``rsd``)."""
    b = Tables(spark, base).bookings
    return b.groupBy(F.to_date("check_in").alias("day")).agg(
        F.approx_count_distinct("guest_id", rsd).cast("bigint").alias("distinct_guests")
    )


def approx_stay_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of nights per stay for each room category.

    percentile_approx keeps a bounded quantile summary per group, with rank
    error at most 1/accuracy of the group's rows.
    """
    t = Tables(spark, base)
    a = with_stay_amounts(t.bookings, t.rooms, t.room_categories).filter(
        F.col("room_known") & (F.col("nights") > 0)
    )
    q = a.groupBy("category_id").agg(F.percentile_approx("nights", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "category_id",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def list_available_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Rooms whose availability flag is set; bookings play no part."""
    return Tables(spark, base).rooms.filter(F.col("is_available"))


def room_category_labels(spark: SparkSession, base: str, default: str = "unknown") -> DataFrame:
    """Each room with its category name, or a default when the category is missing."""
    t = Tables(spark, base)
    c = t.room_categories.select(F.col("id").alias("category_id"), F.col("name"))
    return t.rooms.select(F.col("id").alias("room_id"), "category_id").join(c, "category_id", "left").select(
        "room_id", "category_id", F.coalesce("name", F.lit(default)).alias("category_name")
    )


def room_bag_except(spark: SparkSession, base: str) -> DataFrame:
    """Room numbers left after removing one occurrence per checked-in booking of an existing room.

    Multiset difference by counts: per room number, the count of rooms minus the
    count of checked-in bookings of rooms with that number, kept when positive.
    Both sides are aggregated before they meet, so a hot room costs one row.
    """
    t = Tables(spark, base)
    rooms = t.rooms.select(F.col("id").alias("room_id"), "room_number")
    have = rooms.groupBy("room_number").agg(F.count(F.lit(1)).alias("have"))
    taken = (
        t.bookings.filter(F.col("status") == "CHECKED_IN")
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(rooms, "room_id")
        .groupBy("room_number")
        .agg(F.sum("n").alias("taken"))
    )
    j = have.join(taken, "room_number", "left").select(
        "room_number", (F.col("have") - F.coalesce("taken", F.lit(0))).cast("bigint").alias("remaining")
    )
    return j.filter(F.col("remaining") > 0)


def category_deletions(categories: DataFrame, rooms: DataFrame, bookings: DataFrame, requested: DataFrame) -> DataFrame:
    """Outcome per requested category id: 'not found', 'blocked' (a room of it is
    booked, nothing deleted) or 'deleted' with the number of its rooms removed."""
    req = requested.select(F.col("category_id")).distinct()
    known = categories.select(F.col("id").alias("category_id")).withColumn("_known", F.lit(True))
    r = rooms.select(F.col("id").alias("room_id"), "category_id").join(req, "category_id", "left_semi")
    booked = bookings.select("room_id").join(r.select("room_id"), "room_id", "left_semi").distinct()
    per_cat = r.join(booked.withColumn("_booked", F.lit(1)), "room_id", "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("_rooms"), F.max(F.coalesce("_booked", F.lit(0))).alias("_blocked")
    )
    j = req.join(known, "category_id", "left").join(per_cat, "category_id", "left")
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("not found"))
        .when(F.coalesce(F.col("_blocked"), F.lit(0)) == 1, F.lit("blocked"))
        .otherwise(F.lit("deleted"))
    )
    return j.select(
        "category_id", outcome.alias("outcome"),
        F.when(outcome == "deleted", F.coalesce("_rooms", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rooms_deleted"),
    )


def delete_room_categories(spark: SparkSession, base: str, category_ids: list[int] | None = None) -> DataFrame:
    """Delete room categories with their rooms, refusing any category with a booked room.

    Without ids, every category id the tables mention (categories and the
    rooms' references) is requested.
    """
    t = Tables(spark, base)
    if category_ids is None:
        requested = t.room_categories.select(F.col("id").alias("category_id")).union(t.rooms.select("category_id"))
    else:
        requested = spark.createDataFrame([(int(i),) for i in category_ids], "category_id bigint")
    return category_deletions(t.room_categories, t.rooms, t.bookings, requested)


def publish_category_deletions(spark: SparkSession, base: str, root: str, category_ids: list[int]) -> int:
    """Write the categories and rooms without the deleted categories, as one version."""
    t = Tables(spark, base)
    req = spark.createDataFrame([(int(i),) for i in category_ids], "category_id bigint")
    gone = category_deletions(t.room_categories, t.rooms, t.bookings, req).filter(F.col("outcome") == "deleted")
    cats = t.room_categories.join(gone.select(F.col("category_id").alias("id")), "id", "left_anti")
    rooms = t.rooms.join(gone.select("category_id"), "category_id", "left_anti").select(*t.rooms.columns)
    return publish_snapshots(root, {"room_categories": cats, "rooms": rooms})


def room_temperatures(spark: SparkSession, base: str) -> DataFrame:
    """Every room reading with its value in the other temperature scale."""
    return convert_readings(Tables(spark, base).readings)


def patched_room_properties(spark: SparkSession, base: str, read: str = "view", default: str = "none") -> DataFrame:
    """Room properties after the logged changes, and one property of each room or a default.

    Per room and name the change with the highest seq wins; a null value removes the property. Of a
    name stored twice, the last one counts. Names are compared exactly. Changes of rooms without a property row do nothing.
    """
    t = Tables(spark, base)
    last = t.property_changes.where("name IS NOT NULL").groupBy("room_id", "name").agg(F.max(F.struct("seq", "value")).alias("last"))
    entry = F.struct("name", F.col("last.value").alias("value"))
    patches = last.groupBy("room_id").agg(F.collect_list(entry).alias("patch"))
    none = F.array().cast("array<struct<name:string,value:string>>")
    rooms = t.room_properties.join(patches, "room_id", "left")
    rooms = rooms.select("room_id", F.coalesce("properties", none).alias("old"), F.coalesce("patch", none).alias("patch"))
    later = lambda i: F.slice("old", i + 2, F.size("old"))
    named = lambda entries, x: F.exists(entries, lambda y: y["name"] == x["name"])
    kept = F.filter("old", lambda x, i: x["name"].isNotNull() & ~named(F.col("patch"), x) & ~F.coalesce(named(later(i), x), F.lit(False)))
    put = F.filter("patch", lambda x: x["value"].isNotNull())
    out = rooms.select("room_id", F.array_sort(F.concat(kept, put)).alias("properties"))
    found = F.get(F.filter("properties", lambda x: x["name"] == read), F.lit(0))["value"]
    return out.withColumn(read, F.coalesce(found, F.lit(default)))


def _availability(t: Tables) -> DataFrame:
    """Rooms with the number of their open bookings."""
    n = t.bookings.where("status = 'CHECKED_IN'").groupBy(F.col("room_id").alias("id")).agg(F.count(F.lit(1)).alias("_open"))
    return t.rooms.join(n, "id", "left").withColumn("_open", F.coalesce("_open", F.lit(0)))


def repair_room_availability(spark: SparkSession, base: str) -> DataFrame:
    """Rooms whose availability flag contradicts their open bookings."""
    wrong = ~F.col("is_available").eqNullSafe(F.col("_open") == 0)
    return _availability(Tables(spark, base)).where(wrong).select(
        F.col("id").alias("room_id"), "room_number", F.col("is_available").alias("was_available"), F.col("_open").alias("open_bookings")
    )


def publish_room_availability(spark: SparkSession, base: str, root: str) -> int:
    """Write the next rooms version with every availability flag put right."""
    t = Tables(spark, base)
    return publish_snapshots(root, {"rooms": _availability(t).withColumn("is_available", F.col("_open") == 0).select(t.rooms.columns)})


RECEIPT = "Dear {full_name}, thank you for staying in room {room_number}. Nights: {nights}. Total: {amount}."


def stay_receipts(spark: SparkSession, base: str, template: str = RECEIPT) -> DataFrame:
    """A letter for every finished stay whose guest, room and category exist."""
    t = Tables(spark, base)
    stays = t.bookings.where("status = 'CHECKED_OUT'").select("id", "guest_id", "room_id", nights(F.col("check_in"), F.col("check_out")).alias("nights"))
    guests = t.guests.select(F.col("id").alias("guest_id"), "full_name", "email")
    rooms = t.rooms.select(F.col("id").alias("room_id"), "room_number", "category_id")
    prices = t.room_categories.select(F.col("id").alias("category_id"), "price_per_night")
    j = stays.join(guests, "guest_id").join(rooms, "room_id").join(prices, "category_id")
    amount = (F.col("nights") * F.col("price_per_night")).cast("decimal(38,2)")
    values = {"full_name": F.col("full_name"), "room_number": F.col("room_number"), "nights": F.col("nights"), "amount": amount}
    return j.select(F.col("id").alias("booking_id"), F.col("email").alias("recipient"), render_template(template, values).alias("body"))


def append_receipts(spark: SparkSession, base: str, folder: str, template: str = RECEIPT) -> None:
    """Append the receipts to a folder of the outbox; a stay whose receipt is there already gets no second one."""
    r = stay_receipts(spark, base, template)
    none = lambda kind: F.lit(None).cast(kind)
    rows = r.select(
        F.lit("receipts").alias("source"), none("int").alias("partition"), F.col("booking_id").alias("offset"), none("timestamp_ntz").alias("tick"),
        none("string").alias("guest_id"), F.lit("receipt").alias("kind"), "recipient", F.lit("Your receipt").alias("subject"), "body",
    )
    append_new(rows, folder, ["offset"])
