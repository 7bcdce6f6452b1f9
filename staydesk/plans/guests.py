"""Guest registry jobs: create, update and delete requests applied in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staydesk.operators.keyed import first_request_outcomes, last_change, match_report, patch_by_key, with_new_ids
from staydesk.session import cut_lineage, publish_snapshots
from staydesk.sources.requests import accepted, route_requests
from staydesk.sources.tables import SCHEMAS, Tables

GUEST_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["guests"].split(", ")]


def guest_creates(requests: DataFrame) -> DataFrame:
    """Valid POST /api/guests requests."""
    return accepted(requests, "hotel", "POST /api/guests").select(
        "req_id", "received_at", "full_name", "email", "phone", "id_proof"
    )


def guest_updates(requests: DataFrame) -> DataFrame:
    """Valid PUT /api/guests/{id} requests."""
    return accepted(requests, "hotel", "PUT /api/guests/{id}").select(
        "req_id", "received_at", F.col("path_id").alias("guest_id"), "full_name", "phone"
    ).filter(F.col("guest_id").isNotNull())


def guest_deletes(requests: DataFrame) -> DataFrame:
    """DELETE /api/guests/{id} requests; an id too large for the table is null."""
    return route_requests(requests, "hotel", "DELETE /api/guests/{id}").select(
        "req_id", "received_at", F.col("path_id").alias("guest_id")
    )


def _as_guest_rows(creates: DataFrame) -> DataFrame:
    return creates.select(
        "id",
        "full_name",
        "email",
        "phone",
        F.lit(None).cast("string").alias("address"),
        F.col("id_proof").alias("id_proof_path"),
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def insert_guests(guests: DataFrame, requests: DataFrame) -> DataFrame:
    """Next guests table: every row unchanged plus one row per create request."""
    new = with_new_ids(guest_creates(requests), guests, "req_id", "id")
    return guests.select(*GUEST_COLUMNS).unionByName(_as_guest_rows(new))


def create_guests(spark: SparkSession, base: str) -> DataFrame:
    """Insert guests from create requests with generated ids."""
    t = Tables(spark, base)
    return insert_guests(t.guests, t.api_requests)


def apply_guest_updates(guests: DataFrame, requests: DataFrame) -> DataFrame:
    """Next guests table: name and phone of the latest update per guest; updated_at untouched."""
    last = last_change(guest_updates(requests), "guest_id", "req_id", ["full_name", "phone"])
    return patch_by_key(guests, last, "id", "guest_id", {"full_name": "full_name", "phone": "phone"})


def update_guests(spark: SparkSession, base: str) -> DataFrame:
    """Patch guest name and phone from update requests."""
    t = Tables(spark, base)
    return apply_guest_updates(t.guests, t.api_requests)


def update_guest_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Each update request with whether its guest id exists."""
    t = Tables(spark, base)
    return match_report(guest_updates(t.api_requests), t.guests, "guest_id", "id", ["req_id", "guest_id"])


def guest_delete_outcomes(guests: DataFrame, bookings: DataFrame, requests: DataFrame) -> DataFrame:
    d = guest_deletes(requests)
    o = first_request_outcomes(d, "req_id", "guest_id", guests, "id", bookings, "guest_id")
    return o.select("req_id", "guest_id", "outcome", "deleted_rows")


def delete_guests(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each guest delete request: deleted, referenced (refused) or not found."""
    t = Tables(spark, base)
    return guest_delete_outcomes(t.guests, t.bookings, t.api_requests)


def guests_after_deletes(spark: SparkSession, base: str) -> DataFrame:
    """The guests table without the guests the delete requests removed."""
    t = Tables(spark, base)
    gone = delete_guests(spark, base).filter(F.col("outcome") == "deleted").select(F.col("guest_id").alias("id"))
    return t.guests.join(gone, "id", "left_anti")


def publish_created_guests(spark: SparkSession, base: str, root: str) -> int:
    """Write the guests with those that create requests add as the next version."""
    return publish_snapshots(root, {"guests": create_guests(spark, base)})


def publish_updated_guests(spark: SparkSession, base: str, root: str) -> int:
    """Write the guests with their latest names and phones as the next version."""
    return publish_snapshots(root, {"guests": update_guests(spark, base)})


def publish_guest_deletions(spark: SparkSession, base: str, root: str) -> int:
    """Write the guests that delete requests leave as the next version."""
    return publish_snapshots(root, {"guests": guests_after_deletes(spark, base)})


def _replay_pass(guests: DataFrame, bookings: DataFrame, creates: DataFrame, updates: DataFrame, deletes: DataFrame):
    """Apply the log assuming ids are max + rank. Returns (final guests, first req_id
    where that assumption breaks or None)."""
    # read by both the final table and the id check below: materialise once
    created = cut_lineage(with_new_ids(creates, guests, "req_id", "id"))
    max0 = guests.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    # Lifetime of every key the log touches: born before the log (original rows) or by a create.
    born = guests.select("id", F.lit(-1).cast("bigint").alias("birth")).unionByName(
        created.select("id", F.col("req_id").alias("birth"))
    )
    ref = bookings.select(F.col("guest_id").alias("id")).join(deletes.select(F.col("guest_id").alias("id")), "id", "left_semi").distinct()
    dels = deletes.select(F.col("guest_id").alias("id"), F.col("req_id").alias("d"))
    death = (
        born.join(dels, "id")
        .filter(F.col("d") > F.col("birth"))
        .join(ref, "id", "left_anti")
        .groupBy("id")
        .agg(F.min("d").alias("death"))
    )
    life = cut_lineage(born.join(death, "id", "left"))
    ups = updates.select(F.col("guest_id").alias("id"), "req_id", "full_name", "phone").join(life, "id").filter(
        (F.col("req_id") > F.col("birth")) & (F.col("death").isNull() | (F.col("req_id") < F.col("death")))
    )
    last = last_change(ups, "id", "req_id", ["full_name", "phone"])

    rows = guests.select(*GUEST_COLUMNS).unionByName(_as_guest_rows(created))
    rows = rows.join(life.filter(F.col("death").isNull()).select("id"), "id", "left_semi")
    final = patch_by_key(rows, last, "id", "id", {"full_name": "full_name", "phone": "phone"})

    # The k-th create assumed id max0 + k, so the key max0 + k - 1 (or the
    # original maximum) must still exist when it runs; otherwise the table's
    # maximum had dropped and the id would be reused.
    prev = created.select("req_id", (F.col("id") - 1).alias("id")).join(max0, (F.col("id") >= F.col("m")) & (F.col("id") > 0))
    broken = prev.join(life, "id", "left").filter(
        F.col("birth").isNull() | (F.col("death").isNotNull() & (F.col("death") < F.col("req_id")))
    )
    return final, broken.agg(F.min("req_id").alias("first")).first()["first"]


def replay_guest_log(guests: DataFrame, bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply all guest creates, updates and deletes in req_id order, one at a time.

    Keys are independent once ids are known, so the log is applied with
    per-key lifetimes (birth, first effective delete, last update) computed by
    decomposable aggregates. Ids are max + rank unless a delete lowers the
    table's maximum before a later create; that is detected, the log is applied
    up to that create, and the rest is replayed on the result.
    """
    creates, updates, deletes = guest_creates(requests), guest_updates(requests), guest_deletes(requests)
    state = guests.select(*GUEST_COLUMNS)
    start = None
    while True:
        def after(df):
            return df if start is None else df.filter(F.col("req_id") >= start)

        final, broken_at = _replay_pass(state, bookings, after(creates), after(updates), after(deletes))
        if broken_at is None:
            return final

        def between(df):
            return after(df).filter(F.col("req_id") < broken_at)

        state, _ = _replay_pass(state, bookings, between(creates), between(updates), between(deletes))
        state = cut_lineage(state)
        start = broken_at


def sync_guest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The guests table after all create, update and delete requests in log order."""
    t = Tables(spark, base)
    return replay_guest_log(t.guests, t.bookings, t.api_requests)


def publish_guest_snapshot(spark: SparkSession, base: str, root: str) -> int:
    """Write the synchronised guests table as one new version under root."""
    return publish_snapshots(root, {"guests": sync_guest_snapshot(spark, base)})


def guest_contact_history(spark: SparkSession, base: str) -> DataFrame:
    """Every name and phone that each guest had, and the requests that began and ended them.

    Version 1 is the stored row. A request that repeats both values starts no version.
    """
    t = Tables(spark, base)
    stored = t.guests.select(F.col("id").alias("guest_id"), F.lit(None).cast("bigint").alias("req_id"), "full_name", "phone")
    sent = guest_updates(t.api_requests).select("guest_id", "req_id", "full_name", "phone").join(stored.select("guest_id"), "guest_id", "left_semi")
    order = Window.partitionBy("guest_id").orderBy(F.col("req_id").asc_nulls_first())
    before = F.lag(F.struct("full_name", "phone")).over(order)
    new = stored.unionByName(sent).withColumn("_before", before).where(F.col("req_id").isNull() | ~F.struct("full_name", "phone").eqNullSafe(F.col("_before")))
    return new.select(
        "guest_id", F.row_number().over(order).cast("bigint").alias("version"), "full_name", "phone",
        F.col("req_id").alias("from_req_id"), F.lead("req_id").over(order).alias("until_req_id"),
    )
