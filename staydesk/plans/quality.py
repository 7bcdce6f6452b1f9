"""Data quality jobs: contact validation, foreign keys, duplicates and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.functions.text import email_is_broken, email_parts, normalized_email, phone_digits
from staydesk.operators.components import connected_components
from staydesk.operators.keyed import patch_by_key
from staydesk.session import cut_lineage, publish_snapshots
from staydesk.sources.tables import Tables

# (child table, foreign key column, parent table, parent key) as the databases declare them.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("rooms", "category_id", "room_categories", "id"),
    ("bookings", "guest_id", "guests", "id"),
    ("bookings", "room_id", "rooms", "id"),
    ("visitors", "host_employee_id", "employees", "id"),
    ("visit_logs", "host_employee_id", "employees", "id"),
    ("visit_logs", "visitor_id", "visitors", "id"),
    ("violations", "vehicle_id", "vehicles", "vehicle_id"),
    ("violations", "signal_id", "traffic_signals", "signal_id"),
)

CONTACT_TABLES = ("guests", "visitors", "employees")


def validate_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Emails of guests, visitors and employees split into user and domain, with validity."""
    t = Tables(spark, base)
    out = None
    for name in CONTACT_TABLES:
        df = getattr(t, name)
        p = email_parts(F.col("email"))
        part = df.select(
            F.lit(name).alias("source_table"), "id", "email",
            p["user"].alias("user"), p["domain"].alias("domain"), p["valid"].alias("valid"), p["rebuilt"].alias("rebuilt"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def contacts_union_all(spark: SparkSession, base: str) -> DataFrame:
    """Every guest and visitor email, duplicates kept."""
    t = Tables(spark, base)
    return t.guests.select(F.lit("guest").alias("source"), "id", "email").unionByName(
        t.visitors.select(F.lit("visitor").alias("source"), "id", "email")
    )


def contacts_set_union(spark: SparkSession, base: str) -> DataFrame:
    """Distinct emails of guests and visitors together, compared exactly."""
    t = Tables(spark, base)
    return t.guests.select("email").union(t.visitors.select("email")).distinct()


def contacts_set_except(spark: SparkSession, base: str) -> DataFrame:
    """Distinct guest emails that no visitor uses."""
    t = Tables(spark, base)
    return t.guests.select("email").subtract(t.visitors.select("email"))


def fk_orphan_rows(t: Tables) -> DataFrame:
    out = None
    for child, fk, parent, pk in FOREIGN_KEYS:
        c = getattr(t, child)
        child_key = c.columns[0]
        p = getattr(t, parent).select(F.col(pk).alias("_pk"))
        o = c.filter(F.col(fk).isNotNull()).join(p, F.col(fk) == F.col("_pk"), "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            F.col(child_key).alias("child_id"), F.col(fk).alias("missing_id"),
        )
        out = o if out is None else out.unionByName(o)
    return out


def fk_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Every row breaking a declared foreign key; a null key passes."""
    return fk_orphan_rows(Tables(spark, base))


QUALITY_TABLES = ("guests", "visitors", "employees", "bookings", "rooms", "visit_logs", "violations")


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls and bad values per table and column.

    Bad counts broken emails, dangling foreign keys and check-outs before
    check-ins. Each table is scanned once for its counts; dangling keys come
    from one anti join per foreign key, aggregated before the union.
    """
    t = Tables(spark, base)
    fks = {(c, k) for c, k, _, _ in FOREIGN_KEYS}
    dangling = fk_orphan_rows(t).groupBy("child_table", "fk_column").agg(F.count(F.lit(1)).alias("dangling"))
    out = None
    for name in QUALITY_TABLES:
        df = getattr(t, name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"))
            if c == "email":
                aggs.append(F.count(F.when(email_is_broken(F.col(c)), 1)).alias(f"b_{c}"))
            elif c == "check_out" and "check_in" in df.columns:
                aggs.append(F.count(F.when(F.col("check_out") < F.col("check_in"), 1)).alias(f"b_{c}"))
        a = df.agg(*aggs)
        stack = ", ".join(
            f"'{c}', n_{c}, " + (f"b_{c}" if f"b_{c}" in a.columns else "CAST(0 AS BIGINT)") for c in df.columns
        )
        rows = a.selectExpr(f"'{name}' AS table_name", "_rows AS rows", f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, bad)")
        out = rows if out is None else out.unionByName(rows)
    j = out.join(
        dangling, (out["table_name"] == dangling["child_table"]) & (out["column_name"] == dangling["fk_column"]), "left"
    )
    is_fk = F.lit(False)
    for c, k in fks:
        is_fk = is_fk | ((F.col("table_name") == c) & (F.col("column_name") == k))
    bad = F.when(is_fk, F.coalesce("dangling", F.lit(0))).otherwise(F.col("bad"))
    return j.select("table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"), bad.cast("bigint").alias("bad"))


def duplicate_guests(spark: SparkSession, base: str) -> DataFrame:
    """Email keys (trimmed, lower-cased) held by two or more guests."""
    g = Tables(spark, base).guests
    k = g.select("id", normalized_email(F.col("email")).alias("email_key"))
    d = k.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("guests"), F.min("id").alias("keep_id"), F.sort_array(F.collect_list("id")).alias("guest_ids")
    )
    return d.filter(F.col("guests") >= 2)


def same_persons(guests: DataFrame, blank_emails: bool = True) -> DataFrame:
    """(id, component) of each guest: those linked by a shared normalised email or phone digits, transitively, have one component.

    Guests sharing a key are linked to the key's smallest guest id (a star,
    not all pairs), so a key held by many guests adds one edge per guest.
    blank_emails: do emails of white space only link guests, too?
    """
    email = normalized_email(F.col("email"))
    keys = guests.select("id", F.concat(F.lit("e:"), email if blank_emails else F.when(email != "", email)).alias("k")).unionByName(
        guests.select("id", F.concat(F.lit("p:"), phone_digits(F.col("phone"))).alias("k"))
    ).filter(F.col("k").isNotNull())
    hub = keys.groupBy("k").agg(F.min("id").alias("hub"))
    edges = keys.join(hub, "k").select(F.col("id").alias("src"), F.col("hub").alias("dst")).filter(F.col("src") != F.col("dst"))
    return connected_components(guests.select("id"), edges)


def guest_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Guests linked by a shared email or phone, with the size of their cluster."""
    cc = same_persons(Tables(spark, base).guests)
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(F.col("id").alias("guest_id"), F.col("component").alias("cluster_id"), "size")


def merged_guests(guests: DataFrame, bookings: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: the guests row of smallest id, with the number of the person's guests rows and bookings.

    An address or id proof that this row lacks comes from the person's next row that has one.
    persons: (id, component) as ``same_persons`` gives it.
    """
    stays = bookings.groupBy("guest_id").agg(F.count(F.lit(1)).alias("_stays"))
    rows = guests.join(persons, "id").join(stays, F.col("id") == F.col("guest_id"), "left")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id")))
    one = rows.groupBy("component").agg(
        F.min_by(F.struct(*guests.columns), "id").alias("kept"),
        first("address").alias("address"),
        first("id_proof_path").alias("id_proof_path"),
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_stays"), F.lit(0)).alias("bookings"),
    )
    own = [F.col(c) if c in ("address", "id_proof_path") else F.col(f"kept.{c}") for c in guests.columns]
    return one.select(*own, "records", "bookings")


def merge_duplicate_guests(spark: SparkSession, base: str) -> DataFrame:
    """Guests registered more than once, merged into one record each; a blank email is nobody's."""
    t = Tables(spark, base)
    return merged_guests(t.guests, t.bookings, same_persons(t.guests, blank_emails=False))


def publish_merged_guests(spark: SparkSession, base: str, root: str) -> int:
    """Write the next guests and bookings together, with the table ``merged_guests`` of each id that went and the one that replaces it."""
    t = Tables(spark, base)
    persons = cut_lineage(same_persons(t.guests, blank_emails=False))
    gone = persons.filter("id != component").select("id", F.col("component").alias("kept_id"))
    moved = patch_by_key(t.bookings, gone, "guest_id", "id", {"guest_id": "kept_id"})
    kept = merged_guests(t.guests, t.bookings, persons).select(*t.guests.columns)
    return publish_snapshots(root, {"guests": kept, "bookings": moved, "merged_guests": gone})
