"""Jobs over the request log of the hotel and visitor web services."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staydesk.functions import jsonfields as J
from staydesk.functions.jsonout import row_json
from staydesk.functions.masking import masked
from staydesk.functions.timetext import parse_db_timestamp, render_db_timestamp
from staydesk.sources.requests import FIELD_COLUMNS, accepted, decode_requests, route_requests
from staydesk.sources.tables import Tables

EXPORT_TABLES = ("guests", "bookings", "rooms", "room_categories", "visitors", "employees", "visit_logs")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Every request with its route, path id, rejection reason and typed body fields."""
    d = decode_requests(requests)
    return d.select("req_id", "app", "route", "path_id", "error", *[c for c, _ in FIELD_COLUMNS])


def parse_api_requests(spark: SparkSession, base: str) -> DataFrame:
    """Decode every logged request into its route and typed body fields."""
    return parsed_requests(Tables(spark, base).api_requests)


def write_parsed_requests(spark: SparkSession, base: str, out: str) -> None:
    """Write typed requests partitioned by route, and rejected ones with their reason."""
    d = parse_api_requests(spark, base).withColumn("route_key", F.regexp_replace("route", r"[^A-Za-z0-9]+", "_"))
    d.filter(F.col("error").isNull()).write.mode("errorifexists").partitionBy("app", "route_key").parquet(f"{out}/accepted")
    d.filter(F.col("error").isNotNull()).select("req_id", "app", "route", "path_id", "error").write.mode(
        "errorifexists"
    ).parquet(f"{out}/rejected")


# Fields that name no person; requests are still matched and checked by them.
OPEN_FIELDS = frozenset({"guestId", "roomId", "bookingId", "visitorId", "hostEmployeeId", "departmentId", "checkIn", "checkOut", "status"})
HIDDEN_FIELDS = frozenset({"password"})


def masked_requests(requests: DataFrame, secret: bytes) -> DataFrame:
    """The request log with masked bodies; one that isn't a JSON object becomes null."""
    checked = J.materialize(requests, {"_object": F.when(J.is_object(J.parse(F.col("body"))), F.col("body"))})
    body = masked(F.col("_object"), secret, OPEN_FIELDS, HIDDEN_FIELDS)
    return checked.withColumn("body", body).select(*requests.columns)


def mask_request_log(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """The request log for tests and sharing: nobody can be recognised, yet requests about the same person still match.

    secret: with the same one, later logs get the same tokens; by default a new random one, which is kept nowhere.
    """
    return masked_requests(Tables(spark, base).api_requests, secret or secrets.token_bytes(32))


def write_masked_requests(spark: SparkSession, base: str, out: str, secret: bytes | None = None) -> None:
    """Write the masked log as a table of its own."""
    mask_request_log(spark, base, secret).write.mode("errorifexists").parquet(out)


def parse_integer_ids(spark: SparkSession, base: str) -> DataFrame:
    """The last path segment as a BIGINT id; rows whose segment is not a whole number are dropped."""
    r = Tables(spark, base).api_requests.select("req_id", "path")
    seg = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    d = r.select("req_id", seg.alias("segment"))
    d = d.withColumn("id", F.when(F.col("segment").rlike(r"^[+-]?[0-9]+\z"), F.col("segment").try_cast("bigint")))
    return d.filter(F.col("id").isNotNull())


def normalize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Parse the check-in text of valid booking requests and render it as the database prints it."""
    r = accepted(Tables(spark, base).api_requests, "hotel", "POST /api/bookings")
    parsed = parse_db_timestamp(F.col("check_in_text"))
    return r.select("req_id", "check_in_text", parsed.alias("parsed")).withColumn(
        "rendered", render_db_timestamp(F.col("parsed"))
    )


def validate_logins(spark: SparkSession, base: str) -> DataFrame:
    """First failing rule per login request: invalid body, empty username, empty password."""
    r = Tables(spark, base).api_requests.filter((F.col("method") == "POST") & (F.col("path") == "/api/auth/login"))
    v = J.parse(F.col("body"))
    ok = J.is_object(v) & J.is_str(v, "$.username") & J.is_str(v, "$.password")
    user = J.str_value(v, "$.username")
    pw = J.str_value(v, "$.password")
    error = (
        F.when(~ok, F.lit("Invalid request"))
        .when(F.length(user) == 0, F.lit("Username missing"))
        .when(F.length(pw) == 0, F.lit("Password missing"))
    )
    return r.select("req_id", F.when(ok, user).alias("username"), error.alias("error"))


def retry_flags(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """(req_id, retry): retry is true when an earlier req_id carried the same app,
    method, path and body (nulls equal) at most window_seconds before it.

    Requests are grouped by content and by time bucket of window_seconds; each
    bucket also receives a copy of the previous bucket's requests. Within a
    group a range window over the arrival time gives the smallest req_id of the
    last window_seconds, and a smaller one than the request's own marks a
    retry. That is a sort per group, never a comparison of all pairs, so a
    path requested over and over stays linear.
    """
    width = window_seconds * 1000000
    r = requests.select(
        "req_id", "app", "method", "path", "body",
        F.unix_micros(F.col("received_at").cast("timestamp")).alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    both = r.withColumn("_own", F.lit(True)).unionByName(
        r.withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    )
    w = Window.partitionBy("app", "method", "path", "body", "_b").orderBy("_t").rangeBetween(-width, 0)
    flagged = both.withColumn("_min", F.min("req_id").over(w)).filter("_own")
    return flagged.select("req_id", (F.col("_min") < F.col("req_id")).alias("retry"))


def request_volume_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Requests per day, app and route, with rejected bodies and client retries counted apart."""
    reqs = Tables(spark, base).api_requests
    d = decode_requests(reqs).select("req_id", "received_at", "app", "route", "error")
    d = d.join(retry_flags(reqs), "req_id")
    return d.groupBy(F.to_date("received_at").alias("day"), "app", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("error").alias("rejected"),
        F.count(F.when(F.col("retry"), 1)).alias("retries"),
    )


def serve_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Answer logged get-by-id requests for guests and bookings with the row or an error."""
    t = Tables(spark, base)
    reqs = t.api_requests
    parts = []
    for entity, table, route in (("Guest", t.guests, "GET /api/guests/{id}"), ("Booking", t.bookings, "GET /api/bookings/{id}")):
        r = route_requests(reqs, "hotel", route).select("req_id", F.col("path_id").alias("entity_id"))
        rows = table.select(F.col("id").alias("_id"), row_json(table).alias("row_json"))
        j = r.join(rows, r["entity_id"] == rows["_id"], "left")
        found = F.col("_id").isNotNull()
        parts.append(
            j.select(
                "req_id",
                F.lit(entity).alias("entity"),
                "entity_id",
                found.alias("found"),
                F.when(~found, F.lit(f"{entity} not found")).alias("error"),
                "row_json",
            )
        )
    return parts[0].unionByName(parts[1])


def export_json(spark: SparkSession, base: str) -> DataFrame:
    """Application tables as camelCase JSON lines, null fields omitted."""
    t = Tables(spark, base)
    out = None
    for name in EXPORT_TABLES:
        df = getattr(t, name)
        part = df.select(F.lit(name).alias("table_name"), F.col("id").alias("id"), row_json(df).alias("json"))
        out = part if out is None else out.unionByName(part)
    return out


def write_json_exports(spark: SparkSession, base: str, out: str) -> None:
    """Write one JSON-lines folder per table."""
    t = Tables(spark, base)
    for name in EXPORT_TABLES:
        df = getattr(t, name)
        df.select(row_json(df).alias("value")).write.mode("errorifexists").text(f"{out}/{name}")
