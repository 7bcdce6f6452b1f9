"""Traffic office jobs over vehicles, signals and violation reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.operators.keyed import last_change
from staydesk.operators.prefix import keyed_running_max
from staydesk.operators.sketches import heavy_hitters
from staydesk.session import publish_snapshots
from staydesk.sources.catalog import create_database
from staydesk.sources.tables import Tables

# First matching rule on the trimmed, lower-cased status text; anything else is 'unknown'.
SIGNAL_LABELS = (("green", "go"), ("yellow", "caution"), ("red", "stop"))


def _norm(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))


def checked_violations(violations: DataFrame, vehicles: DataFrame, signals: DataFrame) -> DataFrame:
    """Each report with 'Unknown vehicle', 'Unknown signal' or null; null ids pass."""
    v = vehicles.select(F.col("vehicle_id").alias("_veh")).withColumn("_vk", F.lit(True))
    s = signals.select(F.col("signal_id").alias("_sig")).withColumn("_sk", F.lit(True))
    j = violations.join(v, F.col("vehicle_id") == F.col("_veh"), "left").join(s, F.col("signal_id") == F.col("_sig"), "left")
    error = (
        F.when(F.col("vehicle_id").isNotNull() & F.col("_vk").isNull(), F.lit("Unknown vehicle"))
        .when(F.col("signal_id").isNotNull() & F.col("_sk").isNull(), F.lit("Unknown signal"))
    )
    return j.select("violation_id", "vehicle_id", "signal_id", "violation_type", "timestamp", error.alias("error"))


def record_violations(spark: SparkSession, base: str) -> DataFrame:
    """Validate reported violations against known vehicles and signals."""
    t = Tables(spark, base)
    return checked_violations(t.violations, t.vehicles, t.traffic_signals)


def write_recorded_violations(spark: SparkSession, base: str, accepted_path: str, rejected_path: str) -> None:
    """Append accepted reports; quarantine rejected ones with the error."""
    r = record_violations(spark, base)
    r.filter(F.col("error").isNull()).drop("error").write.mode("append").parquet(accepted_path)
    r.filter(F.col("error").isNotNull()).write.mode("append").parquet(rejected_path)


# The most characters that each text column of the office's database holds.
TEXT_LENGTHS = {
    "vehicles": {"license_plate": 20, "vehicle_type": 20, "owner_name": 100},
    "traffic_signals": {"location": 100, "status": 10},
    "violations": {"violation_type": 50},
}
OFFICE_TABLES = {
    "vehicles": "vehicle_id BIGINT, license_plate VARCHAR(20), vehicle_type VARCHAR(20), owner_name VARCHAR(100)",
    "traffic_signals": "signal_id BIGINT, location VARCHAR(100), status VARCHAR(10)",
    "violations": "violation_id BIGINT, vehicle_id BIGINT, signal_id BIGINT, violation_type VARCHAR(50), `timestamp` TIMESTAMP_NTZ",
    "rejected_rows": "table_name STRING, reason STRING, record STRING",
}


def _too_long(table: str):
    return F.coalesce(*[F.when(F.length(c) > n, F.lit(f"{c} has more than {n} characters")) for c, n in TEXT_LENGTHS[table].items()])


def load_traffic_tables(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Load vehicles, signals and violations into a database, and report how many rows of each were read, loaded and rejected.

    A row is rejected if a text is too long for its column, and a violation also if its vehicle or signal is not among the loaded ones. So
    violations come last, and those of a rejected vehicle are rejected with it. Rejected rows go to the table
    ``rejected_rows`` with the reason; nothing is cut to fit.

    database: created with its tables where absent; by default a new one. Loading the same rows again adds them again.
    """
    database = database or f"traffic_{uuid.uuid4().hex}"
    create_database(spark, database, OFFICE_TABLES)
    t, counts = Tables(spark, base), None
    for name in TEXT_LENGTHS:
        rows = getattr(t, name)
        if name == "violations":
            rows = checked_violations(rows, *[spark.table(f"`{database}`.{x}").dropDuplicates([key]) for x, key in (("vehicles", "vehicle_id"), ("traffic_signals", "signal_id"))])
            rows = rows.withColumnRenamed("error", "_unknown")
        else:
            rows = rows.withColumn("_unknown", F.lit(None).cast("string"))
        rows = rows.withColumn("_reason", F.coalesce(_too_long(name), F.col("_unknown"))).drop("_unknown")
        own = [c for c in rows.columns if c != "_reason"]
        rows.filter("_reason IS NULL").select(*own).write.insertInto(f"`{database}`.{name}")
        rejected = rows.filter("_reason IS NOT NULL").select(F.lit(name), "_reason", F.to_json(F.struct(*own)))
        rejected.write.insertInto(f"`{database}`.rejected_rows")
        count = rows.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_reason").isNull()).alias("rows_loaded"), F.count("_reason").alias("rows_rejected"))
        count = count.select(F.lit(name).alias("table_name"), "*")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def violations_by_signal(spark: SparkSession, base: str) -> DataFrame:
    """Violations and distinct vehicles per signal and normalised violation type."""
    t = Tables(spark, base)
    v = t.violations.select("signal_id", _norm(F.col("violation_type")).alias("violation_type"), "vehicle_id")
    a = v.groupBy("signal_id", "violation_type").agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("vehicle_id").alias("vehicles")
    )
    s = t.traffic_signals.select(F.col("signal_id").alias("_sid"), "location")
    return a.join(s, F.col("signal_id") == F.col("_sid"), "left").select(
        "signal_id", "location", "violation_type", "violations", "vehicles"
    )


def repeat_offenders(spark: SparkSession, base: str, min_count: int = 3) -> DataFrame:
    """Known vehicles with at least min_count violations, with owner and plate."""
    t = Tables(spark, base)
    a = t.violations.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("violations"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    ).filter(F.col("violations") >= min_count)
    veh = t.vehicles.select(
        F.col("vehicle_id").alias("_vid"), "license_plate", "owner_name", _norm(F.col("vehicle_type")).alias("vehicle_type")
    )
    return a.join(veh, F.col("vehicle_id") == F.col("_vid")).select(
        "vehicle_id", "license_plate", "owner_name", "vehicle_type", "violations", "first_at", "last_at"
    )


def classify_signal_status(spark: SparkSession, base: str) -> DataFrame:
    """Label each signal by the first rule matching its status text."""
    s = Tables(spark, base).traffic_signals
    st = _norm(F.col("status"))
    label = F.lit("unknown")
    for value, lab in reversed(SIGNAL_LABELS):
        label = F.when(st == value, F.lit(lab)).otherwise(label)
    return s.select("signal_id", "status", label.alias("label"))


def apply_signal_changes(signals: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signals after (seq, signal_id, status) changes, last seq per signal winning,
    and the changes whose signal id matched no signal."""
    last = last_change(changes, "signal_id", "seq", ["status"])
    c = last.select(F.col("signal_id").alias("_sid"), F.col("status").alias("_new"))
    j = signals.join(c, F.col("signal_id") == F.col("_sid"), "left")
    out = j.select("signal_id", "location", F.when(F.col("_sid").isNotNull(), F.col("_new")).otherwise(F.col("status")).alias("status"))
    return out, changes.join(signals.select("signal_id"), "signal_id", "left_anti").select(changes.columns)


def update_signal_status(spark: SparkSession, base: str) -> DataFrame:
    """Signals after the status changes that operators keyed in, each status as sent."""
    t = Tables(spark, base)
    return apply_signal_changes(t.traffic_signals, t.signal_changes)[0]


def unmatched_signal_changes(spark: SparkSession, base: str) -> DataFrame:
    """Status changes whose signal id is null or unknown, for the operators to correct."""
    t = Tables(spark, base)
    return apply_signal_changes(t.traffic_signals, t.signal_changes)[1]


def status_at_violation(violations: DataFrame, changes: DataFrame, signals: DataFrame) -> DataFrame:
    """The status that each violation's signal had at that moment, and the seq of the change that set it.

    Of the changes up to then the one with the highest seq counts, whatever order they were made in; before any change it is the stored status.
    Both are null for an unknown signal or a violation without a time.
    """
    set_to = changes.filter("signal_id IS NOT NULL AND changed_at IS NOT NULL").select(
        "signal_id", F.col("changed_at").alias("at"), F.lit(0).alias("kind"), F.struct("seq", "status").alias("change")
    )
    seen = violations.select("violation_id", "signal_id", F.col("timestamp").alias("at"), F.lit(1).alias("kind"))
    both = keyed_running_max(seen.unionByName(set_to, allowMissingColumns=True), ["signal_id"], "at", F.col("change"), "last", ties=["kind"])
    stored = signals.select(F.col("signal_id").alias("_signal"), F.col("status").alias("stored"))
    found = both.filter("kind = 1").join(stored, F.col("signal_id") == F.col("_signal"), "left")
    known = F.col("_signal").isNotNull() & F.col("at").isNotNull()
    status = F.when(F.col("last").isNull(), F.col("stored")).otherwise(F.col("last.status"))
    return found.select("violation_id", "signal_id", F.when(known, status).alias("status"), F.when(known, F.col("last.seq")).alias("change_seq"))


def violation_signal_status(spark: SparkSession, base: str) -> DataFrame:
    """What each violation's signal showed at that moment, as evidence when a fine is disputed."""
    t = Tables(spark, base)
    return status_at_violation(t.violations, t.signal_changes, t.traffic_signals)


def publish_signal_status(spark: SparkSession, base: str, root: str) -> int:
    """Write the next version of the signals together with the changes that matched none."""
    t = Tables(spark, base)
    signals, unmatched = apply_signal_changes(t.traffic_signals, t.signal_changes)
    return publish_snapshots(root, {"traffic_signals": signals, "unmatched_signal_changes": unmatched})


def approx_top_signals(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Signals with the most violations, estimated with bounded memory per task."""
    v = Tables(spark, base).violations
    return heavy_hitters(v, "signal_id", k).select(F.col("item").alias("signal_id"), "estimated_count")
