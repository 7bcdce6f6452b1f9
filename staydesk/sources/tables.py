"""Typed readers for the application tables.

Schemas are always declared, never inferred: the tables come from relational
databases with fixed DDL, and an explicit schema lets Spark prune columns and
push filters into the Parquet scan without touching file footers first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_AUDIT = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"

SCHEMAS: dict[str, str] = {
    "room_categories": f"id BIGINT, name STRING, description STRING, price_per_night DECIMAL(21,2), {_AUDIT}",
    "rooms": f"id BIGINT, room_number STRING, floor INT, category_id BIGINT, is_available BOOLEAN, {_AUDIT}",
    "guests": f"id BIGINT, full_name STRING, email STRING, phone STRING, address STRING, id_proof_path STRING, {_AUDIT}",
    "bookings": f"id BIGINT, guest_id BIGINT, room_id BIGINT, check_in TIMESTAMP_NTZ, check_out TIMESTAMP_NTZ, status STRING, {_AUDIT}",
    "employees": f"id BIGINT, full_name STRING, email STRING, phone STRING, department_id BIGINT, {_AUDIT}",
    "visitors": f"id BIGINT, full_name STRING, email STRING, phone STRING, purpose STRING, host_employee_id BIGINT, id_proof STRING, {_AUDIT}",
    "visit_logs": "id BIGINT, visitor_id BIGINT, host_employee_id BIGINT, check_in TIMESTAMP_NTZ, check_out TIMESTAMP_NTZ",
    "vehicles": "vehicle_id BIGINT, license_plate STRING, vehicle_type STRING, owner_name STRING",
    "traffic_signals": "signal_id BIGINT, location STRING, status STRING",
    "violations": "violation_id BIGINT, vehicle_id BIGINT, signal_id BIGINT, violation_type STRING, timestamp TIMESTAMP_NTZ",
    "topic_records": "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP_NTZ, key STRING, value STRING",
    "api_requests": "req_id BIGINT, received_at TIMESTAMP_NTZ, app STRING, method STRING, path STRING, body STRING",
}

# Sensor readings, free properties and logs of changes; these are inputs only and never exported.
LOG_SCHEMAS: dict[str, str] = {
    "readings": "reading_id BIGINT, room_id BIGINT, taken_at TIMESTAMP_NTZ, value DOUBLE, scale STRING",
    "room_properties": "room_id BIGINT, properties ARRAY<STRUCT<name: STRING, value: STRING>>",
    "property_changes": "seq BIGINT, room_id BIGINT, name STRING, value STRING",
    "signal_changes": "seq BIGINT, changed_at TIMESTAMP_NTZ, signal_id BIGINT, status STRING",
}

# Primary key (first column) of each table.
KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}


def table_path(base: str, name: str) -> str:
    """Location of a table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one application table with its declared schema."""
    return spark.read.schema((SCHEMAS | LOG_SCHEMAS)[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, path).bookings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in LOG_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
