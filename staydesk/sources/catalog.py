"""Typed tables in the session catalog, created only if absent."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staydesk.sources.tables import SCHEMAS


def create_tables(spark: SparkSession, location: str, names: list[str] | None = None, database: str | None = None) -> list[str]:
    """Create Parquet tables with the declared schemas under ``location`` unless
    they exist. Returns the qualified names. Keys are not enforced by the
    storage; the foreign-key job reports rows that break them."""
    out = []
    for name in names or list(SCHEMAS):
        qualified = f"{database}.{name}" if database else name
        # quote every column name: offset, partition and timestamp are keywords
        cols = ", ".join(f"`{c.split(' ', 1)[0]}` {c.split(' ', 1)[1]}" for c in SCHEMAS[name].split(", "))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet LOCATION '{location.rstrip('/')}/{name}'"
        )
        out.append(qualified)
    return out


def create_database(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Create a database and its tables (name to column types) where they are absent; their files lie in the warehouse folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet")
