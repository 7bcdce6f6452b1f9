"""Unit conversion of whole columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def convert_temperature(value: Column, scale: Column) -> Column:
    """Celsius to Fahrenheit (v*9/5+32) for 'c', Fahrenheit to Celsius ((v-32)*5/9)
    for 'f' (case-insensitive, not trimmed); other scales pass through."""
    s = F.lower(scale)
    v = value.cast("double")
    return F.when(s == "c", v * 9 / 5 + 32).when(s == "f", (v - 32) * 5 / 9).otherwise(v)


def convert_readings(readings: DataFrame, value: str = "value", scale: str = "scale") -> DataFrame:
    """Readings with ``converted``: each value in the other temperature scale."""
    return readings.withColumn("converted", convert_temperature(F.col(value), F.col(scale)))
