"""Rows as compact camelCase JSON, the way the web services render them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staydesk.functions.timetext import render_db_timestamp


def camel(name: str) -> str:
    """snake_case to camelCase: full_name -> fullName, is_available -> isAvailable."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def _json_ready(df: DataFrame, name: str) -> Column:
    dt = dict(df.dtypes)[name]
    c = F.col(name)
    if dt.startswith("timestamp"):
        return render_db_timestamp(c)
    if dt.startswith("decimal"):
        # two fraction digits, written as a JSON number
        return c.cast("decimal(38,2)")
    return c


def row_json(df: DataFrame, columns: Sequence[str] | None = None, keep_nulls: bool = False) -> Column:
    """Compact JSON object of the row: camelCase keys in column order, null columns
    omitted (unless keep_nulls), timestamps as database text."""
    cols = list(columns) if columns is not None else df.columns
    s = F.struct(*[_json_ready(df, c).alias(camel(c)) for c in cols])
    return F.to_json(s, {"ignoreNullFields": "false"} if keep_nulls else {})
