"""Strict JSON field access on top of Spark's VARIANT type.

A field is accepted only when its JSON type is the one asked for: a JSON string
"12" is not an integer and 12 is not a string. Parsing failures, duplicate keys
and truncated text all yield null variants instead of errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; null when the text is not one valid JSON value.

    The parser stops after the first value, so text behind it would go unnoticed. Such text is valid
    as an array element or as an object's value, but never as both.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    value = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.when(element.isNotNull() & value.isNotNull(), F.try_parse_json(text))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (false for null or invalid text)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at a JSON path, null when absent."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column, path: str) -> Column:
    """Spark's type name of the value at a path: BIGINT, STRING, VOID (JSON null), ..."""
    return F.schema_of_variant(field(v, path))


def is_int(v: Column, path: str) -> Column:
    """The value at the path is a JSON integer that fits a BIGINT."""
    return F.coalesce(type_of(v, path) == "BIGINT", F.lit(False))


def is_str(v: Column, path: str) -> Column:
    """The value at the path is a JSON string."""
    return F.coalesce(type_of(v, path) == "STRING", F.lit(False))


def is_absent_or_null(v: Column, path: str) -> Column:
    """The path is missing or holds JSON null."""
    f = field(v, path)
    return f.isNull() | F.is_variant_null(f)


def int_value(v: Column, path: str) -> Column:
    """BIGINT value of a JSON integer at the path, else null."""
    return F.when(is_int(v, path), F.try_variant_get(v, path, "bigint"))


def str_value(v: Column, path: str) -> Column:
    """String value of a JSON string at the path, else null."""
    return F.when(is_str(v, path), F.try_variant_get(v, path, "string"))


def str_or_empty(v: Column, path: str) -> Column:
    """String value at the path, or '' when absent, null or not a string."""
    return F.coalesce(str_value(v, path), F.lit(""))


def materialize(df, columns: dict[str, Column]):
    """Add ``columns``, each computed once per row, as plain columns.

    A filter on a computed column is normally pushed below the projection that
    defines it, with the definition copied into the filter; with JSON decoding
    that means parsing the same text again for every reference. Emitting the
    columns from a one-row generator keeps later filters above it, so the
    expressions run exactly once per row.
    """
    s = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(s)))
