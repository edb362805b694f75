"""Parsing of the feed's text values into typed columns.

The feed sends every value as text. A timestamp is ``yyyy-MM-dd`` optionally followed by
``THH:mm:ss`` and fractional seconds, read as wall-clock time without a zone; a double is a
decimal number with optional sign and exponent, or ``NaN``. Spark's own casts accept more
(``2024`` as a timestamp, ``1.5d`` as a double, surrounding blanks), so each value is first
matched against the exact accepted form and only then cast; an impossible date such as
``2024-02-30`` fails the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a timestamp and of a double.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
DOUBLE_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, good: Column, kind: str) -> Column:
    message = F.concat(F.lit(f"malformed {kind} value: "), text)
    return (F.when(text.isNull(), F.lit(None))
            .when(good.isNotNull(), good)
            .otherwise(F.raise_error(message)))


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Typed wall-clock timestamp; NULL when absent, and when malformed in lenient mode.

    In strict mode a malformed value fails the task that meets it.
    """
    t = _col(text)
    good = F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))
    return _strict(t, good, "timestamp").cast("timestamp_ntz") if strict else good


def parse_double(text: Column | str, strict: bool = False) -> Column:
    """Typed double; NULL when absent, and when malformed in lenient mode; strict mode raises."""
    t = _col(text)
    good = F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))
    return _strict(t, good, "double").cast("double") if strict else good


def parse_as(text: Column | str, data_type: str, strict: bool = False) -> Column:
    """Type a text column as the field list's ``string``, ``timestamp`` or ``double``."""
    if data_type == "timestamp":
        return parse_timestamp(text, strict)
    if data_type == "double":
        return parse_double(text, strict)
    if data_type == "string":
        return _col(text).cast("string")
    raise ValueError(f"unknown data type {data_type!r}")


def parses_as(text: Column | str, data_type: str) -> Column:
    """True when a value parses as ``data_type`` (strings always do)."""
    if data_type in ("timestamp", "double"):
        return parse_as(text, data_type).isNotNull()
    return F.lit(True)
