"""Completeness rules and value standardisation of raw request rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityline import schemas
from cityline.functions.lookups import Lookup, map_with_default, replace_values
from cityline.functions.text import title_case


def _double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def _is_blank(name: str, doubles: set[str]) -> Column:
    """NULL, or NaN for a double column."""
    c = F.col(name)
    if name in doubles:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_rows_filter(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True for rows with no NULL (and no NaN in doubles) among ``subset``.

    Built from ``isNotNull`` / ``isnan`` rather than ``na.drop`` so that the NOT NULL parts are
    pushed into the Parquet scan.
    """
    cols = subset or schemas.RAW_COLUMNS
    doubles = _double_columns(df)
    return reduce(lambda a, b: a & b, [~_is_blank(c, doubles) for c in cols])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows with NULL or NaN in any of ``subset`` (default: all 14 raw columns).

    Empty strings and zero coordinates stay.
    """
    return df.filter(complete_rows_filter(df, subset))


def with_null_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``null_columns``: names of the NULL/NaN columns among ``columns``, in column order."""
    cols = columns or schemas.RAW_COLUMNS
    doubles = _double_columns(df)
    flags = [F.when(_is_blank(c, doubles), F.lit(c)) for c in cols]
    return df.withColumn("null_columns", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the stage transform drops as incomplete, with the offending column names."""
    return with_null_columns(raw.filter(~complete_rows_filter(raw))).select(*schemas.RAW_COLUMNS, "null_columns")


def standardise_city(df: DataFrame, city_map: Lookup, alias_columns: list[str] | None = None,
                     city_column: str = "location_city") -> DataFrame:
    """Title-case the city, then replace whole values equal to a city alias.

    By default the aliases apply to every string column, so a county written as a city alias
    is rewritten too; ``alias_columns=["location_city"]`` confines them to the city.
    """
    out = df.withColumn(city_column, title_case(city_column))
    targets = alias_columns if alias_columns is not None else [
        f.name for f in out.schema if isinstance(f.dataType, T.StringType)]
    return replace_values(out, targets, city_map)


def standardise_status(df: DataFrame, status_map: Lookup, column: str = "status_desc") -> DataFrame:
    """Replace status values equal to a status alias (exact, case-sensitive)."""
    return replace_values(df, [column], status_map)


def categorise_channel(df: DataFrame, channel_map: Lookup, source: str = "method_received_desc",
                       target: str = "method_received") -> DataFrame:
    """Add the intake channel of an exactly equal description, else ``other``."""
    return map_with_default(df, source, target, channel_map, schemas.DEFAULT_CHANNEL)
