"""The stage transform: clean and enrich raw request rows into the 16-column stage table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions import calendar
from cityline.functions.lookups import Lookup, load_lookups
from cityline.operators import clean


@dataclass(frozen=True)
class StageOptions:
    """Switches for the transform's three optional corrections; defaults keep the original rules.

    narrow_drop:   drop a row only for NULL/NaN in columns that reach the stage (not for
                   ``updated_date``, ``location_x`` or ``location_y``).
    city_only_aliases: apply city aliases to ``location_city`` only, not to every string column.
    pad_month_key: ``month_created`` as ``yyyyMM`` (``202401``) instead of ``20241``.
    """

    narrow_drop: bool = False
    city_only_aliases: bool = False
    pad_month_key: bool = False


FIXED = StageOptions(narrow_drop=True, city_only_aliases=True, pad_month_key=True)


@dataclass(frozen=True)
class Lookups:
    """The three standardisation maps."""

    city: Lookup
    status: Lookup
    channel: Lookup

    @classmethod
    def from_code_map(cls, code_map: DataFrame) -> "Lookups":
        maps = load_lookups(code_map, ["city", "status", "channel"])
        return cls(maps["city"], maps["status"], maps["channel"])


def transform(raw: DataFrame, lookups: Lookups, options: StageOptions = StageOptions(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows -> stage rows. One output row per kept input row; repeats are kept.

    ``keep`` names further columns to carry along; they must not be strings, which aliases rewrite.

    Steps, in an order that matters: drop incomplete rows; calendar fields of ``created_date``;
    title-case and alias the city; standardise the status; categorise the channel; closed-only
    duration (after the status is standardised, so ``Resolved`` counts as ``Closed``).
    A single map-only stage: no shuffle.
    """
    subset = schemas.RAW_COLUMNS_KEPT_IN_STAGE if options.narrow_drop else schemas.RAW_COLUMNS
    df = clean.drop_incomplete(raw.select(*schemas.RAW_COLUMNS, *keep), subset)
    df = df.withColumns({
        "month": calendar.month_name("created_date"),
        "year": calendar.year_of("created_date"),
        "month_created": calendar.month_key("created_date", pad=options.pad_month_key),
    })
    df = clean.standardise_city(df, lookups.city,
                                alias_columns=["location_city"] if options.city_only_aliases else None)
    df = clean.standardise_status(df, lookups.status)
    df = clean.categorise_channel(df, lookups.channel)
    df = df.withColumn(
        "case_duration_days",
        F.when(F.col("status_desc") == schemas.CLOSED_STATUS,
               calendar.day_diff("status_date", "created_date")).cast("long"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STAGE_SCHEMA], *keep)


def with_created_month(stage: DataFrame) -> DataFrame:
    """Add ``created_month``, the first day of ``created_date``'s month."""
    return stage.withColumn(schemas.PARTITION_COLUMN, calendar.month_start("created_date"))


def _not_blank_double_sql(column: str) -> str:
    # NaN is tested through its text form: DuckDB mis-evaluates isnan() pushed into a Parquet scan.
    return f"({column} IS NOT NULL AND CAST({column} AS VARCHAR) NOT IN ('nan', '-nan'))"


def _city_alias_sql(column: str) -> str:
    return (f"coalesce((SELECT max(m.target_value) FROM code_map m WHERE m.map_name = 'city' "
            f"AND m.source_value = {column}), {column})")


# Stage rows written independently in DuckDB SQL over a relation of raw rows (``raw_requests``
# by default) and the view code_map: the reference statement the stage transform is tested
# against. Title-casing splits on the space character only, lower-cases everything and
# upper-cases each word's first letter.
def stage_rows_sql(options: StageOptions = StageOptions(), source: str = "raw_requests") -> str:
    kept = [c for c in schemas.RAW_COLUMNS if not options.narrow_drop or c in schemas.RAW_COLUMNS_KEPT_IN_STAGE]
    conds = [(_not_blank_double_sql(c) if c in schemas.RAW_DOUBLE_COLUMNS else f"{c} IS NOT NULL") for c in kept]

    def alias(c: str) -> str:
        if options.city_only_aliases and c != "location_city":
            return c
        return _city_alias_sql(c)
    month_key = ("strftime(created_date, '%Y%m')" if options.pad_month_key
                 else "CAST(year(created_date) AS VARCHAR) || CAST(month(created_date) AS VARCHAR)")
    return f"""
WITH kept AS (
  SELECT * FROM {source}
  WHERE {" AND ".join(conds)}
), titled AS (
  SELECT * REPLACE (
    array_to_string(list_transform(string_split(location_city, ' '),
                                   lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS location_city)
  FROM kept
), aliased AS (
  SELECT {alias('request_id')} AS request_id,
         {alias('status_desc')} AS status_desc,
         {alias('type_desc')} AS type_desc,
         {alias('method_received_desc')} AS method_received_desc,
         created_date, status_date,
         {alias('location_county')} AS location_county,
         {alias('location_city')} AS location_city,
         {alias('location_zip_code')} AS location_zip_code,
         location_lat, location_long
  FROM titled
), statused AS (
  SELECT * REPLACE (coalesce((SELECT max(m.target_value) FROM code_map m WHERE m.map_name = 'status'
                              AND m.source_value = aliased.status_desc), status_desc) AS status_desc)
  FROM aliased
)
SELECT request_id, status_desc, type_desc,
       coalesce((SELECT max(m.target_value) FROM code_map m WHERE m.map_name = 'channel'
                 AND m.source_value = statused.method_received_desc), 'other') AS method_received,
       method_received_desc, created_date,
       {month_key} AS month_created,
       strftime(created_date, '%B') AS month,
       CAST(year(created_date) AS BIGINT) AS year,
       status_date,
       CASE WHEN status_desc = 'Closed'
            THEN CAST(date_diff('day', CAST(created_date AS DATE), CAST(status_date AS DATE)) AS BIGINT) END
         AS case_duration_days,
       location_county, location_city, location_zip_code, location_lat, location_long
FROM statused
"""


STAGE_ROWS_SQL = stage_rows_sql()
TRANSFORM_WITH_FIXES_SQL = stage_rows_sql(FIXED)


def stage_cte_sql(body: str) -> str:
    """Prefix a statement over ``stage`` with the stage rows as a common table expression."""
    text = body.strip()
    if text[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE stage AS ({STAGE_ROWS_SQL}),\n{text[15:]}"
    if text[:5].upper() == "WITH ":
        return f"WITH stage AS ({STAGE_ROWS_SQL}),\n{text[5:]}"
    return f"WITH stage AS ({STAGE_ROWS_SQL})\n{text}"
