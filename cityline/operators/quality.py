"""Data-quality reports over raw rows and over the transform's effects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityline import schemas
from cityline.functions import calendar
from cityline.functions.lookups import Lookup, replace_values
from cityline.functions.text import title_case
from cityline.operators import clean


def null_profile(raw: DataFrame) -> DataFrame:
    """NULLs, NaNs and empty strings per raw column, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for f in raw.schema:
        c = F.col(f.name)
        is_double = isinstance(f.dataType, T.DoubleType)
        is_string = isinstance(f.dataType, T.StringType)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"))
        aggs.append((F.count(F.when(F.isnan(c), 1)) if is_double else F.lit(0).cast("long")).alias(f"{f.name}__nans"))
        aggs.append((F.count(F.when(c == "", 1)) if is_string else F.lit(0).cast("long")).alias(f"{f.name}__empty"))
    wide = raw.agg(*aggs)
    names = [f.name for f in raw.schema]
    stack_args = ", ".join(f"'{n}', `{n}__nulls`, `{n}__nans`, `{n}__empty`" for n in names)
    long = wide.selectExpr("row_count", f"stack({len(names)}, {stack_args}) as (column_name, nulls, nans, empty_strings)")
    return long.select(
        "column_name", "row_count", F.col("nulls").cast("long").alias("nulls"), F.col("nans").cast("long").alias("nans"),
        F.col("empty_strings").cast("long").alias("empty_strings"),
        ((F.col("nulls") + F.col("nans") + F.col("empty_strings")) / F.col("row_count")).alias("blank_share"))


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows identical in all 14 columns (NULL = NULL, NaN = NaN) with two or more copies."""
    return (raw.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def request_id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids (after trimming) that come with differing contents or differing spellings.

    Rows are first collapsed to distinct versions per trimmed id (a partial-combining
    aggregation, so a hot id with many identical copies is reduced before the shuffle), then
    counted per trimmed id.
    """
    versions = (raw.withColumn("trimmed_id", F.trim("request_id"))
                .groupBy("trimmed_id", *schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    per_id = versions.groupBy("trimmed_id").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.countDistinct("request_id").alias("id_spellings"),
        F.array_sort(F.collect_set("status_desc")).alias("statuses"))
    return per_id.filter((F.col("distinct_versions") >= 2) | (F.col("id_spellings") >= 2))


def ungeocoded_by_month(raw: DataFrame) -> DataFrame:
    def missing(*cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNull() | F.isnan(c) for c in cols])
    return (raw.groupBy(calendar.month_start("created_date").alias("created_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(missing("location_lat", "location_long"), 1)).alias("missing_coords"),
                 F.count(F.when((F.col("location_lat") == 0.0) & (F.col("location_long") == 0.0), 1)).alias("zero_coords"),
                 F.count(F.when(missing("location_x", "location_y"), 1)).alias("missing_plane")))


def standardise_city_values(raw: DataFrame, city_map: Lookup) -> DataFrame:
    """Each distinct raw city spelling, its standard name and its row count.

    Rows are counted per spelling first; the standardisation then runs once per distinct value.
    """
    counts = raw.groupBy(F.col("location_city").alias("raw_city")).agg(F.count(F.lit(1)).alias("row_count"))
    titled = counts.withColumn("titled", title_case("raw_city"))
    if city_map.inline:
        hit = city_map.lookup("titled")
    else:
        side = city_map.table.select(F.col("source_value").alias("__src"), F.col("target_value").alias("__tgt"))
        titled = titled.join(side, titled["titled"] == side["__src"], "left")
        hit = F.col("__tgt")
    return titled.select("raw_city", F.coalesce(hit, F.col("titled")).alias("standard_city"),
                         hit.isNotNull().alias("aliased"), "row_count")


def channel_categorisation_counts(raw: DataFrame, channel_map: Lookup) -> DataFrame:
    counts = raw.groupBy("method_received_desc").agg(F.count(F.lit(1)).alias("row_count"))
    return clean.categorise_channel(counts, channel_map).select("method_received_desc", "method_received", "row_count")


def county_alias_rewrites(raw: DataFrame, city_map: Lookup) -> DataFrame:
    """(raw county, stage county) pairs the city alias rule rewrote, over rows the transform keeps."""
    kept = clean.drop_incomplete(raw).select(F.col("location_county").alias("raw_county"),
                                             F.col("location_county").alias("stage_county"))
    rewritten = replace_values(kept, ["stage_county"], city_map)
    return (rewritten.filter(~F.col("raw_county").eqNullSafe(F.col("stage_county")))
            .groupBy("raw_county", "stage_county").agg(F.count(F.lit(1)).alias("row_count")))


def raw_stage_reconciliation(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Per creation month: raw rows, rows dropped as incomplete, stage rows and closed stage rows.

    The two sides are stacked and summed in one aggregation instead of joined.
    """
    month = calendar.month_start("created_date").alias("created_month")
    raw_side = raw.select(month, F.lit(1).alias("raw_rows"),
                          F.when(clean.complete_rows_filter(raw), 0).otherwise(1).alias("dropped_rows"),
                          F.lit(0).alias("stage_rows"), F.lit(0).alias("closed_rows"))
    stage_side = stage.select(month, F.lit(0).alias("raw_rows"), F.lit(0).alias("dropped_rows"),
                              F.lit(1).alias("stage_rows"),
                              F.col("case_duration_days").isNotNull().cast("int").alias("closed_rows"))
    both = raw_side.unionByName(stage_side)
    return both.groupBy("created_month").agg(*[F.sum(c).cast("long").alias(c) for c in
                                               ["raw_rows", "dropped_rows", "stage_rows", "closed_rows"]])


def unmapped_city_values(stage: DataFrame, city_map: Lookup) -> DataFrame:
    """Stage city values that are not a known city, and whether trimming would make them one."""
    counts = stage.groupBy("location_city").agg(F.count(F.lit(1)).alias("requests"))
    known = city_map.table.select(F.col("target_value").alias("known")).distinct()
    out = (counts.join(known, counts["location_city"] == known["known"], "left_anti")
           .join(known, F.trim(counts["location_city"]) == known["known"], "left"))
    return out.select("location_city", "requests", F.col("known").isNotNull().alias("trimmed_match"))


def unstandardised_status_values(stage: DataFrame, status_map: Lookup) -> DataFrame:
    """Stage status values outside the four standard ones, with a case-insensitive suggestion."""
    counts = (stage.filter(~F.col("status_desc").isin(schemas.STANDARD_STATUSES) | F.col("status_desc").isNull())
              .groupBy("status_desc").agg(F.count(F.lit(1)).alias("requests")))
    standard = stage.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(s) for s in schemas.STANDARD_STATUSES])).alias("rank", "value"))
    known = standard.unionByName(status_map.table.select(F.lit(len(schemas.STANDARD_STATUSES)).alias("rank"), F.col("source_value").alias("value")))
    best = known.groupBy(F.lower("value").alias("lowered")).agg(F.min(F.struct("rank", "value")).alias("best"))
    return counts.join(best, F.lower("status_desc") == F.col("lowered"), "left").select(
        "status_desc", "requests", F.col("best.value").alias("case_insensitive_match"))


# Reference statements in DuckDB SQL over the views raw_requests and code_map (and ``stage``
# where wrapped by ``stage.stage_cte_sql``), written independently and used to test the above.
def _blank_double_sql(column: str) -> str:
    # NaN is tested through its text form: DuckDB mis-evaluates isnan() pushed into a Parquet scan.
    return f"({column} IS NULL OR CAST({column} AS VARCHAR) IN ('nan', '-nan'))"


_TITLE_CASE_SQL = ("array_to_string(list_transform(string_split({c}, ' '), "
                   "lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ')")

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls,
       {"count(*) FILTER (WHERE CAST(" + f.name + " AS VARCHAR) IN ('nan', '-nan'))" if isinstance(f.dataType, T.DoubleType) else "CAST(0 AS BIGINT)"} AS nans,
       {"count(*) FILTER (WHERE " + f.name + " = '')" if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)"} AS empty_strings,
       (count(*) FILTER (WHERE {f.name} IS NULL)
        + {"count(*) FILTER (WHERE CAST(" + f.name + " AS VARCHAR) IN ('nan', '-nan'))" if isinstance(f.dataType, T.DoubleType) else "0"}
        + {"count(*) FILTER (WHERE " + f.name + " = '')" if isinstance(f.dataType, T.StringType) else "0"}) / count(*) AS blank_share
FROM raw_requests""" for f in schemas.RAW_SCHEMA)

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT {", ".join(schemas.RAW_COLUMNS)}, count(*) AS copies
FROM raw_requests GROUP BY ALL HAVING count(*) >= 2"""

REQUEST_ID_CONFLICTS_SQL = f"""
WITH v AS (SELECT trim(request_id, ' ') AS trimmed_id, {", ".join(schemas.RAW_COLUMNS)}, count(*) AS n
           FROM raw_requests GROUP BY ALL)
SELECT trimmed_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_versions,
       count(DISTINCT request_id) AS id_spellings,
       coalesce(list_sort(list_distinct(list(status_desc) FILTER (WHERE status_desc IS NOT NULL))), []) AS statuses
FROM v GROUP BY trimmed_id
HAVING count(*) >= 2 OR count(DISTINCT request_id) >= 2"""

UNGEOCODED_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, count(*) AS row_count,
       count(*) FILTER (WHERE {_blank_double_sql('location_lat')} OR {_blank_double_sql('location_long')}) AS missing_coords,
       count(*) FILTER (WHERE location_lat = 0.0 AND location_long = 0.0) AS zero_coords,
       count(*) FILTER (WHERE {_blank_double_sql('location_x')} OR {_blank_double_sql('location_y')}) AS missing_plane
FROM raw_requests GROUP BY ALL"""

STANDARDISE_CITY_VALUES_SQL = f"""
WITH c AS (SELECT location_city AS raw_city, {_TITLE_CASE_SQL.format(c='location_city')} AS titled, count(*) AS row_count
           FROM raw_requests GROUP BY ALL),
m AS (SELECT DISTINCT source_value, target_value FROM code_map WHERE map_name = 'city')
SELECT raw_city, coalesce(m.target_value, titled) AS standard_city, m.target_value IS NOT NULL AS aliased, row_count
FROM c LEFT JOIN m ON m.source_value = c.titled"""

CHANNEL_CATEGORISATION_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT source_value, target_value FROM code_map WHERE map_name = 'channel')
SELECT method_received_desc, coalesce(max(m.target_value), 'other') AS method_received, count(*) AS row_count
FROM raw_requests r LEFT JOIN m ON m.source_value = r.method_received_desc
GROUP BY method_received_desc"""

INCOMPLETE_ROWS_SQL = f"""
SELECT {", ".join(schemas.RAW_COLUMNS)},
       list_filter([{", ".join(
           f"CASE WHEN {_blank_double_sql(f.name) if isinstance(f.dataType, T.DoubleType) else f.name + ' IS NULL'} THEN '{f.name}' END"
           for f in schemas.RAW_SCHEMA)}], lambda x: x IS NOT NULL) AS null_columns
FROM raw_requests
WHERE {" OR ".join(_blank_double_sql(f.name) if isinstance(f.dataType, T.DoubleType) else f.name + " IS NULL"
                   for f in schemas.RAW_SCHEMA)}"""

COUNTY_ALIAS_REWRITES_SQL = f"""
WITH kept AS (
  SELECT location_county FROM raw_requests
  WHERE NOT ({" OR ".join(_blank_double_sql(f.name) if isinstance(f.dataType, T.DoubleType) else f.name + " IS NULL"
                         for f in schemas.RAW_SCHEMA)})
), m AS (SELECT DISTINCT source_value, target_value FROM code_map WHERE map_name = 'city')
SELECT location_county AS raw_county, m.target_value AS stage_county, count(*) AS row_count
FROM kept JOIN m ON m.source_value = kept.location_county
WHERE m.target_value <> kept.location_county
GROUP BY ALL"""

RAW_STAGE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, count(*) AS raw_rows,
         count(*) FILTER (WHERE {" OR ".join(_blank_double_sql(f.name) if isinstance(f.dataType, T.DoubleType) else f.name + " IS NULL"
                                            for f in schemas.RAW_SCHEMA)}) AS dropped_rows
  FROM raw_requests GROUP BY 1
), s AS (
  SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, count(*) AS stage_rows,
         count(case_duration_days) AS closed_rows
  FROM stage GROUP BY 1
)
SELECT r.created_month, r.raw_rows, r.dropped_rows, coalesce(s.stage_rows, 0) AS stage_rows,
       coalesce(s.closed_rows, 0) AS closed_rows
FROM r LEFT JOIN s ON r.created_month IS NOT DISTINCT FROM s.created_month"""

UNMAPPED_CITY_VALUES_SQL = """
WITH known AS (SELECT DISTINCT target_value FROM code_map WHERE map_name = 'city')
SELECT location_city, count(*) AS requests, bool_or(trim(location_city, ' ') IN (SELECT target_value FROM known)) AS trimmed_match
FROM stage WHERE location_city NOT IN (SELECT target_value FROM known)
GROUP BY location_city"""

UNSTANDARDISED_STATUS_VALUES_SQL = """
WITH cand AS (
  SELECT v, 0 AS pref FROM (VALUES ('Open'), ('Closed'), ('Duplicate'), ('Closed -Incomplete')) t(v)
  UNION ALL SELECT DISTINCT source_value, 1 FROM code_map WHERE map_name = 'status'
), c AS (
  SELECT status_desc, count(*) AS requests FROM stage
  WHERE status_desc NOT IN ('Open', 'Closed', 'Duplicate', 'Closed -Incomplete') GROUP BY 1
)
SELECT status_desc, requests,
       (SELECT v FROM cand WHERE lower(cand.v) = lower(c.status_desc) ORDER BY pref, v LIMIT 1) AS case_insensitive_match
FROM c"""
