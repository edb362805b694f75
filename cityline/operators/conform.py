"""Typing of feed records into raw rows, cast-error listing and the record quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityline.functions.parsing import parse_as, parses_as
from cityline.sources.feed import FieldSpec, kept_fields

MIN_RECORD_KEYS = 20


def raw_columns(specs: list[FieldSpec], strict: bool = False) -> list[Column]:
    """Kept fields as raw columns: renamed, typed and in raw order; other fields vanish."""
    return [parse_as(F.col(s.api_field), s.data_type, strict).alias(s.column_name) for s in kept_fields(specs)]


def to_raw_rows(records: DataFrame, specs: list[FieldSpec], strict: bool = False,
                keep: list[str] | None = None) -> DataFrame:
    """Feed records -> the 14-column typed raw table (plus any ``keep`` columns first).

    Lenient by default: a present value that does not parse becomes NULL. ``strict=True``
    fails the task that meets such a value. No record is dropped.
    """
    return records.select(*(keep or []), *raw_columns(specs, strict))


def cast_errors(records: DataFrame, specs: list[FieldSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record, typed field) whose present value does not parse (``keep`` columns first)."""
    typed = [s for s in specs if s.data_type in ("timestamp", "double")]
    checks = F.array(*[
        F.struct(F.lit(s.api_field).alias("api_field"), F.col(s.api_field).alias("bad_value"),
                 (F.col(s.api_field).isNotNull() & ~parses_as(F.col(s.api_field), s.data_type)).alias("bad"))
        for s in typed])
    return (records.select(*keep, "page_id", "record_index", F.col("sr_number").alias("request_id"),
                           F.explode(checks).alias("c"))
            .filter("c.bad")
            .select(*keep, "page_id", "record_index", "request_id", "c.api_field", "c.bad_value"))


def first_cast_errors(records: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """The first value of each pull that does not parse: by offset, record and the field's place in
    the raw table. ``fails_first`` marks the lowest of these pulls, where a strict ingest fails."""
    position = {s.api_field: s.raw_position for s in specs if s.raw_position is not None}
    place = F.coalesce(*[F.when(F.col("api_field") == f, p) for f, p in position.items()], F.lit(len(specs) + max(position.values())))
    columns = ["page_offset", "record_index", "place", "page_id", "request_id", "api_field", "bad_value"]
    first = (cast_errors(records, specs, keep=("pull_id", "page_offset")).withColumn("place", place)
             .groupBy("pull_id").agg(F.min(F.struct(*columns)).alias("e")))
    # One row a pull reaches the window.
    lowest = F.min("pull_id").over(Window.partitionBy())
    return first.select("pull_id", "e.page_offset", "e.page_id", "e.record_index", "e.request_id", "e.api_field", "e.bad_value",
                        (F.col("pull_id") == lowest).alias("fails_first"))


def with_quarantine_reason(records: DataFrame, specs: list[FieldSpec], min_keys: int = MIN_RECORD_KEYS) -> DataFrame:
    """Add ``missing_fields`` (absent required fields, sorted) and ``reason``.

    ``reason`` is ``narrow`` (fewer than ``min_keys`` keys), ``missing`` (a required key is
    absent), ``both``, or NULL for an accepted record. Presence is judged on the record's keys,
    so a key sent with a JSON null still counts as present.
    """
    required = sorted(s.api_field for s in specs if s.required)
    missing = F.filter(F.array(*[F.lit(f) for f in required]),
                       lambda f: ~F.map_contains_key(F.col("record"), f)) if required else F.array().cast("array<string>")
    narrow = F.col("key_count") < min_keys
    has_missing = F.size("missing_fields") > 0
    return (records.withColumn("missing_fields", missing)
            .withColumn("reason", F.when(narrow & has_missing, "both").when(narrow, "narrow")
                        .when(has_missing, "missing")))


def quarantined(records: DataFrame, specs: list[FieldSpec], min_keys: int = MIN_RECORD_KEYS) -> DataFrame:
    flagged = with_quarantine_reason(records, specs, min_keys)
    return flagged.filter(F.col("reason").isNotNull()).select(
        "page_id", "record_index", F.col("sr_number").alias("request_id"), "key_count", "missing_fields", "reason")


# Reference statement in DuckDB SQL: the feed records typed as raw rows, over ``r`` (the chosen
# records of ``feed.CHOSEN_RECORDS_SQL``).
_TS_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?') "
           "THEN TRY_CAST({c} AS TIMESTAMP) END")
_DBL_SQL = ("CASE WHEN regexp_full_match({c}, '([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)') "
            "THEN TRY_CAST({c} AS DOUBLE) END")

RAW_FROM_RECORDS_SQL = (
    "SELECT sr_number AS request_id, sr_status_desc AS status_desc, sr_type_desc AS type_desc, "
    "sr_method_received_desc AS method_received_desc, "
    + ", ".join(f"{_TS_SQL.format(c='sr_' + c)} AS {c}" for c in ["created_date", "status_date", "updated_date"])
    + ", sr_location_county AS location_county, sr_location_city AS location_city, "
      "sr_location_zip_code AS location_zip_code, "
    + ", ".join(f"{_DBL_SQL.format(c='sr_' + c)} AS {c}" for c in ["location_x", "location_y", "location_lat", "location_long"])
    + " FROM r")

CAST_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT page_id, record_index, sr_number AS request_id, '{f}' AS api_field, {f} AS bad_value FROM r "
    f"WHERE {f} IS NOT NULL AND ({(_TS_SQL if kind == 'ts' else _DBL_SQL).format(c=f)}) IS NULL"
    for f, kind in [("sr_created_date", "ts"), ("sr_status_date", "ts"), ("sr_updated_date", "ts"),
                    ("sr_location_x", "d"), ("sr_location_y", "d"), ("sr_location_lat", "d"), ("sr_location_long", "d")])

FIRST_CAST_ERRORS_SQL = f"""
WITH bad AS ({CAST_ERRORS_SQL}),
ranked AS (
  SELECT p.pull_id, p.page_offset, bad.*,
         row_number() OVER (PARTITION BY p.pull_id ORDER BY p.page_offset, record_index, s.raw_position) AS rn
  FROM bad JOIN (SELECT DISTINCT page_id, pull_id, page_offset FROM r) p USING (page_id)
       JOIN (SELECT DISTINCT api_field, raw_position FROM field_specs) s USING (api_field)
)
SELECT pull_id, page_offset, page_id, record_index, request_id, api_field, bad_value,
       pull_id = min(pull_id) OVER () AS fails_first
FROM ranked WHERE rn = 1"""

QUARANTINE_SQL = """
WITH q AS (
  SELECT page_id, record_index, sr_number AS request_id, key_count,
         list_sort(list_filter((SELECT list(api_field) FROM field_specs WHERE required),
                               lambda f: NOT list_contains(json_keys(rec), f))) AS missing_fields
  FROM r
)
SELECT page_id, record_index, request_id, key_count, missing_fields,
       CASE WHEN key_count < 20 AND len(missing_fields) > 0 THEN 'both' WHEN key_count < 20 THEN 'narrow'
            ELSE 'missing' END AS reason
FROM q WHERE key_count < 20 OR len(missing_fields) > 0"""
