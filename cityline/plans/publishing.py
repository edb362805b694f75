"""Writing jobs of (spark, tables_dir): each runs in a fresh warehouse under the session's
shared checkpoint folder and returns what it stored, read back through the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.operators import clean, column_rules as rules_between, conform, places, progress, versions
from cityline.operators.stage import FIXED, StageOptions, transform
from cityline.plans import feed_jobs, pipeline, report_table
from cityline.plans.context import checked_pages, field_specs, lookups, stage_rows
from cityline.plans.warehouse import Warehouse
from cityline.session import work_root
from cityline.sources import feed, tables

DEFAULT_RANGE = (dt.datetime(2021, 3, 15), dt.datetime(2021, 6, 1))
DEFAULT_AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
DEFAULT_BOX = (35.15, 35.25, -101.90, -101.80)
DEFAULT_MONTH, DEFAULT_CHANNEL = dt.date(2022, 7, 1), "phone"


def _warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or work_root(spark))


def _specs(spark: SparkSession, tables_dir: str) -> list[feed.FieldSpec]:
    return field_specs(spark, tables_dir)


def transform_to_stage(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the stage dataset (in parallel) and return its rows through the external table."""
    wh = _warehouse(spark, root)
    pipeline.transform_to_stage(wh, tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir))
    return wh.stage_table()


def transform_with_fixes(spark: SparkSession, tables_dir: str, options: StageOptions = FIXED) -> DataFrame:
    """The stage transform with its optional corrections (all on by default here)."""
    return transform(tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir), options)


def stage_external_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the stage files, then declare (and re-declare) the external table over them."""
    wh = _warehouse(spark, root)
    path = pipeline.transform_to_stage(wh, tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir))
    wh.declare_stage_table(path)
    return wh.stage_table()


def publish_main_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    pipeline.transform_to_stage(wh, tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir))
    pipeline.publish_from_stage(wh)
    return wh.main_table()


def refresh_weekly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    return pipeline.refresh_weekly(wh, tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str, root: str | None) -> DataFrame:
    """The main table of the warehouse at ``root``, published first if there is none."""
    wh = _warehouse(spark, root)
    return wh.main_table() if wh.has_main_table() else refresh_weekly(spark, tables_dir, root=wh.root)


def month_range_read(spark: SparkSession, tables_dir: str, from_ts: dt.datetime = DEFAULT_RANGE[0],
                     to_ts: dt.datetime = DEFAULT_RANGE[1], root: str | None = None) -> DataFrame:
    return pipeline.month_range(_published(spark, tables_dir, root), from_ts, to_ts)


def channel_month_read(spark: SparkSession, tables_dir: str, month: dt.date = DEFAULT_MONTH,
                       channel: str = DEFAULT_CHANNEL, root: str | None = None) -> DataFrame:
    return pipeline.channel_month(_published(spark, tables_dir, root), month, channel)


def map_box_read(spark: SparkSession, tables_dir: str, south: float = DEFAULT_BOX[0], north: float = DEFAULT_BOX[1],
                 west: float = DEFAULT_BOX[2], east: float = DEFAULT_BOX[3], root: str | None = None) -> DataFrame:
    """The requests inside a map box, from a main table that is laid out by place if it is published here."""
    wh = Warehouse(spark, root or work_root(spark), by_place=True)
    if not wh.has_main_table():
        pipeline.refresh_weekly(wh, tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir))
    return pipeline.map_box(wh.main_table(), south, north, west, east)


def column_rules(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Which columns of the stage rows determine another; the rows that break a rule go to the table ``rule_exceptions``."""
    wh, stage = _warehouse(spark, root), stage_rows(spark, tables_dir)
    counts = spark.read.parquet(wh.write_dataset(rules_between.value_counts(stage), "value_counts"))
    rules = rules_between.find_rules(counts)
    broken = rules_between.exceptions(stage, counts, rules)
    wh.point_table(wh.stage_db, "rule_exceptions", wh.write_dataset(broken, "rule_exceptions"), broken.schema)
    return rules_between.rules_table(counts, rules)


def ingest_feed_pages(spark: SparkSession, tables_dir: str, strict: bool = False, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    pipeline.ingest(wh, tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir), strict=strict)
    return spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}")


def ingest_feed_pages_strict(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest only if every value can be typed; returns each pull's first value that can't.

    The list is stored before anything lands. If it holds rows, the earlier raw data stays.
    """
    wh = _warehouse(spark, root)
    pages, specs = tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir)
    errors = conform.first_cast_errors(feed.feed_records(pages, specs), specs)
    errors = spark.read.schema(errors.schema).parquet(wh.write_dataset(errors, "cast_errors"))
    if errors.isEmpty():
        pipeline.ingest(wh, pages, specs, strict=True)
    return errors


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest that is stopped after its first batch of pulls and then restarted until it completes."""
    wh = _warehouse(spark, root)
    pages, specs = tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir)
    try:
        pipeline.resumable_ingest(wh, pages, specs, run="weekly", stop_after=1, pulls_per_batch=1)
    except pipeline.IngestStopped:
        pass
    return pipeline.resumable_ingest(wh, pages, specs, run="weekly")


def transform_feed_delta(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    return pipeline.stage_feed_delta(wh, tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir),
                                     lookups(spark, tables_dir))


def incremental_publish_changed_months(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the current requests, merge the feed into them, then rewrite only changed months."""
    wh = _warehouse(spark, root)
    maps = lookups(spark, tables_dir)
    current = versions.latest_request_versions(tables.read_raw_requests(spark, tables_dir))
    pipeline.publish_current(wh, current, maps)
    return pipeline.merge_and_publish(wh, spark.table(f"{wh.raw_db}.{pipeline.CURRENT_TABLE}"),
                                      tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir), maps)


def daily_change_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the pulls (resumably), merge them into the current table, republish changed months.

    The current request table is created from the raw load's latest versions only when the
    warehouse has none yet; a rerun over the same pages lands nothing new and changes nothing.
    A run that stopped at any step is finished by the next one, and readers see the main table
    change once, at the end.
    """
    wh = _warehouse(spark, root)
    maps = lookups(spark, tables_dir)
    pages, specs = tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir)
    current_name = f"{wh.raw_db}.{pipeline.CURRENT_TABLE}"
    if not wh.table_exists(current_name):
        pipeline.store_current(wh, versions.latest_request_versions(tables.read_raw_requests(spark, tables_dir)))
    pipeline.resumable_ingest(wh, pages, specs, run="daily")
    return pipeline.merge_and_publish(wh, spark.table(current_name), pages, specs, maps)


def restore_main_table_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             root: str | None = None) -> DataFrame:
    """Undo the pulls that had not finished by ``as_of``, e.g. bad ones, or reproduce an old report."""
    return pipeline.restore_as_of(_warehouse(spark, root), tables.read_raw_requests(spark, tables_dir),
                                  tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir),
                                  lookups(spark, tables_dir), as_of)


def restore_missing_coordinates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the raw rows with restored coordinates apart from raw, ready for the stage transform."""
    restored = places.restore_missing_coordinates(tables.read_raw_requests(spark, tables_dir))
    path = _warehouse(spark, root).write_dataset(restored, "raw_restored")
    return spark.read.schema(restored.schema).parquet(path)


def ingest_record_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest with the width gate and required-field check on: accepted records land in raw,
    quarantined ones are written apart; returns the quarantined records as written."""
    wh = _warehouse(spark, root)
    result = pipeline.ingest(wh, tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir), quarantine=True)
    stored = spark.read.parquet(result.quarantine_path)
    return stored.select("page_id", "record_index", F.col("sr_number").alias("request_id"), "key_count",
                         "missing_fields", "reason")


def refresh_from_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The full reload from the feed: ingest the pages into raw, transform to stage, publish the
    main table - in order, each step reading what the previous one stored."""
    wh = _warehouse(spark, root)
    return pipeline.refresh_from_feed(wh, tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir),
                                      lookups(spark, tables_dir))


def report_changes_by_pull(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored report up to date; what each pull changed in it."""
    pages = checked_pages(spark, tables_dir)
    specs = _specs(spark, tables_dir)
    return report_table.keep_report(_warehouse(spark, root), tables.read_raw_requests(spark, tables_dir), feed.feed_records(pages, specs, check=False),
                                    specs, pages, lookups(spark, tables_dir))


def expected_days_to_close_by_status(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How long a request in each status will still take to close. The version history is stored once and read twice."""
    history = clean.standardise_status(feed_jobs.request_version_history(spark, tables_dir), lookups(spark, tables_dir).status)
    path = _warehouse(spark, root).write_dataset(history.select("request_id", "version_no", "status_desc", "valid_from", "valid_to"), "history")
    return progress.expected_days_to_close(spark.read.parquet(path))
