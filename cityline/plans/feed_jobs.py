"""Feed jobs of (spark, tables_dir): parsing, reports over pulls and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityline.operators import conform, estimates, versions
from cityline.operators.stage import transform
from cityline.plans.context import checked_pages, field_specs, lookups
from cityline.sources import feed, tables


def _specs(spark: SparkSession, tables_dir: str) -> list[feed.FieldSpec]:
    return field_specs(spark, tables_dir)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen feed records with page metadata and the record map (internal building block).

    Fails if any pull is incomplete."""
    return feed.feed_records(checked_pages(spark, tables_dir), _specs(spark, tables_dir), check=False)


def feed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.feed_versions(records(spark, tables_dir), _specs(spark, tables_dir))


def parse_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record with every declared API field as text."""
    specs = _specs(spark, tables_dir)
    return records(spark, tables_dir).select("pull_id", "page_offset", "page_id", "record_index", "key_count",
                                             *[s.api_field for s in specs])


def feed_raw_rows(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The delivered records typed as the 14 raw columns (not written)."""
    return conform.to_raw_rows(records(spark, tables_dir), _specs(spark, tables_dir), strict=strict)


def ingest_cast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.cast_errors(records(spark, tables_dir), _specs(spark, tables_dir))


def ingest_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.quarantined(records(spark, tables_dir), _specs(spark, tables_dir))


def pull_completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.pull_completeness_report(tables.read_api_pages(spark, tables_dir))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.fetch_error_summary(tables.read_api_pages(spark, tables_dir))


def feed_unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_unknown_fields(tables.read_api_pages(spark, tables_dir), _specs(spark, tables_dir))


def late_new_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.late_new_requests(records(spark, tables_dir), tables.read_raw_requests(spark, tables_dir))


def latest_request_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_request_versions(tables.read_raw_requests(spark, tables_dir))


def upsert_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.upsert(tables.read_raw_requests(spark, tables_dir), feed_versions(spark, tables_dir))


def request_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_history(tables.read_raw_requests(spark, tables_dir), feed_versions(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.status_transitions(tables.read_raw_requests(spark, tables_dir), feed_versions(spark, tables_dir))


def stale_feed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.stale_updates(tables.read_raw_requests(spark, tables_dir), feed_versions(spark, tables_dir))


def change_capture_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.change_capture(tables.read_raw_requests(spark, tables_dir), feed_versions(spark, tables_dir))


def open_share_by_type_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each type's requests still open after so many days; open requests count too."""
    return estimates.open_share_by_age(transform(latest_request_versions(spark, tables_dir), lookups(spark, tables_dir)))


def expected_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requests per day, with what is still to arrive for the latest days."""
    new = versions.new_requests(records(spark, tables_dir), tables.read_raw_requests(spark, tables_dir))
    return estimates.expected_daily_volume(new, tables.read_api_pages(spark, tables_dir))
