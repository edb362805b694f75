"""Dashboard and quality reports, each a job of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityline.operators import clean, places, quality, reports
from cityline.operators.stage import with_created_month
from cityline.plans.context import lookups, stage_rows
from cityline.sources.tables import read_raw_requests


def monthly_channel_volume_and_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per channel and month, with closed-case duration statistics."""
    return reports.monthly_channel_volume_and_duration(stage_rows(spark, tables_dir))


def requests_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_with_share(stage_rows(spark, tables_dir), "method_received")


def requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_with_share(stage_rows(spark, tables_dir), "status_desc")


def requests_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_with_share(stage_rows(spark, tables_dir), "type_desc")


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_volume(stage_rows(spark, tables_dir))


def monthly_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_volume_by_type(stage_rows(spark, tables_dir))


def yearly_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_volume_by_type(stage_rows(spark, tables_dir))


def closed_duration_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_stats(stage_rows(spark, tables_dir), ["type_desc"], with_negative=True)


def closed_duration_stats_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_stats(stage_rows(spark, tables_dir), ["method_received"], with_negative=True)


def closed_duration_stats_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_stats(stage_rows(spark, tables_dir), ["location_zip_code"], with_requests=True)


def requests_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requests_by_place(stage_rows(spark, tables_dir), "location_zip_code")


def requests_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requests_by_place(stage_rows(spark, tables_dir), "location_city")


def monthly_requests_by_city_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map view over time: requests and mean position per month, city and channel."""
    return reports.requests_by_place(with_created_month(stage_rows(spark, tables_dir)), "created_month", "location_city", "method_received")


def requests_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requests_by_place(stage_rows(spark, tables_dir), "location_county")


def requests_by_type_and_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requests_by_type_and_channel(stage_rows(spark, tables_dir))


def negative_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_duration_report(stage_rows(spark, tables_dir))


def monthly_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_channel_share(stage_rows(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(stage_rows(spark, tables_dir))


def year_over_year_type_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_over_year_type_growth(stage_rows(spark, tables_dir))


def rolling_28_day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_28_day_volume(stage_rows(spark, tables_dir))


def daily_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume_anomalies(stage_rows(spark, tables_dir))


def close_time_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.close_time_cohorts(stage_rows(spark, tables_dir))


def sla_breach_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sla_breach_rate_by_type(stage_rows(spark, tables_dir))


def open_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.open_backlog_by_month(stage_rows(spark, tables_dir))


def duration_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_percentiles_by_type(stage_rows(spark, tables_dir))


def top_types_per_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_types_per_zip(stage_rows(spark, tables_dir))


def top_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zip_codes(stage_rows(spark, tables_dir))


def incomplete_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.incomplete_rows(read_raw_requests(spark, tables_dir))


def null_profile_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(read_raw_requests(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(read_raw_requests(spark, tables_dir))


def request_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.request_id_conflicts(read_raw_requests(spark, tables_dir))


def ungeocoded_requests_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ungeocoded_by_month(read_raw_requests(spark, tables_dir))


def standardise_city_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.standardise_city_values(read_raw_requests(spark, tables_dir), lookups(spark, tables_dir).city)


def channel_categorisation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.channel_categorisation_counts(read_raw_requests(spark, tables_dir),
                                                 lookups(spark, tables_dir).channel)


def county_alias_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.county_alias_rewrites(read_raw_requests(spark, tables_dir), lookups(spark, tables_dir).city)


def raw_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_stage_reconciliation(read_raw_requests(spark, tables_dir), stage_rows(spark, tables_dir))


def unmapped_city_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmapped_city_values(stage_rows(spark, tables_dir), lookups(spark, tables_dir).city)


def propose_city_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A standard city for every unknown city value, by spelling and by place, to extend the alias list."""
    return places.propose_city_aliases(stage_rows(spark, tables_dir), lookups(spark, tables_dir).city)


def unstandardised_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unstandardised_status_values(stage_rows(spark, tables_dir), lookups(spark, tables_dir).status)


def weekly_volume_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and closed requests per Monday-starting week of creation and intake channel."""
    return reports.volume_over_time(stage_rows(spark, tables_dir), "week", ["method_received"])
