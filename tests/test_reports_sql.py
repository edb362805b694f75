"""Each report equals its independently written DuckDB statement on the sf0.01 and odd tables."""

import pytest

from cityline.operators import quality, reports
from cityline.operators.stage import STAGE_ROWS_SQL, stage_cte_sql
from cityline.plans import dashboard
from cityline.plans.context import stage_rows
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (dashboard.monthly_channel_volume_and_duration, stage_cte_sql(reports.MONTHLY_CHANNEL_VOLUME_AND_DURATION_SQL)),
    (dashboard.requests_by_channel, stage_cte_sql(reports.COUNT_WITH_SHARE_SQL.format(dim="method_received"))),
    (dashboard.requests_by_status, stage_cte_sql(reports.COUNT_WITH_SHARE_SQL.format(dim="status_desc"))),
    (dashboard.requests_by_type, stage_cte_sql(reports.COUNT_WITH_SHARE_SQL.format(dim="type_desc"))),
    (dashboard.monthly_volume, stage_cte_sql(reports.MONTHLY_VOLUME_SQL)),
    (dashboard.monthly_volume_by_type, stage_cte_sql(reports.MONTHLY_VOLUME_BY_TYPE_SQL)),
    (dashboard.yearly_volume_by_type, stage_cte_sql(reports.YEARLY_VOLUME_BY_TYPE_SQL)),
    (dashboard.closed_duration_stats_by_type, stage_cte_sql(reports.DURATION_STATS_SQL.format(dim="type_desc"))),
    (dashboard.closed_duration_stats_by_channel, stage_cte_sql(reports.DURATION_STATS_SQL.format(dim="method_received"))),
    (dashboard.closed_duration_stats_by_zip, stage_cte_sql(reports.CLOSED_DURATION_STATS_BY_ZIP_SQL)),
    (dashboard.requests_by_zip, stage_cte_sql(reports.REQUESTS_BY_PLACE_SQL.format(dim="location_zip_code"))),
    (dashboard.requests_by_city, stage_cte_sql(reports.REQUESTS_BY_PLACE_SQL.format(dim="location_city"))),
    (dashboard.monthly_requests_by_city_and_channel, stage_cte_sql(reports.MONTHLY_REQUESTS_BY_CITY_AND_CHANNEL_SQL)),
    (dashboard.requests_by_county, stage_cte_sql(reports.REQUESTS_BY_PLACE_SQL.format(dim="location_county"))),
    (dashboard.requests_by_type_and_channel, stage_cte_sql(reports.REQUESTS_BY_TYPE_AND_CHANNEL_SQL)),
    (dashboard.negative_duration_report, stage_cte_sql(reports.NEGATIVE_DURATION_REPORT_SQL)),
    (dashboard.monthly_channel_share, stage_cte_sql(reports.MONTHLY_CHANNEL_SHARE_SQL)),
    (dashboard.weekday_hour_profile, stage_cte_sql(reports.WEEKDAY_HOUR_PROFILE_SQL)),
    (dashboard.year_over_year_type_growth, stage_cte_sql(reports.YEAR_OVER_YEAR_TYPE_GROWTH_SQL)),
    (dashboard.rolling_28_day_volume, stage_cte_sql(reports.ROLLING_28_DAY_VOLUME_SQL)),
    (dashboard.daily_volume_anomalies, stage_cte_sql(reports.DAILY_VOLUME_ANOMALIES_SQL)),
    (dashboard.close_time_cohorts, stage_cte_sql(reports.CLOSE_TIME_COHORTS_SQL)),
    (dashboard.sla_breach_rate_by_type, stage_cte_sql(reports.SLA_BREACH_RATE_BY_TYPE_SQL)),
    (dashboard.open_backlog_by_month, stage_cte_sql(reports.OPEN_BACKLOG_BY_MONTH_SQL)),
    (dashboard.duration_percentiles_by_type, stage_cte_sql(reports.DURATION_PERCENTILES_BY_TYPE_SQL)),
    (dashboard.top_types_per_zip, stage_cte_sql(reports.TOP_TYPES_PER_ZIP_SQL)),
    (dashboard.top_zip_codes, stage_cte_sql(reports.TOP_ZIP_CODES_SQL)),
    (dashboard.null_profile_raw, quality.NULL_PROFILE_SQL),
    (dashboard.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    (dashboard.request_id_conflicts, quality.REQUEST_ID_CONFLICTS_SQL),
    (dashboard.ungeocoded_requests_by_month, quality.UNGEOCODED_BY_MONTH_SQL),
    (dashboard.standardise_city_values, quality.STANDARDISE_CITY_VALUES_SQL),
    (dashboard.channel_categorisation_counts, quality.CHANNEL_CATEGORISATION_COUNTS_SQL),
    (dashboard.incomplete_rows_dropped, quality.INCOMPLETE_ROWS_SQL),
    (dashboard.county_alias_rewrites, quality.COUNTY_ALIAS_REWRITES_SQL),
    (dashboard.raw_stage_reconciliation, stage_cte_sql(quality.RAW_STAGE_RECONCILIATION_SQL)),
    (dashboard.unmapped_city_values, stage_cte_sql(quality.UNMAPPED_CITY_VALUES_SQL)),
    (dashboard.unstandardised_status_values, stage_cte_sql(quality.UNSTANDARDISED_STATUS_VALUES_SQL)),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stage_rows_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(stage_rows(spark, d), duckdb_rows(d, STAGE_ROWS_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(job(spark, d), duckdb_rows(d, sql))
