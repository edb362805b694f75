"""Further jobs compared with their DuckDB statements on sf0.01 and the odd tables."""

import pytest

from cityline.operators import stage, versions
from cityline.plans import feed_jobs, pipeline, publishing, streams
from cityline.sources import feed
from cityline.streaming import feed_stream
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (publishing.transform_with_fixes, stage.TRANSFORM_WITH_FIXES_SQL),
    (feed_jobs.request_version_history, versions.feed_cte_sql(versions.REQUEST_VERSION_HISTORY_SQL)),
    (feed_jobs.status_transition_counts, versions.feed_cte_sql(versions.STATUS_TRANSITION_COUNTS_SQL)),
    (feed_jobs.pull_completeness_report, feed.PULL_COMPLETENESS_SQL),
    (feed_jobs.feed_unknown_fields, feed.records_cte_sql(feed.FEED_UNKNOWN_FIELDS_SQL)),
    (publishing.transform_feed_delta, pipeline.feed_delta_rows_sql()),
    (publishing.incremental_publish_changed_months, pipeline.merged_main_rows_sql()),
    (streams.stream_feed_to_raw, feed_stream.STREAM_FEED_TO_RAW_SQL),
    (streams.stream_current_status, feed_stream.STREAM_CURRENT_STATUS_SQL),
    (streams.stream_open_request_watch, feed_stream.STREAM_OPEN_REQUEST_WATCH_SQL),
    (streams.stream_hourly_intake_by_channel, feed_stream.STREAM_HOURLY_INTAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(job(spark, d), duckdb_rows(d, sql))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_added_jobs_match_sql(spark, request, tables):
    from cityline.operators import reports
    from cityline.operators.stage import stage_cte_sql
    from cityline.plans import dashboard
    d = request.getfixturevalue(tables)
    assert_same_rows(publishing.refresh_from_feed(spark, d), duckdb_rows(d, pipeline.feed_main_rows_sql()))
    assert_same_rows(dashboard.weekly_volume_by_channel(spark, d),
                     duckdb_rows(d, stage_cte_sql(reports.WEEKLY_VOLUME_BY_CHANNEL_SQL)))
