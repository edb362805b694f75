"""Feed parsing, typing and version merges equal their DuckDB statements on sf0.01 and odd."""

import pytest

from cityline.operators import conform, versions
from cityline.plans import feed_jobs, publishing
from cityline.sources import feed
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (feed_jobs.parse_feed_records, feed.PARSE_FEED_RECORDS_SQL),
    (feed_jobs.feed_raw_rows, f"WITH r AS ({feed.CHOSEN_RECORDS_SQL}) {conform.RAW_FROM_RECORDS_SQL}"),
    (feed_jobs.ingest_cast_errors, f"WITH r AS ({feed.CHOSEN_RECORDS_SQL}) {conform.CAST_ERRORS_SQL}"),
    (feed_jobs.latest_request_versions, versions.LATEST_REQUEST_VERSIONS_SQL),
    (feed_jobs.upsert_daily_changes, versions.feed_cte_sql(versions.UPSERT_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_feed_job_matches_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(job(spark, d), duckdb_rows(d, sql))


MORE = [
    (feed_jobs.ingest_record_quarantine, feed.records_cte_sql(conform.QUARANTINE_SQL)),
    (publishing.ingest_feed_pages_strict, feed.records_cte_sql(conform.FIRST_CAST_ERRORS_SQL)),
    (feed_jobs.fetch_error_summary, feed.FETCH_ERROR_SUMMARY_SQL),
    (feed_jobs.stale_feed_updates, versions.feed_cte_sql(versions.STALE_FEED_UPDATES_SQL)),
    (feed_jobs.change_capture_summary, versions.feed_cte_sql(versions.CHANGE_CAPTURE_SQL)),
    (feed_jobs.late_new_requests, feed.records_cte_sql(versions.LATE_NEW_REQUESTS_SQL)),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_more_feed_jobs_match_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(job(spark, d), duckdb_rows(d, sql))
