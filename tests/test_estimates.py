"""Estimates with open and late requests, against SQL and by hand."""

import datetime as dt

import pytest

from cityline.operators import estimates
from cityline.plans import feed_jobs
from cityline.sources import feed
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (feed_jobs.open_share_by_type_and_age, estimates.OPEN_SHARE_BY_AGE_SQL),
    (feed_jobs.expected_daily_volume, feed.records_cte_sql(estimates.EXPECTED_DAILY_VOLUME_SQL))], ids=["open_share", "expected_volume"])
def test_job_matches_sql(spark, request, tables, job, sql):
    d = request.getfixturevalue(tables)
    assert_same_rows(job(spark, d), duckdb_rows(d, sql))


def test_open_requests_leave_the_estimate_when_no_longer_watched(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", "Closed", day - dt.timedelta(20), day - dt.timedelta(18), 2), ("a", "Open", day - dt.timedelta(5), day, None),
            ("a", "Closed", day - dt.timedelta(20), day - dt.timedelta(10), 10), ("a", "Closed", day - dt.timedelta(3), day + dt.timedelta(1), 4)]
    stage = spark.createDataFrame(rows, "type_desc string, status_desc string, created_date timestamp_ntz, status_date timestamp_ntz, case_duration_days long")
    assert sorted(map(tuple, estimates.open_share_by_age(stage).collect())) == [("a", 2, 4, 1, 0.75), ("a", 10, 1, 1, 0.0)]
    assert estimates.open_share_by_age(stage.limit(0)).collect() == []
