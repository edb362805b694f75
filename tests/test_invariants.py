"""Results do not depend on the session time zone or on the number of shuffle partitions."""

import pytest

from cityline.plans import dashboard, feed_jobs
from cityline.plans.context import stage_rows

JOBS = [
    ("stage", stage_rows),
    ("weekday_hour_profile", dashboard.weekday_hour_profile),
    ("weekly_volume_by_channel", dashboard.weekly_volume_by_channel),
    ("monthly_channel_volume_and_duration", dashboard.monthly_channel_volume_and_duration),
    ("fetch_error_summary", feed_jobs.fetch_error_summary),
    ("late_new_requests", feed_jobs.late_new_requests),
    ("stale_feed_updates", feed_jobs.stale_feed_updates),
    ("request_version_history", feed_jobs.request_version_history),
]


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_in_any_zone_and_partitioning(spark, sf001, name, job):
    base = _rows(job(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(job(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        third = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other == third
