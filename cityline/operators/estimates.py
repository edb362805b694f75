"""Estimates that count what isn't finished yet: open requests, and requests still to arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline import schemas
from cityline.operators.stage import stage_rows_sql
from cityline.operators.versions import LATEST_REQUEST_VERSIONS_SQL
from cityline.sources.feed import utc_date

AS_OF = dt.datetime(2024, 1, 1)


def open_share_by_age(stage: DataFrame, as_of: dt.datetime = AS_OF, dims: tuple[str, ...] = ("type_desc",)) -> DataFrame:
    """Share of requests still open after each number of days, by the product-limit estimate.

    ``stage`` has one row per request. A request closed before ``as_of`` ends at its duration. Any
    other is still open and was watched up to ``as_of``: it counts among the requests at risk up to
    that age and says nothing about later ones. One row per group and age at which a request closes.
    Windows run over one row per group and age.
    """
    closes = (F.col("status_desc") == schemas.CLOSED_STATUS) & (F.col("status_date") < F.lit(as_of))
    rows = stage.filter((F.col("created_date") < F.lit(as_of)) & F.col("status_desc").isin(schemas.CLOSED_STATUS, "Open"))
    watched = F.datediff(F.lit(as_of.date()), F.to_date("created_date")).cast("long")
    ends = (rows.groupBy(*dims, F.when(closes, F.col("case_duration_days")).otherwise(watched).alias("age_days"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(closes, 1)).alias("closed")))
    group = Window.partitionBy(*dims)
    return (ends.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("age_days")))).filter("closed > 0")
            .withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(group.orderBy("age_days")))
            .select(*dims, "age_days", "at_risk", "closed", "open_share"))


def expected_daily_volume(new_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """New requests per creation day as reported so far, and as expected once all have arrived.

    ``new_requests`` has one row per request with its days from creation to first delivery. For each
    lag, the days old enough to tell show how much their counts still grew from that lag to the next;
    a recent day's count is multiplied by the growth still ahead of it. Days run from the first to the
    last fetch of ``pages``. All steps after the first count have one row per day and lag.
    """
    span = pages.agg(F.min(utc_date(F.col("fetched_at"))).alias("first"), F.max(utc_date(F.col("fetched_at"))).alias("last")).filter("first IS NOT NULL")
    days = (span.select("first", "last", F.explode(F.sequence("first", "last")).alias("created_day"))
            .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))))
    arrived = (new_requests.filter("lag_days >= 0").groupBy(F.to_date("created_date").alias("created_day"), "lag_days")
               .agg(F.count(F.lit(1)).alias("n")))
    by_lag = Window.partitionBy("created_day").orderBy("lag_days")
    triangle = (days.join(arrived, ["created_day", "lag_days"], "left")
                .withColumn("known", F.coalesce(F.sum("n").over(by_lag), F.lit(0))).withColumn("next", F.lead("known").over(by_lag))
                .withColumn("age", F.datediff("last", "created_day")))
    old_enough = F.col("age") > F.col("lag_days")
    growth = triangle.groupBy("lag_days").agg(F.sum(F.when(old_enough, F.col("known"))).alias("before"), F.sum(F.when(old_enough, F.col("next"))).alias("after"))
    ahead = growth.select(F.col("lag_days").alias("age"), F.product(F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0))
                          .over(Window.orderBy(F.desc("lag_days"))).alias("growth"))
    return (triangle.filter("lag_days = age").join(ahead, "age")
            .select("created_day", F.col("known").alias("reported"), (F.col("known") * F.col("growth")).alias("expected")))


# Reference statements in DuckDB SQL, written independently and used to test the above.
OPEN_SHARE_BY_AGE_SQL = f"""
WITH latest AS ({LATEST_REQUEST_VERSIONS_SQL}), stage AS ({stage_rows_sql(source="latest")}),
s AS (
  SELECT type_desc, status_desc = 'Closed' AND status_date < TIMESTAMP '{AS_OF}' AS closes,
         CASE WHEN status_desc = 'Closed' AND status_date < TIMESTAMP '{AS_OF}' THEN case_duration_days
              ELSE date_diff('day', created_date::DATE, DATE '{AS_OF.date()}') END AS age
  FROM stage WHERE created_date < TIMESTAMP '{AS_OF}' AND status_desc IN ('Closed', 'Open')
), ages AS (SELECT DISTINCT type_desc, age FROM s WHERE closes),
r AS (
  SELECT a.type_desc, a.age, count(*) AS at_risk, count(*) FILTER (s.closes AND s.age = a.age) AS closed
  FROM ages a JOIN s ON s.type_desc = a.type_desc AND s.age >= a.age GROUP BY ALL
)
SELECT type_desc, age AS age_days, at_risk, closed,
       (SELECT product(1 - e.closed / e.at_risk) FROM r e WHERE e.type_desc = r.type_desc AND e.age <= r.age) AS open_share
FROM r"""

EXPECTED_DAILY_VOLUME_SQL = """
WITH c AS (
  SELECT sr_number, fetched_at, page_id, record_index,
         CASE WHEN regexp_full_match(sr_created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)?')
              THEN TRY_CAST(sr_created_date AS TIMESTAMP) END AS created_date
  FROM r WHERE sr_number IS NOT NULL
), f AS (
  SELECT created_date::DATE AS day, timezone('UTC', fetched_at)::DATE - created_date::DATE AS lag
  FROM (SELECT *, row_number() OVER (PARTITION BY sr_number ORDER BY fetched_at, page_id, record_index) AS rn FROM c WHERE created_date IS NOT NULL)
  WHERE rn = 1 AND sr_number NOT IN (SELECT request_id FROM raw_requests)
), span AS (SELECT min(timezone('UTC', fetched_at)::DATE) AS a, max(timezone('UTC', fetched_at)::DATE) AS t FROM api_pages),
lags AS (SELECT unnest(range(0, t - a)) AS d FROM span),
g AS (
  SELECT d, count(*) FILTER (lag <= d + 1) AS after, count(*) FILTER (lag <= d) AS before
  FROM lags, span LEFT JOIN f ON f.lag >= 0 AND f.day BETWEEN a AND t - d::INTEGER - 1 GROUP BY d
), days AS (SELECT a, t, unnest(range(a, t + 1, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT day AS created_day, reported,
       reported * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE after / before END) FROM g WHERE d >= n.left_out), 1) AS expected
FROM (SELECT day, t - day AS left_out, (SELECT count(*) FROM f WHERE f.day = days.day AND lag >= 0 AND lag <= t - days.day) AS reported FROM days) n"""
