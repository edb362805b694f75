"""Dashboard reports over stage rows: volumes, shares, durations, places and top-k lists.

Every report aggregates first (hash aggregation with a map-side partial combine, so a hot key
costs no more than a cold one) and only then applies windows, which therefore run over the
small aggregated result - never over request rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions import calendar

DURATION = "case_duration_days"


def _closed() -> Column:
    return F.col(DURATION).isNotNull()


def _with_share(agg: DataFrame, count_col: str = "requests", share_col: str = "share",
                within: list[str] | None = None) -> DataFrame:
    """requests / total requests (of the ``within`` group, or overall), on aggregated rows."""
    w = Window.partitionBy(*(within or []))
    return agg.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def count_by(stage: DataFrame, dims: list[str]) -> DataFrame:
    """Rows per combination of ``dims`` (channel, status, type or any other columns)."""
    return stage.groupBy(*dims).agg(F.count(F.lit(1)).alias("requests"))


def volume_over_time(stage: DataFrame, grain: str = "month", dims: list[str] | None = None) -> DataFrame:
    """Rows and closed rows per period of creation (``day``, ``week``, ``month`` or ``year``),
    optionally per category; periods are dates (the first day of the period)."""
    d = F.to_date("created_date")
    period = {"day": d, "week": calendar.week_start("created_date"), "month": F.trunc(d, "month"),
              "year": F.trunc(d, "year")}[grain]
    return (stage.groupBy(period.alias(f"created_{grain}"), *(dims or []))
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.col(DURATION)).alias("closed")))


def count_with_share(stage: DataFrame, dim: str) -> DataFrame:
    """Rows per distinct value of ``dim`` and each value's share of all rows."""
    agg = stage.groupBy(dim).agg(F.count(F.lit(1)).alias("requests"))
    return _with_share(agg).select(dim, "requests", "share")


def monthly_volume(stage: DataFrame) -> DataFrame:
    """Rows and closed rows per creation month (first day of the month); no gap filling."""
    return volume_over_time(stage, "month")


def monthly_volume_by_type(stage: DataFrame) -> DataFrame:
    return volume_over_time(stage, "month", ["type_desc"])


def duration_stats(stage: DataFrame, dims: list[str], with_requests: bool = False,
                   with_negative: bool = False) -> DataFrame:
    """Closed-case duration per group: count, mean, min and max (negative values included)."""
    aggs = []
    if with_requests:
        aggs.append(F.count(F.lit(1)).alias("requests"))
    aggs += [
        F.count(F.col(DURATION)).alias("closed_cases"),
        F.avg(DURATION).alias("mean_days"),
        F.min(DURATION).alias("min_days"),
        F.max(DURATION).alias("max_days"),
    ]
    if with_negative:
        aggs.append(F.count(F.when(F.col(DURATION) < 0, 1)).alias("negative_cases"))
    return stage.groupBy(*dims).agg(*aggs)


def monthly_channel_volume_and_duration(stage: DataFrame) -> DataFrame:
    """Requests per (creation month, channel) and closed-case duration statistics."""
    df = stage.withColumn("created_month", calendar.month_start("created_date"))
    return duration_stats(df, ["created_month", "method_received"], with_requests=True)


def yearly_volume_by_type(stage: DataFrame) -> DataFrame:
    agg = stage.groupBy("year", "type_desc").agg(F.count(F.lit(1)).alias("requests"))
    agg = agg.withColumn("year_total", F.sum("requests").over(Window.partitionBy("year")))
    return agg.withColumn("share", F.col("requests") / F.col("year_total"))


def requests_by_place(stage: DataFrame, *levels: str) -> DataFrame:
    """Rows and mean latitude/longitude per value of ``levels`` (zip code, city or county, and what else parts them)."""
    return stage.groupBy(*levels).agg(F.count(F.lit(1)).alias("requests"),
                                    F.avg("location_lat").alias("mean_lat"),
                                    F.avg("location_long").alias("mean_long"))


def requests_by_type_and_channel(stage: DataFrame) -> DataFrame:
    agg = stage.groupBy("type_desc", "method_received").agg(F.count(F.lit(1)).alias("requests"))
    return _with_share(agg, share_col="share_of_type", within=["type_desc"])


def negative_duration_report(stage: DataFrame) -> DataFrame:
    """Closed cases whose status date falls before their creation date."""
    return stage.filter(F.col(DURATION) < 0).select(
        "request_id", "type_desc", "method_received", "created_date", "status_date", DURATION)


def monthly_channel_share(stage: DataFrame) -> DataFrame:
    """Channel share of each month, rank within the month, and last month's share."""
    agg = (stage.groupBy(calendar.month_start("created_date").alias("created_month"), "method_received")
           .agg(F.count(F.lit(1)).alias("requests")))
    agg = _with_share(agg, within=["created_month"])
    agg = agg.withColumn("rank_in_month", F.rank().over(
        Window.partitionBy("created_month").orderBy(F.col("requests").desc())).cast("int"))
    prev = agg.select(F.add_months("created_month", 1).alias("created_month"), "method_received",
                      F.col("share").alias("prev_share"))
    return agg.join(prev, ["created_month", "method_received"], "left").select(
        "created_month", "method_received", "requests", "share", "rank_in_month", "prev_share")


def weekday_hour_profile(stage: DataFrame) -> DataFrame:
    return (stage.groupBy(calendar.iso_weekday("created_date").alias("weekday"),
                          F.hour("created_date").cast("int").alias("created_hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("method_received") == "phone", 1)).alias("phone_requests")))


def year_over_year_type_growth(stage: DataFrame) -> DataFrame:
    agg = stage.groupBy("type_desc", "year").agg(F.count(F.lit(1)).alias("requests"))
    prior = agg.select("type_desc", (F.col("year") + 1).alias("year"), F.col("requests").alias("prior_requests"))
    return (agg.join(prior, ["type_desc", "year"], "left")
            .withColumn("growth", F.col("requests") / F.col("prior_requests") - 1)
            .select("type_desc", "year", "requests", "prior_requests", "growth"))


def rolling_28_day_volume(stage: DataFrame) -> DataFrame:
    """Daily rows per type and the trailing 28-calendar-day total (days without rows count 0)."""
    agg = (stage.groupBy("type_desc", F.to_date("created_date").alias("created_day"))
           .agg(F.count(F.lit(1)).alias("requests")))
    day_no = F.datediff("created_day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("type_desc").orderBy(day_no).rangeBetween(-27, 0)
    return agg.withColumn("rolling_28", F.sum("requests").over(w))


def _calendar_days(stage: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last creation date, with its row count."""
    daily = stage.groupBy(F.to_date("created_date").alias("created_day")).agg(F.count(F.lit(1)).alias("requests"))
    bounds = daily.agg(F.min("created_day").alias("lo"), F.max("created_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("created_day"))
    return days.join(daily, "created_day", "left").fillna(0, ["requests"])


def daily_volume_anomalies(stage: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds the mean + 3 population SD of the 28 preceding days."""
    days = _calendar_days(stage)
    order = Window.orderBy("created_day")
    prev = order.rowsBetween(-window_days, -1)
    out = (days.withColumn("n_before", F.row_number().over(order) - 1)
           .withColumn("baseline_mean", F.avg("requests").over(prev))
           .withColumn("baseline_sd", F.stddev_pop("requests").over(prev)))
    return (out.filter((F.col("n_before") >= window_days)
                       & (F.col("requests") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
            .select("created_day", F.col("requests").cast("long"), "baseline_mean", "baseline_sd"))


def close_time_cohorts(stage: DataFrame) -> DataFrame:
    closed = stage.filter(_closed())
    d = F.col(DURATION)
    agg = (closed.groupBy(calendar.month_start("created_date").alias("created_month"))
           .agg(F.count(F.lit(1)).alias("closed_cases"),
                F.count(F.when(d <= 1, 1)).alias("w1"), F.count(F.when(d <= 7, 1)).alias("w7"),
                F.count(F.when(d <= 30, 1)).alias("w30"), F.count(F.when(d > 365, 1)).alias("over_365")))
    n = F.col("closed_cases")
    return agg.select("created_month", "closed_cases", (F.col("w1") / n).alias("within_1"),
                      (F.col("w7") / n).alias("within_7"), (F.col("w30") / n).alias("within_30"), "over_365")


def sla_breach_rate_by_type(stage: DataFrame, limit_days: int = 30) -> DataFrame:
    agg = (stage.filter(_closed()).groupBy("type_desc", "year")
           .agg(F.count(F.lit(1)).alias("closed_cases"),
                F.count(F.when(F.col(DURATION) > limit_days, 1)).alias("breaches")))
    return agg.withColumn("breach_rate", F.col("breaches") / F.col("closed_cases"))


def open_backlog_by_month(stage: DataFrame) -> DataFrame:
    """Requests still open at the end of every month from the first to the last creation month.

    A row is open at the end E of month M if it was created before E and is not a ``Closed``
    row whose status date is before E. A closed row therefore stops counting from the month of
    the later of its creation and status dates; the backlog is a running sum of per-month
    openings minus closings over the month sequence, computed on monthly aggregates.
    """
    is_closed = F.col("status_desc") == schemas.CLOSED_STATUS
    # One pass over the rows: each emits its creation month, and a closed row also the month it
    # stops counting and the month of its status date.
    events = F.array(
        F.struct(calendar.month_start("created_date").alias("m"), F.lit(1).alias("c"), F.lit(0).alias("x"), F.lit(0).alias("s")),
        F.when(is_closed, F.struct(calendar.month_start(F.greatest("created_date", "status_date")).alias("m"),
                                   F.lit(0).alias("c"), F.lit(1).alias("x"), F.lit(0).alias("s"))),
        F.when(is_closed, F.struct(calendar.month_start("status_date").alias("m"),
                                   F.lit(0).alias("c"), F.lit(0).alias("x"), F.lit(1).alias("s"))))
    monthly = (stage.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select("e.*")
               .groupBy("m").agg(F.sum("c").alias("c"), F.sum("x").alias("x"), F.sum("s").alias("s")))
    bounds = monthly.filter(F.col("c") > 0).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    grid = months.join(monthly, "m", "left").fillna(0, ["c", "x", "s"])
    run = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.col("m").alias("month_start"),
        (F.sum("c").over(run) - F.sum("x").over(run)).cast("long").alias("open_at_end"),
        F.col("c").cast("long").alias("created_in_month"),
        F.col("s").cast("long").alias("closed_in_month"))


def duration_percentiles_by_type(stage: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of closed-case duration per type.

    ``percentile`` keeps a value -> count map per group, so memory grows with distinct
    durations, not rows, and it combines partially before the shuffle.
    """
    agg = (stage.filter(_closed()).groupBy("type_desc")
           .agg(F.count(F.lit(1)).alias("closed_cases"),
                F.percentile(F.col(DURATION), F.array(F.lit(0.5), F.lit(0.9))).alias("p")))
    return agg.select("type_desc", "closed_cases", F.col("p")[0].alias("p50_days"), F.col("p")[1].alias("p90_days"))


def top_types_per_zip(stage: DataFrame, k: int = 3) -> DataFrame:
    agg = stage.groupBy("location_zip_code", "type_desc").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("location_zip_code").orderBy(F.col("requests").desc(), F.col("type_desc").asc())
    return (agg.withColumn("type_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("type_rank") <= k)
            .select("location_zip_code", "type_desc", "requests", "type_rank"))


def top_zip_codes(stage: DataFrame, k: int = 10) -> DataFrame:
    """The k ZIP codes with most rows (ties by code), their share and their leading channel."""
    by_channel = stage.groupBy("location_zip_code", "method_received").agg(F.count(F.lit(1)).alias("n"))
    lead = Window.partitionBy("location_zip_code").orderBy(F.col("n").desc(), F.col("method_received").asc())
    per_zip = (by_channel
               .withColumn("requests", F.sum("n").over(Window.partitionBy("location_zip_code")))
               .withColumn("pos", F.row_number().over(lead))
               .filter(F.col("pos") == 1)
               .select("location_zip_code", "requests", F.col("method_received").alias("top_channel")))
    # A distributed top-k (each partition keeps its best k, then one merge), not a global window.
    # ZIP codes are free text, so there may be many: their total is one aggregated row.
    total = by_channel.agg(F.sum("n").alias("total"))
    top = (per_zip.orderBy(F.col("requests").desc(), F.col("location_zip_code").asc()).limit(k)
           .crossJoin(F.broadcast(total)).withColumn("share", F.col("requests") / F.col("total")))
    rank = Window.orderBy(F.col("requests").desc(), F.col("location_zip_code").asc())
    return (top.withColumn("zip_rank", F.row_number().over(rank).cast("int"))
            .select("zip_rank", "location_zip_code", "requests", "share", "top_channel"))


# Reference statements in DuckDB SQL over a ``stage`` relation (see ``stage.stage_cte_sql``),
# written independently of the DataFrame code above and used to test it.
MONTH_SQL = "CAST(date_trunc('month', created_date) AS DATE)"

MONTHLY_CHANNEL_VOLUME_AND_DURATION_SQL = f"""
SELECT {MONTH_SQL} AS created_month, method_received, count(*) AS requests,
       count(case_duration_days) AS closed_cases, avg(case_duration_days) AS mean_days,
       min(case_duration_days) AS min_days, max(case_duration_days) AS max_days
FROM stage GROUP BY ALL"""

COUNT_WITH_SHARE_SQL = """
SELECT {dim}, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM stage GROUP BY {dim}"""

MONTHLY_VOLUME_SQL = f"""
SELECT {MONTH_SQL} AS created_month, count(*) AS requests, count(case_duration_days) AS closed
FROM stage GROUP BY ALL"""

MONTHLY_VOLUME_BY_TYPE_SQL = f"""
SELECT {MONTH_SQL} AS created_month, type_desc, count(*) AS requests, count(case_duration_days) AS closed
FROM stage GROUP BY ALL"""

YEARLY_VOLUME_BY_TYPE_SQL = """
SELECT year, type_desc, count(*) AS requests, sum(count(*)) OVER (PARTITION BY year)::BIGINT AS year_total,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM stage GROUP BY year, type_desc"""

DURATION_STATS_SQL = """
SELECT {dim}, count(case_duration_days) AS closed_cases, avg(case_duration_days) AS mean_days,
       min(case_duration_days) AS min_days, max(case_duration_days) AS max_days,
       count(*) FILTER (WHERE case_duration_days < 0) AS negative_cases
FROM stage GROUP BY {dim}"""

CLOSED_DURATION_STATS_BY_ZIP_SQL = """
SELECT location_zip_code, count(*) AS requests, count(case_duration_days) AS closed_cases,
       avg(case_duration_days) AS mean_days, min(case_duration_days) AS min_days,
       max(case_duration_days) AS max_days
FROM stage GROUP BY location_zip_code"""

REQUESTS_BY_PLACE_SQL = """
SELECT {dim}, count(*) AS requests, avg(location_lat) AS mean_lat, avg(location_long) AS mean_long
FROM stage GROUP BY {dim}"""

MONTHLY_REQUESTS_BY_CITY_AND_CHANNEL_SQL = """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS created_month, location_city, method_received,
       count(*) AS requests, avg(location_lat) AS mean_lat, avg(location_long) AS mean_long
FROM stage GROUP BY ALL"""

REQUESTS_BY_TYPE_AND_CHANNEL_SQL = """
SELECT type_desc, method_received, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY type_desc) AS share_of_type
FROM stage GROUP BY type_desc, method_received"""

NEGATIVE_DURATION_REPORT_SQL = """
SELECT request_id, type_desc, method_received, created_date, status_date, case_duration_days
FROM stage WHERE case_duration_days < 0"""

MONTHLY_CHANNEL_SHARE_SQL = f"""
WITH m AS (
  SELECT {MONTH_SQL} AS created_month, method_received, count(*) AS requests FROM stage GROUP BY ALL
), s AS (
  SELECT *, requests / sum(requests) OVER (PARTITION BY created_month) AS share,
         CAST(rank() OVER (PARTITION BY created_month ORDER BY requests DESC) AS INTEGER) AS rank_in_month
  FROM m
)
SELECT s.created_month, s.method_received, s.requests, s.share, s.rank_in_month, p.share AS prev_share
FROM s LEFT JOIN s p ON p.method_received = s.method_received
  AND p.created_month = CAST(s.created_month - INTERVAL 1 MONTH AS DATE)"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(created_date) AS INTEGER) AS weekday, CAST(hour(created_date) AS INTEGER) AS created_hour,
       count(*) AS requests, count(*) FILTER (WHERE method_received = 'phone') AS phone_requests
FROM stage GROUP BY ALL"""

YEAR_OVER_YEAR_TYPE_GROWTH_SQL = """
WITH y AS (SELECT type_desc, year, count(*) AS requests FROM stage GROUP BY ALL)
SELECT y.type_desc, y.year, y.requests, p.requests AS prior_requests,
       y.requests / p.requests - 1 AS growth
FROM y LEFT JOIN y p ON p.type_desc = y.type_desc AND p.year = y.year - 1"""

ROLLING_28_DAY_VOLUME_SQL = """
WITH d AS (SELECT type_desc, CAST(created_date AS DATE) AS created_day, count(*) AS requests FROM stage GROUP BY ALL)
SELECT a.type_desc, a.created_day, a.requests, sum(b.requests)::BIGINT AS rolling_28
FROM d a JOIN d b ON a.type_desc = b.type_desc
  AND b.created_day BETWEEN a.created_day - 27 AND a.created_day
GROUP BY a.type_desc, a.created_day, a.requests"""

DAILY_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(created_date AS DATE) AS created_day, count(*) AS requests FROM stage GROUP BY 1),
days AS (
  SELECT CAST(g.day AS DATE) AS created_day
  FROM (SELECT min(created_day) lo, max(created_day) hi FROM d) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(day)
), full_days AS (
  SELECT days.created_day, coalesce(d.requests, 0) AS requests FROM days LEFT JOIN d USING (created_day)
), stats AS (
  SELECT created_day, requests,
         count(*) OVER w AS n_prev, avg(requests) OVER w AS baseline_mean, stddev_pop(requests) OVER w AS baseline_sd
  FROM full_days WINDOW w AS (ORDER BY created_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT created_day, CAST(requests AS BIGINT) AS requests, baseline_mean, baseline_sd FROM stats
WHERE n_prev = 28 AND requests > baseline_mean + 3 * baseline_sd"""

CLOSE_TIME_COHORTS_SQL = f"""
SELECT {MONTH_SQL} AS created_month, count(*) AS closed_cases,
       count(*) FILTER (WHERE case_duration_days <= 1) / count(*) AS within_1,
       count(*) FILTER (WHERE case_duration_days <= 7) / count(*) AS within_7,
       count(*) FILTER (WHERE case_duration_days <= 30) / count(*) AS within_30,
       count(*) FILTER (WHERE case_duration_days > 365) AS over_365
FROM stage WHERE case_duration_days IS NOT NULL GROUP BY ALL"""

SLA_BREACH_RATE_BY_TYPE_SQL = """
SELECT type_desc, year, count(*) AS closed_cases, count(*) FILTER (WHERE case_duration_days > 30) AS breaches,
       count(*) FILTER (WHERE case_duration_days > 30) / count(*) AS breach_rate
FROM stage WHERE case_duration_days IS NOT NULL GROUP BY ALL"""

OPEN_BACKLOG_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT CAST(g.m AS DATE) AS month_start
  FROM (SELECT min({MONTH_SQL}) lo, max({MONTH_SQL}) hi FROM stage) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
)
SELECT month_start,
  (SELECT count(*) FROM stage s WHERE s.created_date < months.month_start + INTERVAL 1 MONTH
     AND NOT (s.status_desc = 'Closed' AND s.status_date < months.month_start + INTERVAL 1 MONTH)) AS open_at_end,
  (SELECT count(*) FROM stage s WHERE s.created_date >= months.month_start
     AND s.created_date < months.month_start + INTERVAL 1 MONTH) AS created_in_month,
  (SELECT count(*) FROM stage s WHERE s.status_desc = 'Closed' AND s.status_date >= months.month_start
     AND s.status_date < months.month_start + INTERVAL 1 MONTH) AS closed_in_month
FROM months"""

DURATION_PERCENTILES_BY_TYPE_SQL = """
SELECT type_desc, count(*) AS closed_cases,
       quantile_cont(case_duration_days, 0.5) AS p50_days, quantile_cont(case_duration_days, 0.9) AS p90_days
FROM stage WHERE case_duration_days IS NOT NULL GROUP BY type_desc"""

TOP_TYPES_PER_ZIP_SQL = """
WITH c AS (SELECT location_zip_code, type_desc, count(*) AS requests FROM stage GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location_zip_code
                                        ORDER BY requests DESC, type_desc ASC) AS INTEGER) AS type_rank FROM c)
SELECT location_zip_code, type_desc, requests, type_rank FROM r WHERE type_rank <= 3"""

TOP_ZIP_CODES_SQL = """
WITH z AS (SELECT location_zip_code, count(*) AS requests FROM stage GROUP BY 1),
ch AS (SELECT location_zip_code, method_received, count(*) AS n,
              row_number() OVER (PARTITION BY location_zip_code ORDER BY count(*) DESC, method_received ASC) AS pos
       FROM stage GROUP BY location_zip_code, method_received),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, location_zip_code ASC) AS INTEGER) AS zip_rank,
                  location_zip_code, requests, requests / sum(requests) OVER () AS share FROM z)
SELECT zip_rank, ranked.location_zip_code, requests, share, ch.method_received AS top_channel
FROM ranked JOIN ch ON ch.location_zip_code = ranked.location_zip_code AND ch.pos = 1
WHERE zip_rank <= 10"""

WEEKLY_VOLUME_BY_CHANNEL_SQL = """
SELECT CAST(date_trunc('week', created_date) AS DATE) AS created_week, method_received, count(*) AS requests,
       count(case_duration_days) AS closed
FROM stage GROUP BY ALL"""
