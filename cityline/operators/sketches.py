"""Approximate aggregates for cheap dashboard tiles: distinct counts, quantiles, heavy hitters.

All three are mergeable sketches: each task builds a small sketch per group and the shuffle
moves sketches, not rows, so cost and memory per group stay bounded however hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.functions import calendar

DURATION = "case_duration_days"


def approx_distinct_requests_by_month(stage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct request ids per (creation month, channel), with exact row counts.

    An HLL sketch with 2^14 buckets has a relative standard error near 0.8%; for small groups
    the sketch keeps its exact list of hashed ids, so counts below a few hundred are exact.
    The per-month sketches could also be stored and unioned for any longer period.
    """
    return (stage.groupBy(calendar.month_start("created_date").alias("created_month"), "method_received")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("request_id", lg_config_k)).cast("double").alias("approx_ids"),
                 F.count(F.lit(1)).alias("requests")))


def approx_duration_quantiles_by_type(stage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of closed-case duration per type from a quantile summary.

    ``percentile_approx`` returns a value present in the group whose rank is within n/accuracy
    of the exact rank ceil(p * n).
    """
    agg = (stage.filter(F.col(DURATION).isNotNull()).groupBy("type_desc")
           .agg(F.count(F.lit(1)).alias("closed_cases"),
                F.percentile_approx(DURATION, [0.5, 0.9], accuracy).alias("q")))
    return agg.select("type_desc", "closed_cases", F.col("q")[0].cast("long").alias("p50_days"),
                      F.col("q")[1].cast("long").alias("p90_days"))


def approx_top_types_by_year(stage: DataFrame, min_share: float = 0.015, max_items: int = 100,
                             max_tracked: int = 10_000) -> DataFrame:
    """Heavy-hitter request types per year with estimated counts, from a frequent-items sketch.

    ``approx_top_k`` tracks at most ``max_tracked`` items per group; with fewer distinct types
    than that its counts are exact, and beyond it the error is a small fraction of the year's
    rows. Types whose estimated share reaches ``min_share`` are reported, which keeps every type
    of 2% or more and none below 1%.
    """
    per_year = (stage.groupBy("year")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.expr(f"approx_top_k(type_desc, {max_items}, {max_tracked})").alias("top")))
    items = per_year.select("year", "n", F.explode("top").alias("t"))
    est = F.col("t.count").cast("double")
    return (items.select("year", F.col("t.item").alias("type_desc"), est.alias("est_requests"),
                         (est / F.col("n")).alias("share_est"))
            .filter(F.col("share_est") >= min_share))
