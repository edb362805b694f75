"""Sketches, spatial reports and models checked against brute force and their quality bars."""

import math
import statistics

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cityline.functions import calendar
from cityline.operators import geo, models, sketches
from cityline.plans.context import stage_rows


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(a)))


def test_connected_components_on_long_chain(spark):
    # A made-up path graph 0-1-2-...-199: one component whatever the edge order.
    edges = spark.createDataFrame([(i + 1, i) for i in range(199)], "u long, v long")
    labels = geo.connected_components(edges)
    assert labels.select("label").distinct().collect()[0][0] == 0 and labels.count() == 200


def test_sketches_within_their_bounds(spark, sf001):
    stage = stage_rows(spark, sf001)
    approx = sketches.approx_distinct_requests_by_month(stage)
    exact = stage.groupBy(calendar.month_start("created_date").alias("created_month"), "method_received").agg(
        F.countDistinct("request_id").alias("ex"))
    j = approx.join(exact, ["created_month", "method_received"])
    assert j.filter((F.abs(F.col("approx_ids") - F.col("ex")) > 0.05 * F.col("ex"))
                    | ((F.col("ex") < 20) & (F.col("approx_ids") != F.col("ex")))).count() == 0
    top = sketches.approx_top_types_by_year(stage)
    counts = stage.groupBy("year", "type_desc").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "year_rows", F.sum("rows").over(Window.partitionBy("year")))
    jj = counts.join(top, ["year", "type_desc"], "left")
    share = F.col("rows") / F.col("year_rows")
    assert jj.filter((share >= 0.02) & F.col("est_requests").isNull()).count() == 0
    assert jj.filter((share < 0.01) & F.col("est_requests").isNotNull()).count() == 0
    assert jj.filter(F.col("est_requests").isNotNull()
                     & (F.abs(F.col("est_requests") - F.col("rows")) > 0.01 * F.col("rows"))).count() == 0
    durations = {}
    for r in stage.filter(F.col("case_duration_days").isNotNull()).select("type_desc", "case_duration_days").collect():
        durations.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_duration_quantiles_by_type(stage).collect():
        v = sorted(durations[r["type_desc"]])
        n = len(v)
        assert r["closed_cases"] == n
        for p, val in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_duration_model_no_worse_than_type_median(spark, sf001):
    stage = stage_rows(spark, sf001)
    pred = models.predict_case_duration(stage).collect()
    labelled = stage.filter(F.col("case_duration_days").isNotNull())
    train = labelled.filter(F.col("created_date") < F.lit("2023-01-01").cast("timestamp_ntz"))
    by_type = {}
    for r in train.select("type_desc", "case_duration_days").collect():
        by_type.setdefault(r[0], []).append(r[1])
    overall = statistics.median([x for v in by_type.values() for x in v])
    med = {k: statistics.median(v) for k, v in by_type.items()}
    test = labelled.filter(F.col("created_date") >= F.lit("2023-01-01").cast("timestamp_ntz")).select(
        "type_desc", "case_duration_days").collect()
    assert len(pred) == len(test)
    baseline = sum(abs(r[1] - med.get(r[0], overall)) for r in test) / len(test)
    mae = sum(abs(r["actual_days"] - r["predicted_days"]) for r in pred) / len(pred)
    assert mae <= baseline + 1e-9


def test_close_model_calibrated(spark, sf001):
    stage = stage_rows(spark, sf001)
    out = models.predict_close_within_week(stage).toPandas()
    train = stage.filter(F.col("case_duration_days").isNotNull()
                         & (F.col("created_date") < F.lit("2023-01-01").cast("timestamp_ntz")))
    rate = train.select(F.avg((F.col("case_duration_days") <= 7).cast("double"))).first()[0]
    y = out["label"].values
    p = np.clip(out["probability"].values, 1e-12, 1 - 1e-12)
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert ((out["probability"] >= 0) & (out["probability"] <= 1)).all()
    assert loss <= base + 1e-6


def test_forecast_beats_seasonal_naive(spark, sf001):
    stage = stage_rows(spark, sf001)
    fc = models.forecast_weekly_volume(stage)
    weekly = models.weekly_counts(stage)
    naive = weekly.select(F.date_add("week_start", 364).alias("week_start"), "method_received", F.col("actual").alias("naive"))
    j = fc.join(naive, ["week_start", "method_received"], "left").fillna(0, ["naive"])
    mae, base = j.select(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("naive") - F.col("actual")))).first()
    assert fc.count() == 52 * weekly.select("method_received").distinct().count()
    assert mae <= base
