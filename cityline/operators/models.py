"""Learned predictors over stage rows: case duration, closure within a week, weekly volume.

Training and scoring run on Spark ML (distributed gradient-boosted trees and logistic
regression over assembled feature vectors) or on grouped statistics of the training rows,
joined to the rows they describe. Each predictor chooses among its candidates by validating on
the last year before the training cutoff, using only data from before that year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.functions import calendar

CUTOFF = dt.datetime(2023, 1, 1)
DURATION = "case_duration_days"


def _choose(scores: dict[str, float], margin: float = 0.005) -> str:
    """The first (simplest) candidate unless a later one beats the best so far by ``margin``
    (relative): a small validation gain is not worth a more variable model."""
    names = list(scores)
    best = names[0]
    for name in names[1:]:
        if scores[name] < scores[best] * (1 - margin):
            best = name
    return best


def _labelled(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col(DURATION).isNotNull())


def _time_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "f_hour": F.hour("created_date").cast("double"),
        "f_weekday": calendar.iso_weekday("created_date").cast("double"),
        "f_month": F.month("created_date").cast("double"),
        "f_year": F.year("created_date").cast("double"),
    })


def _split(stage: DataFrame, cutoff: dt.datetime):
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return stage.filter(F.col("created_date") < cut), stage.filter(F.col("created_date") >= cut)


def _medians(train: DataFrame, keys: list[str], name: str, min_rows: int = 1) -> DataFrame:
    med = F.percentile(F.col(DURATION), 0.5).cast("double")
    return (train.groupBy(*keys).agg(med.alias(name), F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") >= min_rows).drop("__n"))


def _median_model(train: DataFrame, rows: DataFrame, fine: bool) -> DataFrame:
    """Per-type training medians (overall median for unseen types); with ``fine``, the median of
    the (type, channel) group where it has at least 30 training rows."""
    overall = train.agg(F.percentile(F.col(DURATION), 0.5).cast("double")).first()[0] or 0.0
    out = rows.join(_medians(train, ["type_desc"], "m_type"), "type_desc", "left")
    pred = F.coalesce(F.col("m_type"), F.lit(overall))
    if fine:
        out = out.join(_medians(train, ["type_desc", "method_received"], "m_fine", 30),
                       ["type_desc", "method_received"], "left")
        pred = F.coalesce(F.col("m_fine"), pred)
    return out.withColumn("prediction", pred)


def _boosted_model(train: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """Gradient-boosted trees with absolute-error loss on the residual from the type median."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    base_train = _median_model(train, train, fine=False).withColumn("label", F.col(DURATION) - F.col("prediction"))
    feats = ["prediction", "f_hour", "f_weekday", "f_month", "f_year", "location_lat", "location_long", "f_ch"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="method_received", outputCol="f_ch", handleInvalid="keep"),
        VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
        GBTRegressor(lossType="absolute", maxIter=20, maxDepth=4, stepSize=0.1, seed=seed,
                     predictionCol="residual"),
    ])
    model = pipeline.fit(base_train)
    scored = model.transform(_median_model(train, rows, fine=False))
    return scored.withColumn("prediction", F.col("prediction") + F.col("residual"))


def _mae(scored: DataFrame) -> float:
    v = scored.agg(F.avg(F.abs(F.col("prediction") - F.col(DURATION)))).first()[0]
    return float("inf") if v is None else v


def predict_case_duration(stage: DataFrame, cutoff: dt.datetime = CUTOFF, seed: int = 11) -> DataFrame:
    """Predicted days to close for labelled rows created on or after ``cutoff``.

    Three models are fitted on rows created before ``cutoff`` minus a year and compared on the
    year before ``cutoff`` by mean absolute error: per-type medians, per-(type, channel)
    medians, and boosted trees on the residual from the type median using channel, position and
    creation-time features. The winner is refitted on all rows before ``cutoff``. The training
    rows are checkpointed to the shared checkpoint folder first, so the boosting iterations do
    not recompute the stage transform.
    """
    rows = _time_features(_labelled(stage)).checkpoint()
    train, test = _split(rows, cutoff)
    fit, valid = _split(train, cutoff.replace(year=cutoff.year - 1))
    candidates = {
        "type_median": lambda tr, rs: _median_model(tr, rs, fine=False),
        "type_channel_median": lambda tr, rs: _median_model(tr, rs, fine=True),
        "boosted": lambda tr, rs: _boosted_model(tr, rs, seed),
    }
    best = _choose({name: _mae(make(fit, valid)) for name, make in candidates.items()})
    scored = candidates[best](train, test)
    return scored.select("request_id", "created_date", F.col(DURATION).alias("actual_days"),
                         F.col("prediction").cast("double").alias("predicted_days"))


def _rate_model(train: DataFrame, rows: DataFrame, strength: float) -> DataFrame:
    """Per-type rate of the label shrunk toward the overall rate (``strength`` pseudo-rows)."""
    overall = train.agg(F.avg("label")).first()[0] or 0.5
    per = train.groupBy("type_desc").agg(F.sum("label").alias("k"), F.count(F.lit(1)).alias("n"))
    shrunk = (F.coalesce(F.col("k"), F.lit(0)) + F.lit(strength * overall)) / (F.coalesce(F.col("n"), F.lit(0)) + F.lit(strength))
    return rows.join(per, "type_desc", "left").withColumn("p", shrunk if strength > 0 else F.lit(overall))


def _logistic_model(train: DataFrame, rows: DataFrame) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cats = ["type_desc", "method_received", "location_zip_code"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats] + ["f_hour", "f_weekday"],
                                outputCols=[f"{c}_v" for c in cats] + ["f_hour_v", "f_weekday_v"],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["f_hour_v", "f_weekday_v"], outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0))
    model = Pipeline(stages=stages).fit(train)
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1])


def _log_loss(scored: DataFrame) -> float:
    p = F.least(F.greatest(F.col("p"), F.lit(1e-9)), F.lit(1 - 1e-9))
    v = scored.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    return float("inf") if v is None else v


def predict_close_within_week(stage: DataFrame, cutoff: dt.datetime = CUTOFF, days: int = 7) -> DataFrame:
    """Probability that a labelled row created on or after ``cutoff`` closed within ``days``.

    Candidates - the overall training rate, per-type rates shrunk toward it, and a regularised
    logistic regression on one-hot type, channel, ZIP code, hour and weekday - are compared by
    log loss on the year before ``cutoff`` (fitted on the rows before that year); the winner is
    refitted on all rows before ``cutoff``.
    """
    rows = (_time_features(_labelled(stage)).withColumn("label", (F.col(DURATION) <= days).cast("int"))).checkpoint()
    train, test = _split(rows, cutoff)
    fit, valid = _split(train, cutoff.replace(year=cutoff.year - 1))
    candidates = {
        "overall_rate": lambda tr, rs: _rate_model(tr, rs, 0.0),
        "type_rate": lambda tr, rs: _rate_model(tr, rs, 200.0),
        "logistic": _logistic_model,
    }
    best = _choose({name: _log_loss(make(fit, valid)) for name, make in candidates.items()})
    scored = candidates[best](train, test)
    return scored.select("request_id", "created_date", F.col("label").cast("int").alias("label"),
                         F.col("p").cast("double").alias("probability"))


def weekly_counts(stage: DataFrame) -> DataFrame:
    """Rows per (Monday week start, channel) over every week from the first to the last week
    with rows (of any channel); weeks without rows count 0.

    The per-channel week ranges are widened to the overall range with a window over the small
    per-channel summary, then exploded, so the grid is built without a cross join.
    """
    counts = (stage.groupBy(calendar.week_start("created_date").alias("week_start"), "method_received")
              .agg(F.count(F.lit(1)).alias("actual")))
    everything = Window.partitionBy()
    spans = (counts.groupBy("method_received").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
             .select("method_received", F.min("lo").over(everything).alias("lo"), F.max("hi").over(everything).alias("hi")))
    grid = spans.select("method_received", F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start"))
    return grid.join(counts, ["week_start", "method_received"], "left").fillna(0, ["actual"])


def _candidates(weekly: DataFrame, origin: dt.date) -> DataFrame:
    """Candidate forecasts for weeks from ``origin``, using only weeks before it.

    naive: the count 52 weeks earlier; smooth: the mean of those of 51, 52 and 53 weeks earlier that are before ``origin``;
    trend: smooth scaled by the ratio of the last 52 weeks' total to the 52 weeks before.
    """
    w = Window.partitionBy("method_received").orderBy("week_start")
    o = F.lit(origin)
    last_year = (F.col("week_start") >= F.date_sub(o, 364)) & (F.col("week_start") < o)
    year_before = (F.col("week_start") >= F.date_sub(o, 728)) & (F.col("week_start") < F.date_sub(o, 364))
    growth = (weekly.groupBy("method_received")
              .agg(F.sum(F.when(last_year, F.col("actual"))).alias("a"), F.sum(F.when(year_before, F.col("actual"))).alias("b"))
              .select("method_received",
                      F.when(F.col("b") > 0, F.col("a") / F.col("b")).otherwise(F.lit(1.0)).alias("growth")))
    known = F.when(F.col("week_start") < o, F.col("actual"))
    year_ago = F.array_compact(F.array(*[F.lag(known, weeks).over(w) for weeks in (51, 52, 53)]))
    total = F.aggregate(year_ago, F.lit(0.0), lambda a, x: a + x)
    feats = (weekly.withColumn("naive", F.lag(known, 52).over(w).cast("double"))
             .withColumn("smooth", F.when(F.size(year_ago) > 0, total / F.size(year_ago))))
    return (feats.join(growth, "method_received", "left")
            .withColumn("trend", F.col("smooth") * F.coalesce(F.col("growth"), F.lit(1.0))))


def forecast_weekly_volume(stage: DataFrame, origin: dt.date = dt.date(2023, 1, 2),
                           last_week: dt.date = dt.date(2023, 12, 25)) -> DataFrame:
    """Weekly volume forecast per channel for the weeks from ``origin`` to ``last_week``.

    The method (naive, smooth or trend) is chosen by backtesting on the 52 weeks before
    ``origin`` with forecasts made from the data before those weeks; every figure used comes
    from weeks before ``origin``.
    """
    # Written to the shared checkpoint folder: small, read twice, and not held in memory.
    weekly = weekly_counts(stage).checkpoint()
    back_origin = origin - dt.timedelta(days=364)
    back = _candidates(weekly, back_origin).filter(
        (F.col("week_start") >= F.lit(back_origin)) & (F.col("week_start") < F.lit(origin)))
    errors = back.agg(*[F.avg(F.abs(F.coalesce(F.col(m), F.lit(0.0)) - F.col("actual"))).alias(m)
                        for m in ("naive", "smooth", "trend")]).first().asDict()
    method = min(("trend", "smooth", "naive"), key=lambda m: errors[m] if errors[m] is not None else float("inf"))
    out = _candidates(weekly, origin).filter(
        (F.col("week_start") >= F.lit(origin)) & (F.col("week_start") <= F.lit(last_week)))
    return out.select("week_start", "method_received", F.col("actual").cast("long").alias("actual"),
                      F.coalesce(F.col(method), F.lit(0.0)).alias("forecast"))
