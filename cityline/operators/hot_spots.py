"""Map areas with more requests than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _upper_tail(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for z in batches:
        yield pd.Series([math.erfc(x / math.sqrt(2)) / 2 for x in z], dtype=np.float64)


def request_hot_spots(cells: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Cells whose 3 x 3 neighbourhood holds more requests than the rest of the map (Getis-Ord G*).

    ``cells`` has ``cell_lat``, ``cell_long`` and ``requests``, one row per cell with requests. Among the
    cells called hot, at most ``false_share`` are expected to be so by chance (Benjamini-Hochberg). Each
    cell hands its count to its neighbours. Equal z-scores are counted before they are ranked, so the
    ranking sees one row per distinct score.
    """
    cells = cells.select("cell_lat", "cell_long", "requests")
    overall = cells.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("requests").alias("m"), F.stddev_pop("requests").alias("s"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    around = (cells.withColumn("to", F.explode(steps)).groupBy((F.col("cell_lat") + F.col("to.a")).alias("cell_lat"), (F.col("cell_long") + F.col("to.b")).alias("cell_long"))
              .agg(F.count(F.lit(1)).alias("k"), F.sum("requests").alias("sum")))
    spread = F.when(F.col("n") > 1, F.col("s") * F.sqrt((F.col("n") * F.col("k") - F.col("k") * F.col("k")) / F.nullif(F.col("n") - 1, F.lit(0.0))))
    scored = (cells.join(around, ["cell_lat", "cell_long"]).crossJoin(F.broadcast(overall))
              .withColumn("z_score", F.when(spread > 0, (F.col("sum") - F.col("k") * F.col("m")) / F.nullif(spread, F.lit(0.0))).otherwise(0.0)))
    by_score = scored.groupBy("z_score", "n").agg(F.count(F.lit(1)).alias("cells"))
    ranked = (by_score.withColumn("rank", F.sum("cells").over(Window.orderBy(F.desc("z_score"))))
              .withColumn("p", F.pandas_udf(_upper_tail, "double")("z_score")))
    limit = ranked.filter(F.col("p") <= false_share * F.col("rank") / F.col("n")).agg(F.min("z_score").alias("least"))
    return (scored.crossJoin(F.broadcast(limit))
            .select("cell_lat", "cell_long", "requests", "z_score", F.coalesce(F.col("z_score") >= F.col("least"), F.lit(False)).alias("hot")))
