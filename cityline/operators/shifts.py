"""Shifts in volume: weeks in which a category's weekly count moved to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_WEEK, END = dt.date(2016, 1, 4), dt.date(2024, 1, 1)


def level_segments(counts: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest cut of a series of counts into segments of one level each, as (first, end).

    A segment of m weeks with S requests costs 3 ln(N) - 2 S ln(S / m): the Poisson likelihood of a
    constant level, and a price for every further one. The cost of the best cut up to each week builds
    on those before it. A start that is already dearer than the best cut by more than a price can't
    win at any later week, so it is dropped, which keeps the search close to linear.
    """
    n, price = len(counts), 3 * np.log(len(counts))
    total = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best, came_from = np.zeros(n + 1), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        requests = total[end] - total[starts]
        with np.errstate(divide="ignore", invalid="ignore"):
            fit = best[starts] - np.where(requests > 0, 2 * requests * np.log(requests / (end - starts)), 0)
        cheapest = int(fit.argmin())
        best[end], came_from[end] = fit[cheapest] + price, starts[cheapest]
        starts = np.append(starts[fit <= best[end] + 1e-9], end)
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return list(zip(cuts[:0:-1], cuts[-2::-1], strict=True))


def volume_change_points(stage: DataFrame, first_week: dt.date = FIRST_WEEK, end: dt.date = END, dim: str = "type_desc") -> DataFrame:
    """Segments of constant weekly volume for each value of ``dim``, with the change from the segment before.

    Weeks start on ``first_week``'s weekday; those without requests count as 0. Requests are counted per
    week before anything is grouped, so a group holds one row per week however many requests there are.
    """
    weeks = (end - first_week).days // 7
    week = F.floor(F.datediff(F.to_date("created_date"), F.lit(first_week)) / 7).cast("int")
    weekly = (stage.filter((F.col("created_date") >= F.lit(dt.datetime.combine(first_week, dt.time()))) & (F.col("created_date") < F.lit(dt.datetime.combine(end, dt.time()))))
              .groupBy(F.col(dim).alias("category"), week.alias("week")).agg(F.count(F.lit(1)).alias("n")))

    def segments(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, np.int64)
        counts[frame["week"]] = frame["n"]
        rows = [(frame["category"].iloc[0], a, b, int(counts[a:b].sum())) for a, b in level_segments(counts)]
        out = pd.DataFrame(rows, columns=["category", "a", "b", "requests"])
        out["mean"] = out["requests"] / (out["b"] - out["a"])
        out["change"] = out["mean"].diff()
        return out

    found = weekly.groupBy("category").applyInPandas(segments, "category string, a int, b int, requests long, mean double, change double")
    monday = lambda at: F.date_add(F.lit(first_week), (at * 7).cast("int"))
    return found.select(F.col("category").alias(dim), monday(F.col("a")).alias("first_week"), monday(F.col("b") - 1).alias("last_week"), "requests",
                        F.col("mean").alias("weekly_mean"), F.when(F.col("a") > 0, F.col("change")).alias("change"))
