"""Bursts in space and time: where a request type has risen lately, and whether chance explains it."""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline.operators.geo import map_cells

HISTORY_DAYS, MOST_DAYS, MOST_RADIUS = 365, 28, 4
#: Shuffles drawn for a p-value, and how many of them one group of work draws.
SHUFFLES, BLOCK = 1000, 125

FOUND = {"cell_lat": "long", "cell_long": "long", "radius": "int", "days": "int", "requests": "long", "expected": "double", "score": "double"}


def neighbour_rings(cells: np.ndarray) -> list[np.ndarray]:
    """For each radius, the positions of the cells exactly that far from each cell; ``len(cells)`` where there is none.

    ``cells`` are in order of latitude, then longitude.
    """
    width = int(np.ptp(cells[:, 1])) + 2 * MOST_RADIUS + 1
    keys = (cells - cells.min(axis=0)) @ np.array([width, 1])
    reach, rings = range(-MOST_RADIUS, MOST_RADIUS + 1), []
    for radius in range(MOST_RADIUS + 1):
        wanted = np.array([keys + y * width + x for y in reach for x in reach if max(abs(y), abs(x)) == radius])
        at = np.searchsorted(keys, wanted)
        rings.append(np.where(np.append(keys, -width * width)[at] == wanted, at, len(cells)))
    return rings


def area_sums(values: np.ndarray, rings: list[np.ndarray]) -> np.ndarray:
    """Sums of ``values`` (a row for each cell) over the area around each cell, for every radius."""
    padded = np.concatenate([values, np.zeros_like(values[:1])])
    sums, total = [], np.zeros_like(values)
    for ring in rings:
        for neighbours in ring:
            total = total + padded[neighbours]
        sums.append(total)
    return np.stack(sums)


def burst_scores(counts: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log likelihood ratio of a raised rate inside; 0 where no more came than expected."""
    with np.errstate(divide="ignore", invalid="ignore"):
        outside = np.where(counts < total, (total - counts) * np.log((total - counts) / (total - expected)), 0.0)
        return np.where(counts > expected, counts * np.log(counts / expected) + outside, 0.0)


def least_counts(score: float, expected: np.ndarray, total: int) -> np.ndarray:
    """The fewest requests that reach ``score`` in each area and period; scores rise with the count."""
    low, high = np.zeros(expected.shape, np.int64), np.full(expected.shape, total + 1)
    while (low < high).any():
        middle = (low + high) // 2
        enough = (middle > total) | (burst_scores(np.minimum(middle, total), expected, total) >= score)
        low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
    return low


def shuffled_days(rng: np.random.Generator, rows: np.ndarray, per_day: np.ndarray) -> np.ndarray:
    """Requests per cell and day after the creation days are shuffled among all requests."""
    left, out = rows.copy(), np.zeros((len(rows), len(per_day)), np.int64)
    for day in np.flatnonzero(per_day):
        out[:, day] = rng.multivariate_hypergeometric(left, per_day[day])
        left -= out[:, day]
    return out


def request_bursts(stage: DataFrame, as_of: dt.date = dt.date(2024, 1, 1), dim: str = "type_desc") -> DataFrame:
    """The most surprising recent rise of each value of ``dim``: an area, the last days, and a p-value.

    Areas are squares of up to 9 x 9 map cells around a cell with requests; periods are the last 1 to 28
    days before ``as_of``. Each is compared with what the area's and the period's shares of the last 365
    days' requests lead one to expect. ``p_value`` is the share of shuffles of the creation days whose
    highest score is at least as great. Values without any rise give no row.

    Requests are counted per cell before anything is grouped, so a group holds one row for each cell of
    the map, however many requests there are. The shuffles of one value are spread over many groups.
    A value may have up to a billion requests in the 365 days.
    """
    age = F.datediff(F.lit(as_of), F.to_date("created_date"))
    cells = (map_cells(stage.filter(age.between(1, HISTORY_DAYS)), F.col(dim).alias("category"), age.alias("age"))
             .groupBy("category", "cell_lat", "cell_long")
             .agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(F.col("age") == d) for d in range(1, MOST_DAYS + 1)]).alias("recent")))

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cell_lat", "cell_long"])
        places, rows, recent = frame[["cell_lat", "cell_long"]].to_numpy(), frame["rows"].to_numpy(), np.stack(frame["recent"])
        total, per_day, rings = int(rows.sum()), recent.sum(axis=0), neighbour_rings(places)
        expected = area_sums(rows, rings)[:, None, :] * per_day.cumsum()[:, None] / total

        def counted(days: np.ndarray) -> np.ndarray:
            # Ordered by radius, days and place, so that the first of the highest scores wins.
            return area_sums(days.cumsum(axis=1), rings).transpose(0, 2, 1)

        counts = counted(recent)
        found = burst_scores(counts, expected, total)
        best = np.unravel_index(found.argmax(), found.shape)
        if not found[best] > 0:
            return pd.DataFrame(columns=["category", *FOUND, "reached"])
        rng = np.random.default_rng([zlib.crc32(str(key[0]).encode()), key[1]])
        enough = least_counts(found[best] - 1e-9, expected, total)
        reached = sum(bool((counted(shuffled_days(rng, rows, per_day)) >= enough).any()) for _ in range(BLOCK))
        radius, days, place = map(int, best)
        return pd.DataFrame([(key[0], *places[place], radius, days + 1, counts[best], expected[best], found[best], reached)],
                            columns=["category", *FOUND, "reached"])

    # The rows are few but their work is long, so the number of tasks must not follow the size of the rows.
    tasks = 4 * stage.sparkSession.sparkContext.defaultParallelism
    blocks = cells.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(SHUFFLES // BLOCK)))).repartition(tasks, "category", "block")
    found = blocks.groupBy("category", "block").applyInPandas(
        search, ", ".join(["category string", *[f"{c} {kind}" for c, kind in FOUND.items()], "reached long"]))
    return (found.groupBy("category", *FOUND).agg(F.sum("reached").alias("reached"))
            .select(F.col("category").alias(dim), *FOUND, ((F.col("reached") + 1) / (SHUFFLES + 1)).alias("p_value")))
