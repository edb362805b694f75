"""Typical sequences of follow-up requests at one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityline.session import import_package_on_workers

#: A place is a map cell of this many to a degree, some 100 m wide: requests about one spot rarely share exact coordinates.
CELLS_PER_DEGREE = 1000
PLACE = ["cell_lat", "cell_long"]


#: Elements that one step of the search handles at once at most.
BLOCK = 4_000_000


def _distinct(codes: np.ndarray, size: int) -> np.ndarray:
    """The distinct ones of ``codes``, which are below ``size``."""
    if size > 64 * len(codes):
        return np.unique(codes)
    seen = np.zeros(size, bool)
    seen[codes] = True
    return np.flatnonzero(seen)


def sequences_at(days: np.ndarray, types: np.ndarray, within: int, longest: int) -> list[np.ndarray]:
    """The sequences of 1, 2, ... ``longest`` requests at one place, each once: a row of types a sequence.

    ``types`` are numbers from 0 on. Every request comes on a later day than the one before it, and the
    last at most ``within`` days after the first. From each first day the search takes the earliest day
    that fits next, which leaves most room for what follows. All sequences grow together, by one request a step.
    """
    n = int(types.max()) + 1
    calendar, at = np.unique(days, return_inverse=True)
    # The first day after a day on which each type occurs, as a position in the calendar; its end if there is none.
    on_day = np.full((len(calendar) + 1, n), len(calendar))
    on_day[at, types] = at
    following = np.minimum.accumulate(on_day[::-1])[::-1][1:]
    calendar = np.append(calendar.astype(np.int64), np.iinfo(np.int64).max // 2)
    found = [[np.arange(n)], *[[] for _ in range(longest - 1)]]
    size = max(1, BLOCK // n ** (longest - 1))
    for start in range(0, len(days), size):
        first, last, code = calendar[at[start:start + size]], at[start:start + size], types[start:start + size].astype(np.int64)
        for length in range(2, longest + 1):
            after = following[last]
            near = calendar[after] - first[:, None] <= within
            path, added = np.nonzero(near)
            first, last, code = first[path], after[near], code[path] * n + added
            found[length - 1].append(_distinct(code, n ** length))
    return [np.column_stack(np.unravel_index(_distinct(np.concatenate(codes), n ** length), (n,) * length))
            for length, codes in enumerate(found, 1)]


def count_places(batches: Iterator[pd.DataFrame], within: int, longest: int) -> Iterator[pd.DataFrame]:
    """(types, places): how many of the given places have each sequence.

    Each row holds the ``days`` and ``types`` of one place. Sequences are counted as numbers while the places
    are read, so that they leave a task once and not once a place.
    """
    bits = 63 // longest
    numbers: dict[str, int] = {}
    codes, places, waiting, n_waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every, where = np.unique(np.concatenate([codes, *waiting]), return_inverse=True)
        weights = np.concatenate([places, np.ones(n_waiting, np.int64)])
        return every, np.bincount(where, weights, len(every)).astype(np.int64)

    def named() -> pd.DataFrame:
        names = np.array([None, *numbers], dtype=object)
        digits = np.column_stack([(codes >> (bits * i)) & ((1 << bits) - 1) for i in range(longest)])
        return pd.DataFrame({"types": [[t for t in row if t is not None] for row in names[digits]], "places": places})

    for batch in batches:
        for days, types in zip(batch["days"], batch["types"], strict=True):
            own, local = np.unique(types, return_inverse=True)
            number = np.array([numbers.setdefault(t, len(numbers) + 1) for t in own], np.int64)
            if len(numbers) >> bits:
                raise ValueError(f"more than {(1 << bits) - 1} types don't go with sequences of {longest}")
            for sequences in sequences_at(np.asarray(days), local, within, longest):
                waiting.append((number[sequences] << (bits * np.arange(sequences.shape[1]))).sum(axis=1))
                n_waiting += len(sequences)
            if n_waiting > BLOCK:
                codes, places = merged()
                waiting, n_waiting = [], 0
                if len(codes) > BLOCK:
                    yield named()
                    codes, places = codes[:0], places[:0]
    codes, places = merged()
    yield named()


def follow_up_sequences(stage: DataFrame, within: int = 90, longest: int = 3, least_places: int = 3) -> DataFrame:
    """(sequence, steps, places, prefix_places, follow_share): what tends to follow what at the same place.

    ``places`` counts the map cells where the sequence occurs, ``prefix_places`` those where it occurs without
    its last request; ``follow_share`` is their ratio. Sequences at fewer than ``least_places`` places are
    left out. Requests at 0, 0 are not geocoded and don't count. Requests of one type, day and place
    count once, so the busiest place hands a task no more than its types times the days of the calendar.
    """
    import_package_on_workers(stage.sparkSession)
    events = (stage.where("NOT (location_lat = 0 AND location_long = 0)")
              .select(*[F.floor(F.col(c) * CELLS_PER_DEGREE).alias(p) for c, p in zip(("location_lat", "location_long"), PLACE, strict=True)],
                      F.unix_date(F.to_date("created_date")).alias("day"), F.col("type_desc").alias("type")).distinct())
    at_place = events.groupBy(*PLACE).agg(F.collect_list(F.struct("day", "type")).alias("e")).select(F.col("e.day").alias("days"), F.col("e.type").alias("types"))
    counted = (at_place.mapInPandas(lambda batches: count_places(batches, within, longest), "types array<string>, places long")
               .groupBy("types").agg(F.sum("places").alias("places")).where(F.col("places") >= least_places))
    # A sequence occurs nowhere without its beginning, so every beginning is among the counted ones.
    before = counted.select(F.col("types").alias("prefix"), F.col("places").alias("prefix_places"))
    return (counted.where(F.size("types") > 1).withColumn("prefix", F.slice("types", 1, F.size("types") - 1)).join(before, "prefix")
            .select(F.array_join("types", " > ").alias("sequence"), F.size("types").alias("steps"), "places", "prefix_places",
                    (F.col("places") / F.col("prefix_places")).alias("follow_share")))
