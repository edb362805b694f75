"""Shifts in volume and hot spots against brute force."""

import math
import statistics

import numpy as np
import pytest

from cityline.operators import hot_spots, shifts
from cityline.plans.context import stage_rows


def cost(counts, cuts):
    out = 0
    for a, b in cuts:
        s = sum(counts[a:b])
        out += 3 * math.log(len(counts)) - (2 * s * math.log(s / (b - a)) if s else 0)
    return out


def test_segments_cost_least():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 11):
        for _ in range(20):
            counts = rng.poisson(rng.choice([0, 3, 40], n)).tolist()
            every = [[i for i in range(n) if i == 0 or mask >> (i - 1) & 1] + [n] for mask in range(2 ** (n - 1))]
            least = min(cost(counts, list(zip(c, c[1:]))) for c in every)
            found = shifts.level_segments(np.array(counts))
            assert [a for a, _ in found] == [0, *[b for _, b in found[:-1]]] and found[-1][1] == n
            assert cost(counts, found) == pytest.approx(least, abs=1e-6)


def test_few_cells(spark):
    cells = spark.createDataFrame([(1, 1, 5)], "cell_lat long, cell_long long, requests long")
    assert [tuple(r) for r in hot_spots.request_hot_spots(cells).collect()] == [(1, 1, 5, 0.0, False)]
    assert hot_spots.request_hot_spots(cells.limit(0)).collect() == []
