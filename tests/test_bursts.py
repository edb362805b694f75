"""Bursts in space and time against a search through every area and period."""

import datetime as dt
import math

import numpy as np
import pytest

from cityline.operators import bursts
from cityline.plans.context import stage_rows

AS_OF = dt.date(2024, 1, 1)


def strongest(rows):
    """The best (radius, days, cell) of one type's (cell_lat, cell_long, age in days) rows, by trying all."""
    best = None
    for radius in range(5):
        for days in range(1, 29):
            recent = [r for r in rows if r[2] <= days]
            for a, b in sorted({r[:2] for r in rows}):
                inside = lambda r: abs(r[0] - a) <= radius and abs(r[1] - b) <= radius
                n, c = len(rows), sum(map(inside, recent))
                e = sum(map(inside, rows)) * len(recent) / n
                score = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if n > c else 0) if c > e else 0
                if score > 0 and (best is None or score > best[6] + 1e-12):
                    best = (a, b, radius, days, c, e, score)
    return best


def _stage(spark, rows):
    data = [("Pothole", dt.datetime.combine(AS_OF - dt.timedelta(days=age), dt.time(12)), lat, -80.005) for lat, age in rows]
    return spark.createDataFrame(data, "type_desc string, created_date timestamp_ntz, location_lat double, location_long double")


def test_chance_of_small_bursts_is_exact(spark):
    # One of four requests is recent: any of the four cells is as likely to hold it.
    even = [(40.005, 3), (41.005, 100), (42.005, 100), (43.005, 100)]
    row = bursts.request_bursts(_stage(spark, even)).first()
    assert (row.cell_lat, row.radius, row.days, row.requests, row.expected, row.p_value) == (4000, 0, 3, 1, 0.25, 1.0)
    # Three of twelve requests share a cell, and only they are recent: one choice of three rows in 220.
    burst = [(40.005, 3)] * 3 + [(41.005 + i, 100) for i in range(9)]
    assert bursts.request_bursts(_stage(spark, burst)).first().p_value == pytest.approx(1 / 220, abs=0.015)
    # A request at the as-of day is too late to count, and a single day's requests can't have risen.
    assert bursts.request_bursts(_stage(spark, [(40.005, 0), (41.005, 5), (42.005, 5)])).collect() == []


def test_shuffles_keep_both_totals():
    rows, per_day = np.array([5, 0, 9]), np.array([2, 0, 7, 1])
    out = bursts.shuffled_days(np.random.default_rng(1), rows, per_day)
    assert out.sum(axis=0).tolist() == per_day.tolist() and (out.sum(axis=1) <= rows).all() and (out >= 0).all()
