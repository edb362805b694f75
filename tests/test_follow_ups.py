"""Sequences of follow-up requests against brute force."""

from collections import Counter, defaultdict
from itertools import product
from math import floor

import numpy as np
import pandas as pd
import pytest

from cityline.operators.follow_ups import count_places, follow_up_sequences
from cityline.plans.context import stage_rows


def brute_force(rows, within, longest, least):
    places = defaultdict(set)
    for r in rows:
        if (r.location_lat, r.location_long) != (0, 0):
            places[floor(r.location_lat * 1000), floor(r.location_long * 1000)].add((r.created_date.date().toordinal(), r.type_desc))
    count = Counter()
    for events in places.values():
        paths = {((t,), d, d) for d, t in events}
        for _ in range(longest):
            count.update({p for p, _, _ in paths})
            paths = {((*p, t), first, d) for (p, first, last), (d, t) in product(paths, events) if last < d <= first + within}
    return {" > ".join(p): (n, count[p[:-1]]) for p, n in count.items() if len(p) > 1 and n >= least}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_sequences_equal_brute_force(spark, request, tables):
    stage = stage_rows(spark, request.getfixturevalue(tables)).where("created_date >= '2021-01-01'")
    expected = brute_force(stage.collect(), 60, 3, 1)
    found = {r.sequence: (r.places, r.prefix_places) for r in follow_up_sequences(stage, 60, 3, 1).collect()}
    assert expected and found == expected


def test_order_time_limit_and_missing_places(spark):
    rows = [(1.0, 2.0, "2024-01-01", "a"), (1.0, 2.0, "2024-01-01", "b"), (1.0, 2.0, "2024-01-20", "c"), (1.0, 2.0, "2024-04-01", "a"),
            (0.0, 0.0, "2024-01-01", "a"), (0.0, 0.0, "2024-01-02", "b")]
    stage = spark.createDataFrame(rows, "location_lat double, location_long double, created_date string, type_desc string")
    found = follow_up_sequences(stage, 80, 3, 1)
    assert {(r.sequence, r.steps, r.places, r.prefix_places, r.follow_share) for r in found.collect()} == {
        ("a > c", 2, 1, 1, 1.0), ("b > c", 2, 1, 1, 1.0), ("c > a", 2, 1, 1, 1.0)}
    assert follow_up_sequences(stage.limit(0)).count() == 0


def test_busy_places_leave_a_task_as_counts():
    days, types = np.repeat([1, 2, 3], 40), np.tile([f"t{i:02}" for i in range(40)], 3)
    places = pd.DataFrame({"days": [days] * 50, "types": [types] * 50})
    found = pd.concat(count_places(iter([places[:20], places[20:]]), 90, 3))
    assert len(found) == 40 + 40 ** 2 + 40 ** 3 and set(found["places"]) == {50}
