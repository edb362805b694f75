"""Restored coordinates, proposed city aliases and the main table as of an earlier time."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions.lookups import load_lookup
from cityline.operators import places
from cityline.plans import pipeline, publishing
from tests.compare import Rows, assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_restored_coordinates_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = publishing.restore_missing_coordinates(spark, d)
    assert got.filter(F.size("restored") > 0).count() > 0
    assert_same_rows(got, duckdb_rows(d, places.RESTORE_MISSING_COORDINATES_SQL), rel_tol=1e-8)


def _raw(spark, coordinates):
    rows = [(f"r{i}", *[None] * 9, *c) for i, c in enumerate(coordinates)]
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def test_coordinates_follow_the_plane_or_stay(spark):
    nan = float("nan")
    plane = [(x, y, 40 + x / 8 + y / 16, -80 + y / 4) for x, y in ((0.0, 0.0), (8.0, 0.0), (0.0, 8.0), (8.0, 4.0))]
    holes = [(4.0, 4.0, 0.0, 0.0), (4.0, 4.0, nan, -79.0), (None, 5.0, 40.75, -79.0), (None, 1.0, None, -79.0)]
    out = places.restore_missing_coordinates(_raw(spark, plane + holes)).orderBy("request_id").collect()[4:]
    assert [r["restored"] for r in out] == [["location_lat", "location_long"], ["location_lat"], ["location_x"], []]
    assert out[0]["location_lat"] == pytest.approx(40.75) and out[0]["location_long"] == pytest.approx(-79)
    assert out[2]["location_x"] == pytest.approx(4) and out[2]["location_y"] == 5
    # Places on one line, or none at all, fix no plane.
    for known in ([(float(i), 2.0 * i, 40.0 + i, -80.0 + i) for i in range(5)], []):
        assert places.restore_missing_coordinates(_raw(spark, known + holes)).filter(F.size("restored") > 0).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_proposed_aliases_match_brute_force(spark):
    known = ["Varrow", "Ost", "Élan"]
    cities = [("Varow", "1"), ("Varow", "2"), ("Varow", "2"), (" ELAN ", "9"), ("Ast", "3"), ("", "1"), ("Varrow", "1"), ("Ost", "2"),
              ("Élan", "3"), ("Ost", "3"), ("varrow", "1"), ("Varow", "9")]
    code_map = spark.createDataFrame([("city", f"alias {c}", c) for c in known], schemas.CODE_MAP_SCHEMA)
    stage = spark.createDataFrame(cities, "location_city string, location_zip_code string")
    most = lambda votes: min(set(votes), key=lambda c: (-votes.count(c), c)) if votes else None
    expected = []
    for value in {c for c, _ in cities} - set(known):
        votes = [most([c for c, z in cities if z == zip_code and c in known]) for c, zip_code in cities if c == value]
        edits, near = min((_edits(value.strip(" ").lower(), c.lower()), c) for c in known)
        expected.append((value, len(votes), near, edits, most([v for v in votes if v])))
    got = places.propose_city_aliases(stage, load_lookup(code_map, "city"))
    assert_same_rows(got, Rows(["location_city", "requests", "spelling_city", "edit_distance", "place_city"], expected))


def test_main_table_goes_back_and_forth(spark, sf001):
    root = tempfile.mkdtemp(prefix="cityline-test-")
    latest = duckdb_rows(sf001, pipeline.merged_main_rows_sql())
    assert_same_rows(publishing.daily_change_refresh(spark, sf001, root=root), latest)
    for as_of in (publishing.DEFAULT_AS_OF, publishing.DEFAULT_AS_OF, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)):
        restored = duckdb_rows(sf001, pipeline.restored_main_rows_sql(as_of))
        assert sorted(map(str, restored.rows)) != sorted(map(str, latest.rows))
        assert_same_rows(publishing.restore_main_table_as_of(spark, sf001, as_of, root=root), restored)
    assert_same_rows(publishing.daily_change_refresh(spark, sf001, root=root), latest)
