"""Reads of a map box from a main table laid out by place."""

import glob

import pyarrow.parquet as pq
import pytest

from cityline.functions.map_order import map_key
from cityline.operators.stage import stage_cte_sql, with_created_month
from cityline.plans import pipeline, publishing
from cityline.plans.context import stage_rows
from cityline.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_box_matches_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(publishing.map_box_read(spark, d), duckdb_rows(d, stage_cte_sql(pipeline.MAP_BOX_READ_SQL)))


def test_boxes_split_the_table(spark, odd, tmp_path):
    whole = publishing.map_box_read(spark, odd, -91, 91, -181, 181, root=str(tmp_path))
    assert whole.count() == stage_rows(spark, odd).count()
    parts = [publishing.map_box_read(spark, odd, *box, root=str(tmp_path)).count() for box in ((-91, 35.2, -181, 181), (35.2, 91, -181, -101.8), (35.2, 91, -101.8, 181))]
    assert sum(parts) == whole.count() and publishing.map_box_read(spark, odd, 0, 0.1, 0, 0.1, root=str(tmp_path)).count() == whole.where("location_lat = 0 AND location_long = 0").count()


def test_small_box_skips_most_files(spark, sf001, tmp_path):
    rows = with_created_month(stage_rows(spark, sf001)).where("year = 2022")
    touched = {}
    for by_place in (True, False):
        path = Warehouse(spark, str(tmp_path / str(by_place)), by_place=by_place).write_main_version(rows, max_records_per_file=10)
        ranges = []
        for file in glob.glob(f"{path}/*/*.parquet"):
            group = pq.ParquetFile(file).metadata.row_group(0)
            ranges.append([(s.min, s.max) for c in range(group.num_columns) if (column := group.column(c)).path_in_schema in ("location_lat", "location_long")
                           and (s := column.statistics)])
        touched[by_place] = sum(a[0] < 35.22 and a[1] >= 35.20 and b[0] < -101.83 and b[1] >= -101.85 for a, b in ranges) / len(ranges)
    assert touched[True] < 0.35 and touched[True] < touched[False] / 2


def test_key_interleaves_bits(spark):
    rows = [(-90.0, -180.0), (90.0, 180.0), (None, None), (float("nan"), -180.0), (-90.0, 180.0)]
    keys = [r[0] for r in spark.createDataFrame(rows, "location_lat double, location_long double").select(map_key()).collect()]
    ones = int("01" * 31, 2)
    assert keys == [0, 3 * ones, 0, 2 * ones, ones]
