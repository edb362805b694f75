"""Feed bodies with odd elements, repeated stream updates, the forecast's horizon, and warehouses side by side."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityline.functions import parsing
from cityline.operators import models
from cityline.plans import context
from cityline.plans.warehouse import Warehouse
from cityline.sources import feed, paged_api
from cityline.streaming import feed_stream


def test_values_that_end_in_a_newline_do_not_parse(spark):
    df = spark.createDataFrame([("2024-01-02\n", "1.5\n"), ("2024-01-02", "1.5")], "t string, d string")
    rows = df.select(parsing.parse_timestamp("t").isNull(), parsing.parse_double("d").isNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_page_bodies(spark, tiny):
    # Made-up bodies: a non-object element, text after the array, two arrays.
    bodies = ['[{"a":"1"},5]', '[{"a":"1"}] junk', '[{"a":"1"}][{"a":"2"}]', '[{"a":"1"}]', "[]"]
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "page_id long, status_code int, body string")
    usable = {r.page_id: r.n_records for r in feed.with_parsed_body(pages).where("usable").collect()}
    assert usable == {0: 2, 3: 1, 4: 0}
    records = feed.explode_records(pages.where("page_id = 0"), context.field_specs(spark, tiny), ["page_id"]).orderBy("record_index").collect()
    assert [r.record for r in records] == [{"a": "1"}, None]


def test_a_request_in_several_batches_counts_once(spark, tmp_path):
    when, hour = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 5)
    for batch, page in ((0, 1), (1, 2)):
        rows = spark.createDataFrame([("SR-1", when, page, 0, hour, "web"), (f"SR-{page + 5}", when, page, 1, hour, "web")], feed_stream.FIRST_SEEN_SCHEMA)
        rows.write.parquet(f"{tmp_path}/batch={batch}/attempt=a")
    assert [tuple(r) for r in feed_stream.hourly_intake(spark, str(tmp_path)).collect()] == [(hour, "web", 3)]


def test_forecast_does_not_read_the_weeks_it_forecasts(spark, tiny):
    stage = context.stage_rows(spark, tiny).select("created_date", "method_received")
    more = stage.unionAll(stage.where(F.col("created_date") >= F.lit("2023-01-02").cast("timestamp_ntz")))
    forecasts = [{(r.week_start, r.method_received): r.forecast for r in models.forecast_weekly_volume(x).collect()} for x in (stage, more)]
    assert forecasts[0] == forecasts[1]


def test_warehouses_of_two_roots_have_their_own_names(spark, tmp_path):
    a, b = (Warehouse(spark, str(tmp_path / x)) for x in "ab")
    assert a.main_db != b.main_db and a.main_db == Warehouse(spark, str(tmp_path / "a")).main_db


def test_a_capped_page_fails(monkeypatch):
    reader = paged_api.PagedApiReader({"url": "none", "page_size": "10", "total_rows": "25"})
    monkeypatch.setattr(paged_api, "_fetch_with_retries", lambda *a: (200, "[1,2,3,4]"))
    with pytest.raises(RuntimeError, match="fewer"):
        list(reader.read(reader.partitions()[0]))
