"""The paged API source and the page-file reader, on records built by the test."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cityline.sources import feed, page_files, paged_api, tables


def _records(n):
    # Made-up feed records; every third one misses its optional keys.
    out = []
    for i in range(n):
        r = {"sr_number": f"SR-{i:010d}", "sr_status_desc": "New", "sr_created_date": "2024-01-02T03:04:05.000"}
        if i % 3:
            r["sr_location_street_number"] = str(i)
        out.append(r)
    return out


def _api(n, flaky=0):
    d = tempfile.mkdtemp(prefix="cityline-api-")
    path = os.path.join(d, "records.json")
    with open(path, "w") as f:
        json.dump(_records(n), f)
    if flaky:
        with open(path + ".flaky", "w") as f:
            f.write(str(flaky))
    return "file://" + path


@pytest.mark.parametrize("n,page,total", [(0, 3, None), (6, 3, None), (7, 3, None), (7, 3, "7"), (25, 4, None)])
def test_paged_source_reads_every_record_once(spark, tiny, n, page, total):
    paged_api.register(spark)
    reader = spark.read.format("paged_json_api").option("url", _api(n)).option("page_size", page) \
        .option("fetcher", "tests.fake_api:serve")
    if total:
        reader = reader.option("total_rows", total)
    pages = reader.load()
    specs = feed.load_field_specs(tables.read_field_specs(spark, tiny))
    recs = feed.parse_feed_records(pages, specs)
    ids = sorted(r[0] for r in recs.select("sr_number").collect())
    assert ids == [f"SR-{i:010d}" for i in range(n)]
    assert pages.count() == -(-n // page) + 1


def test_paged_source_start_offset_skips_first(spark, tiny):
    paged_api.register(spark)
    pages = (spark.read.format("paged_json_api").option("url", _api(7)).option("page_size", 3)
             .option("start_offset", 1).option("fetcher", "tests.fake_api:serve").load())
    specs = feed.load_field_specs(tables.read_field_specs(spark, tiny))
    assert feed.parse_feed_records(pages, specs).count() == 6


def test_paged_source_retries_then_fails(spark):
    paged_api.register(spark)
    ok = (spark.read.format("paged_json_api").option("url", _api(4, flaky=1)).option("page_size", 3)
          .option("total_rows", 4).option("retries", 2).option("fetcher", "tests.fake_api:serve").load())
    assert ok.filter(F.col("status_code") == 200).count() == 3
    bad = (spark.read.format("paged_json_api").option("url", _api(4, flaky=100)).option("page_size", 3)
           .option("total_rows", 4).option("retries", 1).option("fetcher", "tests.fake_api:serve").load())
    with pytest.raises(Exception):
        bad.collect()


def test_page_files_declared_schema(spark, tiny):
    d = tempfile.mkdtemp(prefix="cityline-pages-")
    recs = _records(5)
    recs[0] = {"sr_number": "SR-sparse"}  # a sparse first record must not narrow the columns
    with open(os.path.join(d, "page-0.json"), "w") as f:
        json.dump(recs, f)
    specs = feed.load_field_specs(tables.read_field_specs(spark, tiny))
    df = page_files.read_page_files(spark, d, specs)
    assert df.count() == 5 and len(df.columns) == len(specs)
    assert df.filter(F.col("sr_status_desc") == "New").count() == 4
