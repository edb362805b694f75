"""Fetching whole pulls from the API and landing them, and the removal of old raw versions."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cityline import schemas
from cityline.plans import pipeline
from cityline.plans.retention import RawVersions
from cityline.plans.warehouse import Warehouse
from cityline.sources import feed, paged_api, tables


def _api(records: int, cap: int = 100, never: int = -1):
    """A made-up API: each offset fails once, then is cut off once, then answers with ``cap`` records at most."""

    def fetch(pull_id, offset, limit, attempt):
        body = json.dumps([{"sr_number": f"{pull_id}-{i}", "sr_location_x": "n/a"} for i in range(offset, min(offset + min(limit, cap), records))])
        if offset == never or attempt == 0:
            return {"status_code": 503, "body": "{}"}
        return {"status_code": 200, "body": body[:-1] if attempt == 1 else body}

    return fetch


def test_each_page_is_stored_once_and_lands(spark, tiny):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="cityline-test-"))
    specs = feed.load_field_specs(tables.read_field_specs(spark, tiny))
    pulls = spark.createDataFrame([(1, 3), (2, 4)], "pull_id long, page_limit int")
    rows = pipeline.ingest_from_api(wh, paged_api.fetch_pulls(pulls, _api(7), wait=0), specs)
    assert sorted(r["request_id"] for r in rows.collect()) == [f"{p}-{i}" for p in (1, 2) for i in range(7)]
    assert spark.read.parquet(f"{wh.root}/pages/*").count() == 4 + 3
    raw = spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}")
    assert raw.columns == schemas.RAW_COLUMNS and raw.count() == 14
    # A server that caps its pages, or never answers, stops the job and leaves the raw table as it was.
    for broken in (_api(7, cap=2), _api(7, never=3)):
        with pytest.raises(Exception):
            pipeline.ingest_from_api(wh, paged_api.fetch_pulls(pulls, broken, wait=0), specs)
    assert spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}").count() == 14


def test_only_old_unused_versions_are_removed(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="cityline-test-"))
    rows = spark.createDataFrame([(i, f"r{i}") for i in (1, 2, 2, 3)], "pull_id long, request_id string")
    days = spark.createDataFrame([(i, dt.datetime(2024, 1, i, tzinfo=dt.timezone.utc)) for i in (1, 2, 3, 4)], "pull_id long, stored_at timestamp")
    kept = RawVersions(wh)
    kept.store(rows.select("pull_id", *[F.col("request_id") if f.name == "request_id" else F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in schemas.RAW_SCHEMA]), days)
    wh.point_table(wh.raw_db, "report", kept.folder(1), schemas.RAW_SCHEMA)
    now = F.lit(dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    listed = [(1, 1, True, False), (2, 2, False, True), (3, 1, False, False), (4, 0, False, False)]
    for remove in (False, True):
        found = kept.expire(now, remove=remove).orderBy("pull_id").drop("stored_at").collect()
        assert [tuple(r) for r in found] == listed
        assert os.path.exists(kept.folder(2).removeprefix("file:")) != remove
    assert kept.stored() == [1, 3, 4] and kept.expire(now, remove=True).filter("expired").isEmpty()
    assert [r["request_id"] for r in spark.table(f"{wh.raw_db}.report").collect()] == ["r1"]
