"""Streaming jobs: exactly-once landing across restarts, current state, hourly intake."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cityline import schemas
from cityline.plans import feed_jobs, streams
from cityline.plans.context import lookups
from cityline.sources import feed, tables
from cityline.streaming import feed_stream


def _split_pages(spark, tables_dir, n_files):
    """Copy the page table into ``n_files`` files in fetch order, so they arrive as batches."""
    out = tempfile.mkdtemp(prefix="cityline-pages-")
    pages = tables.read_api_pages(spark, tables_dir).withColumn(
        "part", F.ntile(n_files).over(Window.orderBy("fetched_at", "page_id")))
    for i in range(1, n_files + 1):
        pages.filter(F.col("part") == i).drop("part").write.parquet(os.path.join(out, f"batch-{i:03d}"))
    flat = tempfile.mkdtemp(prefix="cityline-pages-flat-")
    k = 0
    for i in range(1, n_files + 1):
        d = os.path.join(out, f"batch-{i:03d}")
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                k += 1
                os.link(os.path.join(d, f), os.path.join(flat, f"pages-{i:03d}-{k:04d}.parquet"))
    return flat


def test_landing_survives_restarts_exactly_once(spark, sf001):
    pages_dir = _split_pages(spark, sf001, 4)
    root = tempfile.mkdtemp(prefix="cityline-stream-")
    specs = feed.load_field_specs(tables.read_field_specs(spark, sf001))
    lander = feed_stream.FeedLander(spark, root, specs)
    ckpt = os.path.join(root, "ckpt")
    # First run consumes only two files, then stops; the restart resumes from the checkpoint.
    first = (feed_stream.page_stream(spark, pages_dir, files_per_batch=1).writeStream
             .foreachBatch(lander.land_batch).option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start())
    while len(first.recentProgress) < 2:
        first.awaitTermination(1)
    first.stop()
    # A batch replayed with a new attempt must not double its rows: land batch 0 again by hand.
    replay = spark.read.schema(schemas.API_PAGES_SCHEMA).parquet(
        os.path.join(pages_dir, sorted(os.listdir(pages_dir))[0]))
    lander.land_batch(replay, 0)
    lander.run(feed_stream.page_stream(spark, pages_dir), ckpt).awaitTermination()
    landed = lander.landed_records().select(*schemas.RAW_COLUMNS)
    once = feed_jobs.feed_raw_rows(spark, sf001)
    assert landed.exceptAll(once).count() == 0 and once.exceptAll(landed).count() == 0


def test_current_status_matches_batch_merge_of_feed(spark, sf001):
    status = streams.stream_current_status(spark, sf001)
    fv = feed_jobs.feed_versions(spark, sf001)
    best = fv.groupBy("request_id").agg(F.max(F.struct("updated_date", "fetched_at", "page_id", "record_index")).alias("b"))
    expect = fv.join(best, "request_id").filter(
        (F.col("b.fetched_at") == F.col("fetched_at")) & (F.col("b.page_id") == F.col("page_id"))
        & (F.col("b.record_index") == F.col("record_index"))).select(*schemas.RAW_COLUMNS, F.col("fetched_at").alias("last_fetched_at"))
    assert status.exceptAll(expect).count() == 0 and expect.exceptAll(status).count() == 0


def test_open_watch_only_unresolved(spark, sf001):
    watch = streams.stream_open_request_watch(spark, sf001)
    assert watch.filter(F.col("status").isin("Closed", "Duplicate")).count() == 0
    assert watch.count() > 0


def test_hourly_intake_counts_each_new_request_once(spark, sf001):
    got = streams.stream_hourly_intake_by_channel(spark, sf001)
    fv = feed_jobs.feed_versions(spark, sf001).filter(F.col("created_date").isNotNull())
    known = tables.read_raw_requests(spark, sf001).select("request_id")
    new = fv.join(known, "request_id", "left_anti")
    first = new.groupBy("request_id").agg(F.min(F.struct("fetched_at", "page_id", "record_index", "created_date",
                                                         "method_received_desc")).alias("f"))
    channel = lookups(spark, sf001).channel
    expect = (first.select(F.date_trunc("hour", F.col("f.created_date")).cast("timestamp_ntz").alias("hour_start"),
                           F.coalesce(channel.lookup(F.col("f.method_received_desc")), F.lit("other")).alias("method_received"))
              .groupBy("hour_start", "method_received").agg(F.count(F.lit(1)).alias("new_requests")))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


@pytest.fixture
def folder_tables(spark, tiny, tmp_path):
    """Tables whose page table is a folder of two files, the later fetch in the older file. All requests are made up for the test."""
    def page(page_id, minute, status):
        record = {"sr_number": "r1", "sr_status_desc": status, "sr_created_date": "2024-01-01T10:30:00", "sr_updated_date": "2024-01-05T00:00:00"}
        row = (page_id, 1, dt.datetime(2024, 1, 6, 0, minute), 0, 10, 200, json.dumps([record]))
        names = ["page_id", "pull_id", "fetched_at", "page_offset", "page_limit", "status_code", "body"]
        frame = spark.createDataFrame([row], names)
        frame.select(*[F.col(f.name).cast(f.dataType) for f in schemas.API_PAGES_SCHEMA]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "api_pages.parquet"))

    page(2, 5, "Closed")
    page(1, 0, "Open")
    for name in ("field_specs", "code_map", "raw_requests"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_current_status_from_a_folder_of_pages(spark, folder_tables):
    assert streams.stream_feed_to_raw(spark, folder_tables).count() == 1
    assert [(r.request_id, r.status_desc) for r in streams.stream_current_status(spark, folder_tables).collect()] == [("r1", "Open")]


def test_hourly_intake_from_a_folder_of_pages(spark, folder_tables):
    found = streams.stream_hourly_intake_by_channel(spark, folder_tables).collect()
    assert [tuple(r) for r in found] == [(dt.datetime(2024, 1, 1, 10), "other", 1)]


def test_open_watch_from_a_folder_of_pages(spark, folder_tables):
    found = streams.stream_open_request_watch(spark, folder_tables).collect()
    assert [(r.request_id, r.status, r.created_date) for r in found] == [("r1", "Open", dt.datetime(2024, 1, 1, 10, 30))]
