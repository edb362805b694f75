"""Streaming jobs of (spark, tables_dir): each streams the page table in a fresh work folder
under the session's shared checkpoint folder, runs until the available pages are consumed
(``availableNow``) and returns the resulting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cityline import schemas
from cityline.plans.context import lookups
from cityline.session import work_root
from cityline.sources import feed, tables
from cityline.streaming import feed_stream


def _land(spark: SparkSession, tables_dir: str, root: str) -> feed_stream.FeedLander:
    specs = feed.load_field_specs(tables.read_field_specs(spark, tables_dir))
    lander = feed_stream.FeedLander(spark, root, specs)
    # As a pattern the path may name a single file or a folder of files; a file stream refuses a plain file.
    pages = feed_stream.page_stream(spark, tables.table_path(tables_dir, "{api_pages}"), files_per_batch=None)
    lander.run(pages, os.path.join(root, "checkpoints", "landing")).awaitTermination()
    return lander


def stream_feed_to_raw(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the pages continuously as typed raw rows; returns every landed row (14 columns)."""
    root = root or work_root(spark)
    return _land(spark, tables_dir, root).landed_records().select(*schemas.RAW_COLUMNS)


def _status(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    lander = _land(spark, tables_dir, root)
    out = os.path.join(root, "current_status")
    feed_stream.current_status_query(feed_stream.landed_stream(spark, lander), out,
                                     os.path.join(root, "checkpoints", "status")).awaitTermination()
    return feed_stream.current_status(spark, out)


def stream_current_status(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest state per request kept by a stateful stream over the landed records."""
    return _status(spark, tables_dir, root or work_root(spark))


def stream_open_request_watch(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Requests whose current state is still unresolved three days after creation."""
    status = _status(spark, tables_dir, root or work_root(spark))
    return feed_stream.open_request_watch(status, lookups(spark, tables_dir).status)


def stream_hourly_intake_by_channel(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """New requests per creation hour and channel, counted once each as pages stream in."""
    root = root or work_root(spark)
    lander = _land(spark, tables_dir, root)
    out = os.path.join(root, "hourly_intake")
    known = tables.read_raw_requests(spark, tables_dir).select("request_id").distinct()
    feed_stream.hourly_intake_query(feed_stream.landed_stream(spark, lander), known, lookups(spark, tables_dir).channel,
                                    out, os.path.join(root, "checkpoints", "hourly")).awaitTermination()
    return feed_stream.hourly_intake(spark, out)
