"""Loading of the inputs shared by the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityline.operators.stage import Lookups, StageOptions, transform
from cityline.sources import feed, tables


def lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    return Lookups.from_code_map(tables.read_code_map(spark, tables_dir))


def stage_rows(spark: SparkSession, tables_dir: str, options: StageOptions = StageOptions()) -> DataFrame:
    """Stage rows computed from the raw table (lazy; nothing is written)."""
    return transform(tables.read_raw_requests(spark, tables_dir), lookups(spark, tables_dir), options)


def field_specs(spark: SparkSession, tables_dir: str) -> list[feed.FieldSpec]:
    """The feed's field list."""
    return feed.load_field_specs(tables.read_field_specs(spark, tables_dir))


def checked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page table, after checking that every pull is complete."""
    pages = tables.read_api_pages(spark, tables_dir)
    feed.check_complete(feed.with_parsed_body(pages))
    return pages
