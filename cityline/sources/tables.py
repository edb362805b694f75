"""Readers for the Parquet tables the jobs consume, each with a declared schema.

Declaring the schema (rather than inferring it from file footers) keeps every job's input
stable, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cityline import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-column typed raw request table."""
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(table_path(tables_dir, "raw_requests"))


def read_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardisation lookups: (map_name, source_value, target_value)."""
    return spark.read.schema(schemas.CODE_MAP_SCHEMA).parquet(table_path(tables_dir, "code_map"))


def read_field_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's declared field list."""
    return spark.read.schema(schemas.FIELD_SPECS_SCHEMA).parquet(table_path(tables_dir, "field_specs"))


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per HTTP fetch of a feed page."""
    return spark.read.schema(schemas.API_PAGES_SCHEMA).parquet(table_path(tables_dir, "api_pages"))
