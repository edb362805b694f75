"""Feed pages saved as files, each a JSON array of record objects, read with a declared schema.

Every known API field is declared as a nullable string, so a record missing a key gets NULL
and a sparse first record cannot narrow the columns; unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cityline.sources.feed import FieldSpec


def record_schema(specs: list[FieldSpec]) -> T.StructType:
    return T.StructType([T.StructField(s.api_field, T.StringType()) for s in specs])


def read_page_files(spark: SparkSession, path: str, specs: list[FieldSpec]) -> DataFrame:
    """One row per record of every page file under ``path``, every declared field as text."""
    return spark.read.schema(record_schema(specs)).option("multiLine", True).json(path)
