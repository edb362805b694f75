"""Datasets and catalog tables of the pipeline, with replace-by-pointer semantics.

Every write goes to a fresh version folder under the warehouse root; a catalog object is then
pointed at it. Readers always go through the catalog, so they see either the previous version
or the new one, never a half-written folder, and a failed write leaves the old data readable.
Version folders of earlier runs are left in place for a retention job to remove.

* Stage: an external table declared over the stage version (files named ``part*``), with the
  16 stage columns declared rather than inferred.
* Main: a month-partitioned table whose partitions are tracked in the catalog. Every publish
  creates a new versioned table and swaps the ``main_table`` view onto it in one catalog
  operation; after an incremental publish its unchanged months still read their old files.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions.map_order import map_key

STAGE_DB = "requests_stage"
MAIN_DB = "requests_main"
RAW_DB = "requests_raw"
STAGE_TABLE = "stage_external"
MAIN_VIEW = "main_table"
CURRENT_TABLE_PROPERTY = "cityline.current_table"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


@dataclass
class Warehouse:
    """The pipeline's storage: a root folder plus catalog namespaces.

    Namespaces are named after the root unless given, so two roots in one catalog don't meet.
    ``by_place`` lays out each month of the main table by place on the map instead of by channel.
    """

    spark: SparkSession
    root: str
    stage_db: str = ""
    main_db: str = ""
    raw_db: str = ""
    by_place: bool = False

    def __post_init__(self) -> None:
        mark = hashlib.md5(self.root.rstrip("/").encode()).hexdigest()[:12]
        self.stage_db = self.stage_db or f"{STAGE_DB}_{mark}"
        self.main_db = self.main_db or f"{MAIN_DB}_{mark}"
        self.raw_db = self.raw_db or f"{RAW_DB}_{mark}"

    # -- folders and namespaces -------------------------------------------------------------
    def new_version(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return os.path.join(self.root, name, f"v{stamp}-{uuid.uuid4().hex[:8]}")

    def ensure_namespace(self, db: str) -> None:
        location = os.path.join(self.root, f"{db}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{_quote(location)}'")

    def table_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    # -- plain datasets (raw, stage, deltas) --------------------------------------------------
    def write_dataset(self, df: DataFrame, name: str, num_files: int | None = None,
                      max_records_per_file: int | None = None) -> str:
        """Write ``df`` as a new Parquet version of dataset ``name``, in parallel; return its path."""
        path = self.new_version(name)
        out = df.repartition(num_files) if num_files else df
        writer = out.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(path)
        return path

    def point_table(self, db: str, table: str, path: str, schema, glob: str | None = "part*") -> str:
        """(Re)declare ``db.table`` over ``path`` with a declared schema; the files are untouched.

        A table that has these columns already moves to ``path`` in one catalog operation.
        """
        self.ensure_namespace(db)
        name = f"`{db}`.`{table}`"
        if self.table_exists(f"{db}.{table}"):
            declared = [(f.name, f.dataType) for f in self.spark.table(name).schema]
            if declared == [(f.name, f.dataType) for f in schema]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return f"{db}.{table}"
        options = f"OPTIONS (pathGlobFilter '{glob}')" if glob else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet {options} LOCATION '{_quote(path)}'")
        return f"{db}.{table}"

    # -- stage ------------------------------------------------------------------------------
    def declare_stage_table(self, stage_path: str) -> str:
        return self.point_table(self.stage_db, STAGE_TABLE, stage_path, schemas.STAGE_SCHEMA)

    def stage_table(self) -> DataFrame:
        return self.spark.table(f"{self.stage_db}.{STAGE_TABLE}")

    # -- main -------------------------------------------------------------------------------
    def clustered(self, rows: DataFrame) -> DataFrame:
        """Lay rows out by month and, within a month, by channel or by place.

        Range partitioning on (month, channel or place, request id) samples the keys, so a very large
        month - or one channel or point of it - is split over several tasks instead of landing in one;
        each task writes sorted files, which keeps the ranges of channels or coordinates in each
        file narrow for Parquet min/max skipping.
        """
        within = map_key() if self.by_place else F.col("method_received")
        return (rows.repartitionByRange(schemas.PARTITION_COLUMN, within, "request_id")
                .sortWithinPartitions(schemas.PARTITION_COLUMN, within))

    def write_main_version(self, rows: DataFrame, max_records_per_file: int | None = 1_000_000) -> str:
        path = self.new_version("main")
        writer = self.clustered(rows.select(*schemas.MAIN_COLUMNS)).write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy(schemas.PARTITION_COLUMN).parquet(path)
        return path

    def _main_version_table(self, path: str, months: dict[str, str] | None = None) -> str:
        """A new versioned table over ``path``, or over the given folder of each month."""
        self.ensure_namespace(self.main_db)
        name = f"main_v{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE `{self.main_db}`.`{name}` ({_ddl(schemas.MAIN_SCHEMA)}) USING parquet "
            f"PARTITIONED BY ({schemas.PARTITION_COLUMN}) LOCATION '{_quote(path)}'")
        if months is None:
            self.spark.sql(f"ALTER TABLE `{self.main_db}`.`{name}` RECOVER PARTITIONS")
        elif months:
            parts = " ".join(f"PARTITION ({schemas.PARTITION_COLUMN}='{m}') LOCATION '{_quote(at)}'" for m, at in months.items())
            self.spark.sql(f"ALTER TABLE `{self.main_db}`.`{name}` ADD {parts}")
        return f"{self.main_db}.{name}"

    def _switch_main(self, table: str) -> None:
        """Let the main view read ``table``: the one step that readers see."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.main_db}`.`{MAIN_VIEW}` "
                       f"TBLPROPERTIES ('{CURRENT_TABLE_PROPERTY}' = '{table}') AS SELECT * FROM {table}")

    def publish_main(self, rows: DataFrame) -> str:
        """Replace the main table with ``rows`` (16 stage columns plus ``created_month``).

        Months absent from ``rows`` disappear, as the new version holds only these rows.
        """
        table = self._main_version_table(self.write_main_version(rows))
        self._switch_main(table)
        return table

    def has_main_table(self) -> bool:
        return self.table_exists(f"{self.main_db}.{MAIN_VIEW}")

    def current_main_table_name(self) -> str:
        """The versioned table the main view currently reads (recorded as a view property)."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES `{self.main_db}`.`{MAIN_VIEW}` ('{CURRENT_TABLE_PROPERTY}')").collect()
        return rows[0]["value"]

    def main_table(self) -> DataFrame:
        return self.spark.table(f"{self.main_db}.{MAIN_VIEW}")

    def month_folders(self, table: str) -> dict[str, str]:
        """The folder that each month of a versioned main table reads."""
        folders = {}
        for (spec,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            month = spec.split("=", 1)[1]
            described = self.spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({schemas.PARTITION_COLUMN}='{month}')").collect()
            folders[month] = next(r["data_type"] for r in described if r["col_name"] == "Location")
        return folders

    def replace_months(self, rows: DataFrame, months: list, vanished: list) -> None:
        """Publish a version with the given months taken from ``rows`` and the vanished ones left out.

        All months switch together. Untouched months keep their stored files.
        """
        if not months and not vanished:
            return
        path = self.new_version("main")
        folders = self.month_folders(self.current_main_table_name())
        for month in vanished:
            folders.pop(month.isoformat(), None)
        if months:
            path = self.write_main_version(rows.filter(F.col(schemas.PARTITION_COLUMN).isin(months)))
            folders |= {m.isoformat(): os.path.join(path, f"{schemas.PARTITION_COLUMN}={m.isoformat()}") for m in months}
        self._switch_main(self._main_version_table(path, folders))
