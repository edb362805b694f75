"""Raw loads kept as versions, and their removal once they are old and nothing reads them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityline.plans.warehouse import Warehouse

KEEP_HOURS = 72


class RawVersions:
    """The raw rows of each pull as one partition of a managed table, made by this object.

    Only versions stored through the object can be removed through it. Their number is bounded by
    the calendar, as pulls run at most daily.
    """

    def __init__(self, wh: Warehouse):
        self.wh, self.spark = wh, wh.spark
        self.table = f"{wh.raw_db}.raw_versions_{uuid.uuid4().hex[:12]}"
        self.log = ""

    def store(self, rows: DataFrame, versions: DataFrame) -> None:
        """Store ``rows`` (with ``pull_id``) as the given versions (``pull_id``, ``stored_at``); a version may be empty."""
        self.wh.ensure_namespace(self.wh.raw_db)
        rows.repartitionByRange("pull_id", "request_id").write.format("parquet").partitionBy("pull_id").saveAsTable(self.table)
        self.log = self.wh.write_dataset(versions.select("pull_id", "stored_at"), "raw_versions_log")
        ids = [r["pull_id"] for r in self.spark.read.parquet(self.log).collect()]
        if ids:
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(f'PARTITION (pull_id={i})' for i in ids)}")

    def _location(self, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE FORMATTED {table}").collect()
        return next((r["data_type"] for r in described if r["col_name"] == "Location"), "").rstrip("/")

    def folder(self, pull_id: int) -> str:
        """Where a version's files are, for a catalog table to read."""
        return f"{self._location(self.table)}/pull_id={pull_id}"

    def stored(self) -> list[int]:
        """The versions still there."""
        return sorted(int(r[0].split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect())

    def in_use(self) -> list[int]:
        """The versions that a table of the raw namespace reads."""
        tables = [t.name for t in self.spark.catalog.listTables(self.wh.raw_db) if not t.isTemporary]
        read = {self._location(f"`{self.wh.raw_db}`.`{name}`") for name in tables}
        return [i for i in self.stored() if self.folder(i) in read]

    def expire(self, now: Column | None = None, keep_hours: int = KEEP_HOURS, remove: bool = False) -> DataFrame:
        """List the stored versions; ``expired`` ones are unused and at least ``keep_hours`` old.

        With ``remove``, their data is deleted after the list is stored. Versions in use stay at any age.
        """
        age = F.unix_micros(now if now is not None else F.current_timestamp()) - F.unix_micros("stored_at")
        counts = self.spark.table(self.table).groupBy("pull_id").agg(F.count(F.lit(1)).alias("records"))
        listed = (self.spark.read.parquet(self.log).filter(F.col("pull_id").isin(self.stored()))
                  .join(counts.withColumn("pull_id", F.col("pull_id").cast("long")), "pull_id", "left")
                  .select("pull_id", "stored_at", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                          F.col("pull_id").isin(self.in_use()).alias("in_use"))
                  .withColumn("expired", ~F.col("in_use") & (age >= keep_hours * 3_600_000_000)))
        listed = self.spark.read.schema(listed.schema).parquet(self.wh.write_dataset(listed, "raw_expiry"))
        old = [r["pull_id"] for r in listed.filter("expired").collect()] if remove else []
        if old:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {', '.join(f'PARTITION (pull_id={i})' for i in old)}")
        return listed
