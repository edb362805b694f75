"""The pipeline's writing jobs: ingest, transform, publish and the weekly and daily refreshes.

Each step reads its input through the catalog or a written dataset, so every step's lineage
starts at stored files, and a step that fails leaves the previous outputs readable.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline import schemas
from cityline.operators import conform, versions
from cityline.operators.fingerprint import changed_keys
from cityline.operators.stage import Lookups, StageOptions, transform, with_created_month
from cityline.plans.warehouse import Warehouse
from cityline.sources import feed

RAW_TABLE = "raw_requests"
CURRENT_TABLE = "current_requests"
LEDGER = "landed_pages"
#: A resumable ingest lands its pulls in so many batches at most. Each of them reads the page table once.
MOST_BATCHES = 4


@dataclass
class IngestResult:
    raw_path: str
    quarantine_path: str | None = None


# -- transform and publish -------------------------------------------------------------------
def transform_to_stage(wh: Warehouse, raw: DataFrame, lookups: Lookups,
                       options: StageOptions = StageOptions(), num_files: int | None = None) -> str:
    """Write the stage rows of ``raw`` as a new stage version and declare the external table."""
    path = wh.write_dataset(transform(raw, lookups, options), "stage", num_files=num_files)
    wh.declare_stage_table(path)
    return path


def publish_from_stage(wh: Warehouse) -> str:
    """Copy the external stage table into a new month-partitioned, channel-clustered main table."""
    return wh.publish_main(with_created_month(wh.stage_table()))


def refresh_weekly(wh: Warehouse, raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Transform then publish, in order. If the transform raises, nothing is published and the
    previous main table stays as it was."""
    transform_to_stage(wh, raw, lookups)
    publish_from_stage(wh)
    return wh.main_table()


def refresh_from_feed(wh: Warehouse, pages: DataFrame, specs: list[feed.FieldSpec], lookups: Lookups,
                      strict: bool = False) -> DataFrame:
    """The full reload from the feed: ingest the pages into raw, transform, publish - in order,
    each step reading what the previous one stored, and stopping at the first failure."""
    ingest(wh, pages, specs, strict=strict)
    return refresh_weekly(wh, wh.spark.table(f"{wh.raw_db}.{RAW_TABLE}"), lookups)


def month_range(main: DataFrame, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Rows with ``from_ts <= created_date < to_ts``, scanning only overlapping month partitions.

    The partition column gets its own bounds (the months of ``from_ts`` and of the last instant
    before ``to_ts``), which Spark turns into partition filters; the exact time filter follows.
    """
    lo = dt.date(from_ts.year, from_ts.month, 1)
    last = to_ts - dt.timedelta(microseconds=1)
    hi = dt.date(last.year, last.month, 1)
    part = F.col(schemas.PARTITION_COLUMN)
    return main.filter((part >= F.lit(lo)) & (part <= F.lit(hi))
                       & (F.col("created_date") >= F.lit(from_ts).cast("timestamp_ntz"))
                       & (F.col("created_date") < F.lit(to_ts).cast("timestamp_ntz")))


def channel_month(main: DataFrame, month: dt.date, channel: str) -> DataFrame:
    """One channel's rows of one month: one partition scanned; within it, Parquet min/max
    statistics of the channel-sorted files skip row groups of other channels."""
    return main.filter((F.col(schemas.PARTITION_COLUMN) == F.lit(month)) & (F.col("method_received") == F.lit(channel)))


def map_box(main: DataFrame, south: float, north: float, west: float, east: float) -> DataFrame:
    """Rows with ``south <= location_lat < north`` and ``west <= location_long < east``.

    In a main table laid out by place, files and row groups outside the box are skipped by their
    coordinate ranges. Boxes that share an edge share no row.
    """
    lat, long = F.col("location_lat"), F.col("location_long")
    return main.filter((lat >= south) & (lat < north) & (long >= west) & (long < east))


# -- ingest ------------------------------------------------------------------------------------
def ingest(wh: Warehouse, pages: DataFrame, specs: list[feed.FieldSpec], strict: bool = False,
           quarantine: bool = False, min_keys: int = conform.MIN_RECORD_KEYS) -> IngestResult:
    """Land the feed's chosen records as a new raw version and repoint the raw table.

    ``strict`` fails on any value that does not parse; ``quarantine`` (off by default) writes
    records failing the width gate or the required-field check apart, landing only the rest.
    """
    records = feed.feed_records(pages, specs)
    q_path = None
    if quarantine:
        flagged = conform.with_quarantine_reason(records, specs, min_keys)
        q_path = wh.write_dataset(flagged.filter(F.col("reason").isNotNull()).select(
            "pull_id", "page_offset", "page_id", "record_index", "key_count", "missing_fields", "reason",
            *[s.api_field for s in specs]), "quarantine")
        records = flagged.filter(F.col("reason").isNull())
    path = wh.write_dataset(conform.to_raw_rows(records, specs, strict=strict), "raw")
    wh.point_table(wh.raw_db, RAW_TABLE, path, schemas.RAW_SCHEMA)
    return IngestResult(path, q_path)


def ingest_from_api(wh: Warehouse, fetched: DataFrame, specs: list[feed.FieldSpec]) -> DataFrame:
    """Store pages as they come from the API, then land their records as a new raw version.

    ``fetched`` comes from ``paged_api``; storing it is the one time it is read, so every page is
    fetched once. The raw table moves on only when all pages are stored. Returns the raw rows with
    the page and position that each came from.
    """
    pages = wh.spark.read.schema(schemas.API_PAGES_SCHEMA).parquet(wh.write_dataset(fetched, "pages"))
    rows = conform.to_raw_rows(feed.feed_records(pages, specs), specs, keep=["pull_id", "page_id", "record_index"])
    path = wh.write_dataset(rows, "raw")
    wh.point_table(wh.raw_db, RAW_TABLE, path, schemas.RAW_SCHEMA)
    return wh.spark.read.schema(rows.schema).parquet(path)


class IngestStopped(RuntimeError):
    """Raised by a resumable ingest told to stop early (used to exercise restarts)."""


def resumable_ingest(wh: Warehouse, pages: DataFrame, specs: list[feed.FieldSpec], run: str,
                     stop_after: int | None = None, pulls_per_batch: int | None = None) -> DataFrame:
    """Ingest that can be stopped after any batch, or inside one, and restarted any number of times.

    Progress is a ledger dataset of landed (pull, offset, page) keys under the run's folder.
    The chosen pages not yet in the ledger are landed in batches of up to ``pulls_per_batch``
    pulls, by default in ``MOST_BATCHES`` batches at most: each batch's rows are written to their own folder and only then recorded in the
    ledger, so a batch written but not recorded is ignored and landed again, and every page
    counts exactly once. When all pages are landed, the recorded batches are compacted into a
    raw version and the raw table is repointed: readers never see a partly landed run.
    ``stop_after`` stops the run after that many batches (for exercising restarts).
    """
    base = f"{wh.root}/ingest-runs/{run}"
    ledger_path = f"{base}/{LEDGER}"
    spark = pages.sparkSession
    ledger_schema = "pull_id bigint, page_offset bigint, page_id bigint, batch string"
    # Bodies are judged once; what follows needs one small row a page.
    facts = feed.with_parsed_body(pages).drop("body").cache()
    feed.check_complete(facts)
    chosen = feed.chosen_pages(facts).select("pull_id", "page_offset", "page_id")

    def landed() -> DataFrame:
        try:
            return spark.read.schema(ledger_schema).parquet(ledger_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], ledger_schema)
            raise

    todo = chosen.join(landed(), ["pull_id", "page_offset"], "left_anti").cache()
    pulls = [r["pull_id"] for r in todo.select("pull_id").distinct().orderBy("pull_id").collect()]
    facts.unpersist()
    size = pulls_per_batch or max(1, math.ceil(len(pulls) / MOST_BATCHES))
    groups = [pulls[i:i + size] for i in range(0, len(pulls), size)]
    for done, group in enumerate(groups):
        if stop_after is not None and done >= stop_after:
            todo.unpersist()
            raise IngestStopped(f"stopped before pulls {group[0]}..{group[-1]}")
        batch = f"{base}/batches/{wh.new_version('b').rsplit('/', 1)[1]}"
        part = todo.filter(F.col("pull_id").isin(group))
        bodies = pages.filter(F.col("pull_id").isin(group)).join(part.select("page_id"), "page_id", "left_semi")
        # Parsing is the costly part, and many pages may lie in one file.
        feed.explode_records(bodies.repartition("page_id"), specs, ["page_id"]).select(*conform.raw_columns(specs)).write.parquet(batch)
        part.select("pull_id", "page_offset", "page_id", F.lit(batch).alias("batch")).write.mode("append").parquet(ledger_path)
    todo.unpersist()
    batches = [r["batch"] for r in landed().select("batch").distinct().collect()]
    rows = spark.read.schema(schemas.RAW_SCHEMA).parquet(*batches) if batches else \
        spark.createDataFrame([], schemas.RAW_SCHEMA)
    path = wh.write_dataset(rows, "raw")
    wh.point_table(wh.raw_db, RAW_TABLE, path, schemas.RAW_SCHEMA)
    return spark.table(f"{wh.raw_db}.{RAW_TABLE}")


def stage_feed_delta(wh: Warehouse, pages: DataFrame, specs: list[feed.FieldSpec], lookups: Lookups) -> DataFrame:
    """Land the pulled records as raw rows, then stage them like the weekly load, apart from it."""
    raw_path = wh.write_dataset(conform.to_raw_rows(feed.feed_records(pages, specs), specs), "feed_raw")
    raw = wh.spark.read.schema(schemas.RAW_SCHEMA).parquet(raw_path)
    delta_path = wh.write_dataset(transform(raw, lookups), "stage_delta")
    return wh.spark.read.schema(schemas.STAGE_SCHEMA).parquet(delta_path)


# -- merge and incremental publish -----------------------------------------------------------
def store_current(wh: Warehouse, current: DataFrame) -> DataFrame:
    """Store the current requests, one row each with its origin. ``current`` may read the table it replaces."""
    path = wh.write_dataset(versions.with_origin(current), "current")
    return wh.spark.table(wh.point_table(wh.raw_db, CURRENT_TABLE, path, schemas.CURRENT_SCHEMA))


def publish_current(wh: Warehouse, current: DataFrame, lookups: Lookups) -> None:
    """Store the current request table (one row per request) and publish it in full."""
    wh.publish_main(with_created_month(transform(store_current(wh, current), lookups)))


def publish_changed_months(wh: Warehouse, merged: DataFrame, lookups: Lookups) -> list[dt.date]:
    """Make the main table equal the stage rows of ``merged``, rewriting only changed months.

    Old and new months are compared by multiset fingerprints (an aggregation); the list of
    changed months is bounded by the calendar, not by the data. Without a main table, all months
    are new.
    """
    new_rows = with_created_month(transform(merged, lookups))
    if not wh.has_main_table():
        wh.publish_main(new_rows)
        return sorted(r[0] for r in wh.main_table().select(schemas.PARTITION_COLUMN).distinct().collect())
    changes = changed_keys(wh.main_table(), new_rows, schemas.PARTITION_COLUMN, schemas.STAGE_COLUMNS).collect()
    present = sorted(r[schemas.PARTITION_COLUMN] for r in changes if r["present"])
    vanished = sorted(r[schemas.PARTITION_COLUMN] for r in changes if not r["present"])
    wh.replace_months(new_rows, present, vanished)
    return present + vanished


def merge_and_publish(wh: Warehouse, current: DataFrame, pages: DataFrame, specs: list[feed.FieldSpec],
                      lookups: Lookups) -> DataFrame:
    """Merge the feed's versions into ``current`` (stored), then republish the changed months."""
    fv = versions.feed_versions(feed.feed_records(pages, specs), specs)
    publish_changed_months(wh, store_current(wh, versions.merge(current, fv)), lookups)
    return wh.main_table()


def restore_as_of(wh: Warehouse, raw: DataFrame, pages: DataFrame, specs: list[feed.FieldSpec], lookups: Lookups,
                  as_of: dt.datetime) -> DataFrame:
    """Bring the main table back to its state at ``as_of``: the load and the pulls finished before it.

    Only months that differ are rewritten, and all switch together. Later pulls stay in the page
    table, so the next daily refresh merges them again.
    """
    return merge_and_publish(wh, versions.latest_request_versions(raw), feed.pulls_finished_before(pages, as_of), specs, lookups)


# Reference statements in DuckDB SQL over a ``stage`` relation: the main table's rows, and the
# rows of the two layout-aware reads with their default parameters.
MAIN_ROWS_SQL = "SELECT *, CAST(date_trunc('month', created_date) AS DATE) AS created_month FROM stage"
MONTH_RANGE_READ_SQL = (MAIN_ROWS_SQL + " WHERE created_date >= TIMESTAMP '2021-03-15 00:00:00'"
                        " AND created_date < TIMESTAMP '2021-06-01 00:00:00'")
CHANNEL_MONTH_READ_SQL = (MAIN_ROWS_SQL + " WHERE CAST(date_trunc('month', created_date) AS DATE) = DATE '2022-07-01'"
                          " AND method_received = 'phone'")
MAP_BOX_READ_SQL = (MAIN_ROWS_SQL + " WHERE location_lat >= 35.15 AND location_lat < 35.25"
                    " AND location_long >= -101.90 AND location_long < -101.80")

# Reference statement in DuckDB SQL: the main table after a merge of the feed into the current
# requests (``feed_cte_sql`` provides ``feed``), i.e. the stage rows of the merged requests.
def merged_main_rows_sql() -> str:
    from cityline.operators.stage import stage_rows_sql
    from cityline.operators.versions import UPSERT_SQL, feed_cte_sql
    stage = stage_rows_sql(source="merged")
    return feed_cte_sql(f"""WITH merged AS ({UPSERT_SQL}),
stage AS ({stage})
{MAIN_ROWS_SQL}""")


def restored_main_rows_sql(as_of: dt.datetime) -> str:
    """The main table after a merge of only the pulls finished before ``as_of``."""
    counted = (f"(SELECT * FROM api_pages WHERE pull_id IN (SELECT pull_id FROM api_pages GROUP BY pull_id "
               f"HAVING max(fetched_at) < TIMESTAMPTZ '{as_of.isoformat()}'))")
    return merged_main_rows_sql().replace("FROM api_pages", f"FROM {counted}")


def feed_delta_rows_sql() -> str:
    from cityline.operators.conform import RAW_FROM_RECORDS_SQL
    from cityline.operators.stage import stage_rows_sql
    from cityline.sources.feed import records_cte_sql
    return records_cte_sql(f"WITH feedraw AS ({RAW_FROM_RECORDS_SQL})\nSELECT * FROM ({stage_rows_sql(source='feedraw')})")


def feed_main_rows_sql() -> str:
    """The main table after a full reload from the feed: stage rows of the typed feed records."""
    from cityline.operators.conform import RAW_FROM_RECORDS_SQL
    from cityline.operators.stage import stage_rows_sql
    from cityline.sources.feed import records_cte_sql
    return records_cte_sql(f"WITH feedraw AS ({RAW_FROM_RECORDS_SQL}),\nstage AS ({stage_rows_sql(source='feedraw')})\n"
                           f"{MAIN_ROWS_SQL}")
