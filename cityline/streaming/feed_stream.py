"""Continuous landing of feed pages and the stateful views kept over the landed records.

``FeedLander`` lands pages as they arrive (one micro-batch per new page file): a fetch lands if
it is usable and no earlier usable fetch of the same (pull, offset) has landed, judged against
a ledger of landed offsets. Each batch attempt writes its rows, then its ledger entries, under
``batch=N/attempt=A``; readers take, per batch, only the latest attempt that has ledger
entries. A batch replayed after a failure therefore replaces its earlier attempt without any
file being deleted, and every page lands exactly once across restarts.

The stateful views read the landed records as a file stream and keep their state in Spark's
state store (checkpointed with the query):

* current status: per request, the version with the greatest ``updated_date`` (ties to the
  later-landed record), as a streaming ``max`` over a struct - stale records never win, late
  ones are never dropped;
* hourly intake: per new request, its first landed record (a streaming ``min``), counted per
  creation hour and channel; the counts of an hour keep growing as late records arrive.

Both aggregates are idempotent (max and min), so a landed record seen twice changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityline import schemas
from cityline.functions import calendar
from cityline.functions.lookups import Lookup, map_with_default, replace_values
from cityline.operators.conform import raw_columns
from cityline.sources import feed

LANDING_KEYS = ["fetched_at", "page_id", "record_index"]
LEDGER_SCHEMA = "pull_id bigint, page_offset bigint, page_id bigint, fetched_at timestamp"
LANDED_SCHEMA = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("page_id", T.LongType()),
                              T.StructField("record_index", T.IntegerType())] + list(schemas.RAW_SCHEMA.fields))


def page_stream(spark: SparkSession, pages_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """The page table as a stream: each new Parquet file under ``pages_dir`` is a micro-batch.

    Files that aren't in fetch order belong in one micro-batch, which lands the first usable fetch
    of all its files; ``files_per_batch=None`` takes all files that are there.
    """
    stream = spark.readStream.schema(schemas.API_PAGES_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(pages_dir)


def _attempt_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "Unable to infer schema" in str(exc):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class FeedLander:
    """Lands feed pages into ``root/raw`` with a ledger in ``root/ledger``."""

    spark: SparkSession
    root: str
    specs: list[feed.FieldSpec]

    @property
    def raw_dir(self) -> str:
        return os.path.join(self.root, "raw")

    @property
    def ledger_dir(self) -> str:
        return os.path.join(self.root, "ledger")

    def _ledger(self) -> DataFrame:
        schema = T.StructType(list(T._parse_datatype_string(LEDGER_SCHEMA).fields)
                              + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        return _read_or_empty(self.spark, self.ledger_dir, schema)

    def committed_attempts(self) -> DataFrame:
        """(batch, attempt) of the latest recorded attempt of every batch: one row per batch."""
        return self._ledger().groupBy("batch").agg(F.max("attempt").alias("attempt"))

    def landed_offsets(self, exclude_batch: int | None = None) -> DataFrame:
        led = self._ledger().join(self.committed_attempts(), ["batch", "attempt"], "left_semi")
        if exclude_batch is not None:
            led = led.filter(F.col("batch") != exclude_batch)
        return led.select("pull_id", "page_offset")

    def land_batch(self, pages: DataFrame, batch_id: int) -> None:
        """foreachBatch body: land the batch's first usable fetch of each offset not yet landed."""
        attempt = _attempt_id()
        parsed = feed.with_parsed_body(pages).filter("usable")
        first = (parsed.groupBy("pull_id", "page_offset").agg(F.min(F.struct("fetched_at", "page_id")).alias("f"))
                 .select("pull_id", "page_offset", F.col("f.page_id").alias("page_id"), F.col("f.fetched_at").alias("fetched_at")))
        new = first.join(self.landed_offsets(exclude_batch=batch_id), ["pull_id", "page_offset"], "left_anti").cache()
        chosen = parsed.join(new.select("page_id"), "page_id", "left_semi")
        recs = feed.explode_records(chosen, self.specs, ["fetched_at", "page_id"])
        part = f"batch={batch_id}/attempt={attempt}"
        recs.select(*LANDING_KEYS, *raw_columns(self.specs)).write.parquet(os.path.join(self.raw_dir, part))
        new.write.parquet(os.path.join(self.ledger_dir, part))
        new.unpersist()

    def run(self, pages_stream: DataFrame, checkpoint: str):
        return (pages_stream.writeStream.foreachBatch(self.land_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def landed_records(self) -> DataFrame:
        """All landed rows of committed attempts, with their landing keys."""
        schema = T.StructType(list(LANDED_SCHEMA.fields) + [T.StructField("batch", T.LongType()),
                                                           T.StructField("attempt", T.StringType())])
        rows = _read_or_empty(self.spark, self.raw_dir, schema)
        return rows.join(self.committed_attempts(), ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def landed_stream(spark: SparkSession, lander: FeedLander) -> DataFrame:
    """The landed records as a file stream (attempt folders are read recursively)."""
    return (spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(lander.raw_dir))


def _batch_writer(out_dir: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.parquet(os.path.join(out_dir, f"batch={batch_id}/attempt={_attempt_id()}"))
    return write


def _latest_attempts(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    rows = _read_or_empty(spark, out_dir, full)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(latest, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


STATUS_PAYLOAD = [c for c in schemas.RAW_COLUMNS if c != "request_id"]
STATUS_SCHEMA = T.StructType(list(schemas.RAW_SCHEMA.fields) + [T.StructField("last_fetched_at", T.TimestampType())])


def current_status_query(landed: DataFrame, out_dir: str, checkpoint: str):
    """Streaming latest state per request: max over (updated_date, landing order, payload).

    Update mode emits, per micro-batch, only the requests whose state changed; each batch's
    updates are appended as a batch/attempt folder.
    """
    best = F.max(F.struct("updated_date", *LANDING_KEYS, *[c for c in STATUS_PAYLOAD if c != "updated_date"]))
    state = (landed.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(best.alias("v"))
             .select("request_id", *[F.col(f"v.{c}").alias(c) for c in STATUS_PAYLOAD],
                     F.col("v.fetched_at").alias("last_fetched_at"),
                     F.struct("v.updated_date", "v.fetched_at", "v.page_id", "v.record_index").alias("rank")))
    return (state.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current state table: the highest-ranked update per request over all batches."""
    schema = T.StructType(list(STATUS_SCHEMA.fields) + [T.StructField("rank", T.StructType([
        T.StructField("updated_date", T.TimestampNTZType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_id", T.LongType()), T.StructField("record_index", T.IntegerType())]))])
    ups = _latest_attempts(spark, out_dir, schema)
    best = ups.groupBy("request_id").agg(F.max(F.struct("rank", *STATUS_PAYLOAD, "last_fetched_at")).alias("v"))
    return best.select("request_id", *[F.col(f"v.{c}").alias(c) for c in STATUS_PAYLOAD],
                       F.col("v.last_fetched_at").alias("last_fetched_at"))


def open_request_watch(status: DataFrame, status_map: Lookup, min_age_days: int = 3) -> DataFrame:
    """Requests whose current standardised status is unresolved ``min_age_days`` after creation,
    measured to the UTC wall-clock time of the fetch that delivered the current state."""
    out = replace_values(status.withColumn("status", F.col("status_desc")), ["status"], status_map)
    out = out.withColumn("fetched_wall", calendar.utc_wall_clock("last_fetched_at"))
    unresolved = F.col("status").isNull() | ~F.col("status").isin("Closed", "Duplicate")
    return (out.filter(unresolved & F.col("created_date").isNotNull()
                       & (F.col("fetched_wall") >= F.col("created_date") + F.expr(f"INTERVAL {min_age_days} DAYS")))
            .select("request_id", "status", "created_date", "last_fetched_at"))


FIRST_SEEN = [*LANDING_KEYS, "hour_start", "method_received"]
FIRST_SEEN_SCHEMA = T.StructType([T.StructField("request_id", T.StringType()), *LANDED_SCHEMA.fields[:3],
                                  T.StructField("hour_start", T.TimestampNTZType()),
                                  T.StructField("method_received", T.StringType())])


def hourly_intake_query(landed: DataFrame, known_ids: DataFrame, channel_map: Lookup, out_dir: str, checkpoint: str):
    """New requests (absent from ``known_ids``) counted once, by their first landed record with a
    creation date, per creation hour and channel.

    A streaming ``min`` over the landing order keeps each request's first record in the state
    store. A request is emitted again when a later batch holds it, so the records are stored as
    they are and ``hourly_intake`` counts each request once.
    """
    first = (landed.filter(F.col("request_id").isNotNull() & F.col("created_date").isNotNull())
             .join(known_ids, "request_id", "left_anti")
             .groupBy("request_id").agg(F.min(F.struct(*LANDING_KEYS, "created_date", "method_received_desc")).alias("f")))

    def write(df: DataFrame, batch_id: int) -> None:
        seen = df.select("request_id", "f.*").withColumn("hour_start", calendar.hour_start(F.col("created_date")))
        seen = map_with_default(seen, "method_received_desc", "method_received", channel_map, schemas.DEFAULT_CHANNEL)
        seen.select("request_id", *FIRST_SEEN).write.parquet(os.path.join(out_dir, f"batch={batch_id}/attempt={_attempt_id()}"))

    return (first.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """New requests per creation hour and channel, each by its first record over all batches."""
    seen = _latest_attempts(spark, out_dir, FIRST_SEEN_SCHEMA)
    first = seen.groupBy("request_id").agg(F.min(F.struct(*FIRST_SEEN)).alias("f"))
    return first.groupBy("f.hour_start", "f.method_received").agg(F.count(F.lit(1)).alias("new_requests"))


# Reference statements in DuckDB SQL over the views api_pages, raw_requests and code_map: the
# final tables after the whole page table has streamed. Landed pages are the first usable fetch
# of each (pull, offset).
def _landed_sql(body: str) -> str:
    from cityline.operators.conform import RAW_FROM_RECORDS_SQL
    typed = RAW_FROM_RECORDS_SQL.replace("SELECT ", "SELECT fetched_at, page_id, record_index, ", 1)
    return (f"WITH r AS ({feed.records_sql(latest_fetch=False, cut_at_end=False)}),\n"
            f"landed AS ({typed}),\n{body.strip()[5:] if body.strip()[:5].upper() == 'WITH ' else body}")


STREAM_FEED_TO_RAW_SQL = _landed_sql(f"SELECT {', '.join(schemas.RAW_COLUMNS)} FROM landed")

_CURRENT_SQL = f"""WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST,
                                               fetched_at DESC, page_id DESC, record_index DESC) AS rn
                 FROM landed WHERE request_id IS NOT NULL) WHERE rn = 1
)"""

STREAM_CURRENT_STATUS_SQL = _landed_sql(
    f"{_CURRENT_SQL} SELECT {', '.join(schemas.RAW_COLUMNS)}, fetched_at AS last_fetched_at FROM cur")

STREAM_OPEN_REQUEST_WATCH_SQL = _landed_sql(f"""{_CURRENT_SQL},
s AS (
  SELECT request_id, coalesce((SELECT max(m.target_value) FROM code_map m WHERE m.map_name = 'status'
                               AND m.source_value = cur.status_desc), status_desc) AS status,
         created_date, fetched_at AS last_fetched_at
  FROM cur
)
SELECT * FROM s
WHERE (status IS NULL OR status NOT IN ('Closed', 'Duplicate')) AND created_date IS NOT NULL
  AND CAST(timezone('UTC', last_fetched_at) AS TIMESTAMP) >= created_date + INTERVAL 3 DAY""")

STREAM_HOURLY_INTAKE_SQL = _landed_sql("""WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, page_id, record_index) AS rn
                 FROM landed WHERE request_id IS NOT NULL AND created_date IS NOT NULL
                   AND request_id NOT IN (SELECT request_id FROM raw_requests)) WHERE rn = 1
)
SELECT date_trunc('hour', created_date) AS hour_start,
       coalesce((SELECT max(m.target_value) FROM code_map m WHERE m.map_name = 'channel'
                 AND m.source_value = f.method_received_desc), 'other') AS method_received,
       count(*) AS new_requests
FROM f GROUP BY ALL""")
