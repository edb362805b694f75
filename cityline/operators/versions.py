"""Request versions across raw loads and feed pulls: latest state, merges and histories.

"Pick the winning version per request" is written as ``max`` over a struct whose leading
fields are the ordering keys. Every mapper combines its rows before the shuffle, so a request id
holding a large share of all rows never has them all sorted in one task, as in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions import calendar
from cityline.functions.parsing import parse_timestamp
from cityline.operators.conform import raw_columns
from cityline.sources.feed import FieldSpec, utc_date

PAYLOAD = [c for c in schemas.RAW_COLUMNS if c != "request_id"]


def feed_versions(records: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """Feed records with a present ``sr_number``, typed leniently, with their fetch position."""
    return (records.filter(F.col("sr_number").isNotNull())
            .select("fetched_at", "page_id", "record_index", *raw_columns(specs)))


def _raw_version() -> Column:
    """A raw row as a struct whose greatest value is a request's latest version."""
    return F.struct("updated_date", "status_date", *[c for c in PAYLOAD if c not in ("updated_date", "status_date")])


def latest_request_versions(raw: DataFrame) -> DataFrame:
    """One row per request id: the version with the greatest ``updated_date`` (NULL lowest),
    ties to the greatest ``status_date``; plus the number of raw rows of the id."""
    agg = raw.groupBy("request_id").agg(F.max(_raw_version()).alias("v"), F.count(F.lit(1)).alias("versions"))
    return agg.select("request_id", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD], "versions")


def with_origin(rows: DataFrame) -> DataFrame:
    """Current rows with the feed record each came from: NULL where ``rows`` don't tell."""
    origin = [f for f in schemas.CURRENT_SCHEMA if f.name not in schemas.RAW_COLUMNS]
    return rows.select(*schemas.RAW_COLUMNS, *[(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                                               for f in origin])


def _both_sides(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Current rows and feed versions in one table; ``src`` is 1 for what a feed record brought."""
    rows = with_origin(current).withColumn("src", F.col("page_id").isNotNull().cast("int"))
    return rows.unionByName(feed.select(*schemas.RAW_COLUMNS, F.lit(1).alias("src"), "fetched_at", "page_id", "record_index"))


def _winner() -> Column:
    """The version of a request that a merge keeps, as an aggregate over both sides."""
    rest = [c for c in PAYLOAD if c not in ("updated_date", "status_date")]
    return F.max(F.struct("updated_date", "src", "fetched_at", "page_id", "record_index", "status_date", *rest))


def merge(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed versions into the current rows: per request id the greatest ``updated_date``
    wins (NULL lowest); ties go to a feed version over a raw row, then the later fetch, page and
    record; ties among raw rows to the greatest ``status_date``. Rows merged earlier keep their
    origin, so applying the same pages again, in any order, changes nothing, and an older update
    never replaces a newer one."""
    agg = _both_sides(current, feed).groupBy("request_id").agg(_winner().alias("v"))
    return agg.select("request_id", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD],
                      F.when(F.col("v.src") == 1, "feed").otherwise("raw").alias("source"),
                      *[F.col(f"v.{c}").alias(c) for c in ("fetched_at", "page_id", "record_index")])


def upsert(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The merged rows with their source and fetch time."""
    return merge(raw, feed).drop("page_id", "record_index")


def _versions_in_order(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Each request's distinct versions with their number and the time and status of the next one.

    Identical copies collapse in a partial-combining aggregation. Versions are then numbered
    inside (request, hour of ``updated_date``) buckets, and each bucket's offset comes from a
    running sum over a summary with one row per bucket; what follows a bucket's last version is
    the next bucket's first. No step holds all versions of one request in one task, however many
    a request has. The summary is taken from the numbered versions, so both use one shuffle.
    """
    raw_side = raw.select(*schemas.RAW_COLUMNS, F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("fetched_at"))
    feed_side = feed.select(*schemas.RAW_COLUMNS, F.lit(1).alias("src"), "fetched_at")
    versions = (raw_side.unionByName(feed_side).filter(F.col("updated_date").isNotNull())
                .groupBy(*schemas.RAW_COLUMNS).agg(F.min(F.struct("src", "fetched_at")).alias("pos"))
                .withColumn("bucket", calendar.hour_start("updated_date")))
    order = ["updated_date", "pos.src", "pos.fetched_at", "status_date", "status_desc", "type_desc",
             "method_received_desc", "created_date", "location_county", "location_city", "location_zip_code",
             "location_x", "location_y", "location_lat", "location_long"]
    local = Window.partitionBy("request_id", "bucket").orderBy(*order)
    version = F.struct("updated_date", "status_desc")
    numbered = versions.withColumn("local_no", F.row_number().over(local)).withColumn("next_local", F.lead(version).over(local))
    across = Window.partitionBy("request_id").orderBy("bucket")
    buckets = (numbered.groupBy("request_id", "bucket")
               .agg(F.max("local_no").alias("n"), F.min(F.struct("local_no", version.alias("version"))).alias("first"))
               .withColumn("before", F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
               .withColumn("next_first", F.lead("first.version").over(across))
               .select("request_id", "bucket", "before", "next_first"))
    return (numbered.join(buckets, ["request_id", "bucket"])
            .withColumn("version_no", (F.col("before") + F.col("local_no")).cast("int"))
            .withColumn("next", F.coalesce("next_local", "next_first")))


def version_history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Each request's versions as validity intervals.

    Versions with a non-NULL ``updated_date``; identical versions (all 14 columns) count once,
    keeping their earliest position (raw before feed, then the earlier fetch). Ordered by
    ``updated_date``, then that position (remaining ties by the other columns).
    """
    return _versions_in_order(raw, feed).select(
        "request_id", "version_no", "status_desc", "status_date", F.col("updated_date").alias("valid_from"),
        F.col("next.updated_date").alias("valid_to"), F.col("next").isNull().alias("is_current"))


def status_transitions(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Counts of status changes from one version of a request to the next (NULL equal only to NULL)."""
    changed = (_versions_in_order(raw, feed).filter(F.col("next").isNotNull() & ~F.col("status_desc").eqNullSafe(F.col("next.status_desc")))
               .select("request_id", F.col("status_desc").alias("from_status"), F.col("next.status_desc").alias("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("request_id").alias("requests"))


def stale_updates(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed versions older than a version already delivered (in raw, or earlier in the feed).

    The raw side is reduced to one maximum per id (partial-combining aggregation). The maximum
    over earlier feed versions combines a running maximum inside (request, fetch hour) buckets
    with the maximum of all earlier buckets, taken from a summary with one row per bucket, so
    no request's feed versions have to meet in one task.
    """
    raw_max = raw.groupBy("request_id").agg(F.max("updated_date").alias("raw_max"))
    hour = F.date_trunc("hour", F.col("fetched_at"))
    f = feed.withColumn("bucket", hour)
    inside = (Window.partitionBy("request_id", "bucket").orderBy("fetched_at", "page_id", "record_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    f = f.withColumn("in_bucket_max", F.max("updated_date").over(inside))
    across = Window.partitionBy("request_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Taken from the rows with their running maximum, so that both use one shuffle of the feed.
    buckets = (f.groupBy("request_id", "bucket").agg(F.max(F.greatest("updated_date", "in_bucket_max")).alias("m"))
               .withColumn("earlier_max", F.max("m").over(across)).select("request_id", "bucket", "earlier_max"))
    f = f.join(buckets, ["request_id", "bucket"]).join(raw_max, "request_id", "left")
    newest = F.greatest("raw_max", "earlier_max", "in_bucket_max")
    return (f.withColumn("newest_seen", newest)
            .filter(F.col("updated_date").isNotNull() & (F.col("updated_date") < F.col("newest_seen")))
            .select("request_id", "page_id", "record_index", "fetched_at", "updated_date", "newest_seen",
                    F.expr("timestampdiff(HOUR, updated_date, newest_seen)").cast("long").alias("lag_hours")))


def change_capture(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each request the feed touched: new, unchanged, status_changed or changed."""
    before = F.max(F.when(F.col("src") == 0, _raw_version()))
    both = (_both_sides(raw, feed).groupBy("request_id")
            .agg(before.alias("b"), _winner().alias("a"), F.max("src").alias("touched")).filter(F.col("touched") == 1))
    same_all = F.lit(True)
    for c in PAYLOAD:
        same_all = same_all & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    same_status = F.col("b.status_desc").eqNullSafe(F.col("a.status_desc"))
    kind = (F.when(F.col("b").isNull(), "new").when(same_all, "unchanged")
            .when(~same_status, "status_changed").otherwise("changed"))
    return both.select("request_id", kind.alias("change_kind"), F.col("b.status_desc").alias("old_status"),
                       F.col("a.status_desc").alias("new_status"))


def new_requests(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Requests absent from the raw load, with the days from creation to their first appearance in the
    feed, the least (fetched_at, page_id, record_index)."""
    created = parse_timestamp("sr_created_date")
    cand = (records.filter(F.col("sr_number").isNotNull())
            .withColumn("created_date", created).filter(F.col("created_date").isNotNull()))
    first = cand.groupBy(F.col("sr_number").alias("request_id")).agg(
        F.min(F.struct("fetched_at", "page_id", "record_index", "created_date")).alias("f"))
    new = first.join(raw.select("request_id").distinct(), "request_id", "left_anti")
    lag = F.datediff(utc_date(F.col("f.fetched_at")), F.to_date("f.created_date"))
    return new.select("request_id", F.col("f.created_date").alias("created_date"),
                      F.col("f.fetched_at").alias("first_fetched_at"), lag.cast("int").alias("lag_days"))


def late_new_requests(records: DataFrame, raw: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Requests absent from the raw load whose first feed appearance came over ``min_lag_days``
    after creation."""
    return new_requests(records, raw).filter(F.col("lag_days") > min_lag_days)


# Reference statements in DuckDB SQL over raw_requests and ``feed`` (feed versions with
# fetched_at, page_id and record_index), written independently and used to test the above.
_TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in
                           ["status_desc", "type_desc", "method_received_desc", "created_date", "location_county",
                            "location_city", "location_zip_code", "location_x", "location_y", "location_lat",
                            "location_long"])

LATEST_REQUEST_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST,
                               status_date DESC NULLS LAST, {_TIE_BREAK_SQL}) AS rn,
         count(*) OVER (PARTITION BY request_id) AS versions
  FROM raw_requests
)
SELECT {", ".join(schemas.RAW_COLUMNS)}, versions FROM ranked WHERE rn = 1"""


def feed_cte_sql(body: str) -> str:
    """Prefix a statement over ``feed`` (typed feed versions) and ``r`` (chosen records)."""
    from cityline.operators.conform import RAW_FROM_RECORDS_SQL
    from cityline.sources.feed import CHOSEN_RECORDS_SQL
    typed = RAW_FROM_RECORDS_SQL.replace("SELECT ", "SELECT fetched_at, page_id, record_index, ", 1)
    head = f"WITH r AS ({CHOSEN_RECORDS_SQL}),\nfeed AS ({typed} WHERE sr_number IS NOT NULL)"
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"{head},\n{text[5:]}"
    return f"{head}\n{text}"


UPSERT_SQL = f"""
WITH u AS (
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
         CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS record_index FROM raw_requests
  UNION ALL
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 1, fetched_at, page_id, record_index FROM feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST, src DESC,
                               fetched_at DESC NULLS LAST, page_id DESC NULLS LAST, record_index DESC NULLS LAST,
                               status_date DESC NULLS LAST, {_TIE_BREAK_SQL}) AS rn
  FROM u
)
SELECT {", ".join(schemas.RAW_COLUMNS)}, CASE WHEN src = 1 THEN 'feed' ELSE 'raw' END AS source, fetched_at
FROM ranked WHERE rn = 1"""

STALE_FEED_UPDATES_SQL = """
WITH rmax AS (SELECT request_id, max(updated_date) AS raw_max FROM raw_requests GROUP BY 1),
f AS (
  SELECT feed.*, max(updated_date) OVER (PARTITION BY request_id ORDER BY fetched_at, page_id, record_index
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_max
  FROM feed
), s AS (
  SELECT f.*, CASE WHEN raw_max IS NULL THEN feed_max WHEN feed_max IS NULL THEN raw_max
                   ELSE greatest(raw_max, feed_max) END AS newest_seen
  FROM f LEFT JOIN rmax USING (request_id)
)
SELECT request_id, page_id, record_index, fetched_at, updated_date, newest_seen,
       CAST(floor(epoch_us(newest_seen - updated_date) / 3600000000) AS BIGINT) AS lag_hours
FROM s WHERE updated_date IS NOT NULL AND updated_date < newest_seen"""

CHANGE_CAPTURE_SQL = f"""
WITH ids AS (SELECT DISTINCT request_id FROM feed),
before AS ({LATEST_REQUEST_VERSIONS_SQL}),
u AS (
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
         CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS record_index FROM raw_requests
  UNION ALL
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 1, fetched_at, page_id, record_index FROM feed
), after AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_date DESC NULLS LAST, src DESC,
                               fetched_at DESC NULLS LAST, page_id DESC NULLS LAST, record_index DESC NULLS LAST,
                               status_date DESC NULLS LAST, {_TIE_BREAK_SQL}) AS rn FROM u) WHERE rn = 1
)
SELECT ids.request_id,
       CASE WHEN b.request_id IS NULL THEN 'new'
            WHEN {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in PAYLOAD)} THEN 'unchanged'
            WHEN b.status_desc IS DISTINCT FROM a.status_desc THEN 'status_changed'
            ELSE 'changed' END AS change_kind,
       b.status_desc AS old_status, a.status_desc AS new_status
FROM ids LEFT JOIN before b USING (request_id) JOIN after a USING (request_id)"""

LATE_NEW_REQUESTS_SQL = """
WITH c AS (
  SELECT sr_number AS request_id, fetched_at, page_id, record_index,
         CASE WHEN regexp_full_match(sr_created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)?')
              THEN TRY_CAST(sr_created_date AS TIMESTAMP) END AS created_date
  FROM r WHERE sr_number IS NOT NULL
), f AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, page_id, record_index) AS rn
  FROM c WHERE created_date IS NOT NULL
)
SELECT request_id, created_date, fetched_at AS first_fetched_at,
       CAST(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(created_date AS DATE) AS INTEGER) AS lag_days
FROM f WHERE rn = 1 AND request_id NOT IN (SELECT request_id FROM raw_requests)
  AND CAST(timezone('UTC', fetched_at) AS DATE) - CAST(created_date AS DATE) > 2"""


_VERSION_ORDER_SQL = ("updated_date, src, fetched_at NULLS FIRST, status_date NULLS FIRST, status_desc NULLS FIRST, "
                      "type_desc NULLS FIRST, method_received_desc NULLS FIRST, created_date NULLS FIRST, "
                      "location_county NULLS FIRST, location_city NULLS FIRST, location_zip_code NULLS FIRST, "
                      "location_x NULLS FIRST, location_y NULLS FIRST, location_lat NULLS FIRST, location_long NULLS FIRST")

REQUEST_VERSION_HISTORY_SQL = f"""
WITH u AS (
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS fetched_at FROM raw_requests
  UNION ALL
  SELECT {", ".join(schemas.RAW_COLUMNS)}, 1, fetched_at FROM feed
), v AS (
  SELECT {", ".join(schemas.RAW_COLUMNS)}, arg_min(src, (src, coalesce(fetched_at, TIMESTAMPTZ '0001-01-01'))) AS src,
         arg_min(fetched_at, (src, coalesce(fetched_at, TIMESTAMPTZ '0001-01-01'))) AS fetched_at
  FROM u WHERE updated_date IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY {_VERSION_ORDER_SQL}) AS INTEGER) AS version_no,
         lead(updated_date) OVER (PARTITION BY request_id ORDER BY {_VERSION_ORDER_SQL}) AS valid_to
  FROM v
)
SELECT request_id, version_no, status_desc, status_date, updated_date AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM n"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH h AS ({REQUEST_VERSION_HISTORY_SQL}),
p AS (SELECT a.request_id, a.status_desc AS from_status, b.status_desc AS to_status
      FROM h a JOIN h b ON a.request_id = b.request_id AND b.version_no = a.version_no + 1
      WHERE a.status_desc IS DISTINCT FROM b.status_desc)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT request_id) AS requests
FROM p GROUP BY ALL"""
