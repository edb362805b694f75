"""The feed's paged JSON responses: which fetches count, and their records as rows.

A pull pages through the feed by offset until a page comes back empty. The page table keeps
every HTTP fetch, including failures, cut-off bodies, retries and restarted pulls. The rules:

* A fetch is *usable* when its status is 200 and its body is a JSON array.
* For each (pull, offset) the usable fetch with the latest ``fetched_at`` (then the higher
  ``page_id``) is the *chosen* page; other fetches add nothing, so retries are not doubled.
* A pull ends at its lowest usable empty page; offsets above it are ignored.
* A pull with no usable empty page, or with an offset below it that has no usable fetch, is
  incomplete; parsing fails rather than return a partial pull.

Bodies are parsed once per page with a declared record type (``array<map<string,string>>``),
never inferred from the first record, so a sparse first record cannot narrow the columns. Each
page is one input row, so parsing and exploding run in parallel across pages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline.schemas import API_FIELD_ORDER

RECORDS_TYPE = "array<map<string,string>>"


class IncompletePullError(RuntimeError):
    """A pull has no usable empty page or misses a page below it."""


@dataclass(frozen=True)
class FieldSpec:
    api_field: str
    column_name: str | None
    data_type: str
    required: bool
    kept: bool
    raw_position: int | None


def load_field_specs(field_specs: DataFrame) -> list[FieldSpec]:
    """The declared field list (a small table of configuration).

    The result decides the output columns of every feed job, so it is needed when the plan is
    built, not at run time.
    """
    rows = field_specs.collect()
    specs = [FieldSpec(r["api_field"], r["column_name"], r["data_type"], bool(r["required"]), bool(r["kept"]),
                       r["raw_position"]) for r in rows]
    rank = {name: i for i, name in enumerate(API_FIELD_ORDER)}
    return sorted(specs, key=lambda s: (rank.get(s.api_field, len(rank)), s.api_field))


def kept_fields(specs: list[FieldSpec]) -> list[FieldSpec]:
    return sorted([s for s in specs if s.kept], key=lambda s: s.raw_position)


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add ``n_records`` (the length of a usable body's array, else NULL) and ``usable``.

    ``json_array_length`` validates the body and counts its elements without building the
    records, so choosing pages and checking pulls never pays for a full parse; only the chosen
    pages are parsed, once, in ``feed_records``. Text after the array makes a body unusable: put
    between brackets, it is no longer an array of one element.
    """
    whole = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    n = F.when((F.col("status_code") == 200) & whole, F.json_array_length("body"))
    return pages.withColumn("n_records", n).withColumn("usable", F.col("n_records").isNotNull())


def pull_bounds(parsed_pages: DataFrame) -> DataFrame:
    """Per pull: the lowest usable empty page's offset (``end_offset``) and its page limit."""
    empty = F.col("usable") & (F.col("n_records") == 0)
    return parsed_pages.groupBy("pull_id").agg(
        F.min(F.when(empty, F.col("page_offset"))).alias("end_offset"),
        F.max("page_limit").alias("page_limit"))


def chosen_pages(parsed_pages: DataFrame) -> DataFrame:
    """The chosen usable fetch per (pull, offset) below the pull's end.

    Pages are chosen on facts without their bodies, one small row per page. The bodies are then
    kept or dropped by page id, so those of one long pull never gather on one key.
    """
    empty = F.max(F.col("n_records") == 0)
    offsets = (parsed_pages.filter("usable").groupBy("pull_id", "page_offset")
               .agg(F.max(F.struct("fetched_at", "page_id")).alias("best"), empty.alias("empty")))
    end = F.min(F.when(F.col("empty"), F.col("page_offset"))).over(Window.partitionBy("pull_id"))
    pick = offsets.withColumn("end_offset", end).filter(F.col("page_offset") < F.col("end_offset"))
    return parsed_pages.join(pick.select(F.col("best.page_id").alias("page_id")), "page_id", "left_semi")


def incomplete_pulls(parsed_pages: DataFrame) -> DataFrame:
    """Pulls that lack a usable empty page, or miss a usable fetch of an offset below it.

    Offsets are expected at every multiple of the page limit from 0 up to the empty page.
    """
    bounds = pull_bounds(parsed_pages)
    below = (parsed_pages.filter("usable").join(bounds.select("pull_id", "end_offset"), "pull_id")
             .filter((F.col("page_offset") < F.col("end_offset")) & (F.col("page_offset") % F.col("page_limit") == 0))
             .groupBy("pull_id").agg(F.countDistinct("page_offset").alias("present")))
    checked = bounds.join(below, "pull_id", "left").fillna(0, ["present"])
    expected = F.col("end_offset") / F.col("page_limit")
    return checked.filter(F.col("end_offset").isNull() | (F.col("present") < expected)).select("pull_id", "end_offset")


def check_complete(parsed_pages: DataFrame) -> None:
    """Raise when any pull is incomplete (one small aggregated action)."""
    bad = incomplete_pulls(parsed_pages).limit(5).collect()
    if bad:
        raise IncompletePullError(f"incomplete feed pulls: {[r['pull_id'] for r in bad]}")


def pulls_finished_before(pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All pages of the pulls whose last fetch came before ``as_of``; a pull still running then adds none.

    Pulls run at most daily, so their ids are few and become a filter of the scan.
    """
    last = pages.groupBy("pull_id").agg(F.max("fetched_at").alias("last"))
    pulls = [r["pull_id"] for r in last.filter(F.col("last") < F.lit(as_of)).collect()]
    return pages.filter(F.col("pull_id").isin(pulls))


def explode_records(pages: DataFrame, specs: list[FieldSpec], keep: list[str]) -> DataFrame:
    """Parse page bodies (declared type) into one row per record with every field as text.

    An element that is not an object has no fields, and leaves the page's other records as they are.
    """
    records = F.from_json("body", RECORDS_TYPE)
    one_by_one = F.transform(F.from_json("body", "array<string>"), lambda x: F.from_json(x, "map<string,string>"))
    records = F.when(F.size(records) == F.json_array_length("body"), records).otherwise(one_by_one)
    exploded = pages.select(*keep, F.posexplode(records).alias("record_index", "record"))
    fields = {s.api_field: F.col("record").getItem(s.api_field) for s in specs}
    return (exploded.withColumn("record_index", F.col("record_index").cast("int"))
            .withColumn("key_count", F.size("record").cast("int"))
            .withColumns(fields))


def feed_records(pages: DataFrame, specs: list[FieldSpec], check: bool = True) -> DataFrame:
    """One row per record of the chosen pages, with page metadata, the record map and every
    declared field as text (NULL when the key is absent)."""
    parsed = with_parsed_body(pages)
    if check:
        check_complete(parsed)
    return explode_records(chosen_pages(parsed), specs, ["pull_id", "page_offset", "page_id", "fetched_at"])


def parse_feed_records(pages: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """The delivered records with page ids, position, key count and every API field as text."""
    recs = feed_records(pages, specs)
    return recs.select("pull_id", "page_offset", "page_id", "record_index", "key_count",
                       *[s.api_field for s in specs])


def pull_completeness_report(pages: DataFrame) -> DataFrame:
    """Per pull: fetches, failures, unusable bodies, offsets, refetches, records, span, completeness."""
    parsed = with_parsed_body(pages)
    per_offset = (parsed.filter("usable").groupBy("pull_id", "page_offset")
                  .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
                  .groupBy("pull_id").agg(F.count(F.lit(1)).alias("refetched_offsets")))
    records = (chosen_pages(parsed).groupBy("pull_id")
               .agg(F.sum("n_records").cast("long").alias("records")))
    facts = parsed.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("failed_fetches"),
        F.count(F.when((F.col("status_code") == 200) & ~F.col("usable"), 1)).alias("unusable_bodies"),
        F.countDistinct("page_offset").alias("distinct_offsets"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))
    bad = incomplete_pulls(parsed).select("pull_id", F.lit(True).alias("incomplete"))
    return (facts.join(per_offset, "pull_id", "left").join(records, "pull_id", "left").join(bad, "pull_id", "left")
            .select("pull_id", "fetches", "failed_fetches", "unusable_bodies", "distinct_offsets",
                    F.coalesce("refetched_offsets", F.lit(0)).cast("long").alias("refetched_offsets"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    "first_fetch", "last_fetch", F.col("incomplete").isNull().alias("complete")))


def utc_date(ts) -> "F.Column":
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def fetch_error_summary(pages: DataFrame) -> DataFrame:
    """Fetches per UTC day, HTTP status and usability, with the records usable bodies carry."""
    parsed = with_parsed_body(pages)
    return (parsed.groupBy(utc_date(F.col("fetched_at")).alias("fetch_day"), "status_code", "usable")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("records")))


def feed_unknown_fields(pages: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """Keys sent beyond the declared field list, over the chosen records.

    The chosen pages' bodies are parsed again with ``variant`` values so that a key's value can
    be told to be a string or not.
    """
    parsed = with_parsed_body(pages)
    chosen = chosen_pages(parsed).select("pull_id", F.from_json("body", "array<map<string,variant>>").alias("v"))
    entries = (chosen.select("pull_id", F.explode("v").alias("record"))
               .select("pull_id", F.explode("record").alias("field_name", "value"))
               .filter(~F.col("field_name").isin([s.api_field for s in specs])))
    is_string = F.schema_of_variant("value") == "STRING"
    return entries.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("pull_id").alias("pulls"),
        F.max(F.when(is_string, F.length(F.col("value").cast("string")))).cast("int").alias("max_value_length"))


# Reference statements in DuckDB SQL over the views api_pages and field_specs, written
# independently of the DataFrame code above and used to test it.
_FIELD_NAMES = API_FIELD_ORDER

def records_sql(latest_fetch: bool = True, cut_at_end: bool = True) -> str:
    """Records of the chosen fetch per (pull, offset): the latest usable one below the pull's
    end page (batch parsing), or the first usable one with no cut-off (streamed landing)."""
    order = "fetched_at DESC, page_id DESC" if latest_fetch else "fetched_at ASC, page_id ASC"
    cut = "JOIN ends e USING (pull_id) WHERE rn = 1 AND r.page_offset < e.end_offset" if cut_at_end else "WHERE rn = 1"
    return f"""
WITH p AS (
  SELECT *, status_code = 200 AND coalesce(try(json_valid(body)), false)
            AND json_type(body) = 'ARRAY' AS usable
  FROM api_pages
), ends AS (
  SELECT pull_id, min(page_offset) FILTER (WHERE usable AND json_array_length(body) = 0) AS end_offset
  FROM p GROUP BY pull_id
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY {order}) AS rn
  FROM p WHERE usable
), chosen AS (
  SELECT r.* FROM ranked r {cut}
), recs AS (
  SELECT pull_id, page_offset, page_id, fetched_at, CAST(i AS INTEGER) AS record_index,
         json_extract(body, '$[' || i || ']') AS rec
  FROM chosen, range(CAST(json_array_length(body) AS BIGINT)) t(i)
)
SELECT pull_id, page_offset, page_id, fetched_at, record_index, rec,
       CAST(len(json_keys(rec)) AS INTEGER) AS key_count,
       {", ".join(f"json_extract_string(rec, '$.{f}') AS {f}" for f in _FIELD_NAMES)}
FROM recs"""


CHOSEN_RECORDS_SQL = records_sql()

PARSE_FEED_RECORDS_SQL = f"""
WITH r AS ({CHOSEN_RECORDS_SQL})
SELECT pull_id, page_offset, page_id, record_index, key_count, {", ".join(_FIELD_NAMES)} FROM r"""

FETCH_ERROR_SUMMARY_SQL = """
WITH p AS (
  SELECT *, status_code = 200 AND coalesce(try(json_valid(body)), false) AND json_type(body) = 'ARRAY' AS usable
  FROM api_pages
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, status_code, usable, count(*) AS fetches,
       CAST(coalesce(sum(CASE WHEN usable THEN json_array_length(body) END), 0) AS BIGINT) AS records
FROM p GROUP BY ALL"""


def records_cte_sql(body: str) -> str:
    """Prefix a statement over ``r`` with the chosen records as a common table expression."""
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"WITH r AS ({CHOSEN_RECORDS_SQL}),\n{text[5:]}"
    return f"WITH r AS ({CHOSEN_RECORDS_SQL})\n{text}"

PULL_COMPLETENESS_SQL = """
WITH p AS (
  SELECT *, status_code = 200 AND coalesce(try(json_valid(body)), false) AND json_type(body) = 'ARRAY' AS usable
  FROM api_pages
), ends AS (
  SELECT pull_id, min(page_offset) FILTER (WHERE usable AND json_array_length(body) = 0) AS end_offset,
         max(page_limit) AS page_limit
  FROM p GROUP BY pull_id
), present AS (
  SELECT p.pull_id, count(DISTINCT page_offset) AS n FROM p JOIN ends USING (pull_id)
  WHERE usable AND page_offset < end_offset AND page_offset % ends.page_limit = 0 GROUP BY 1
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM p WHERE usable
), recs AS (
  SELECT r.pull_id, sum(json_array_length(body)) AS records FROM ranked r JOIN ends USING (pull_id)
  WHERE rn = 1 AND page_offset < end_offset GROUP BY 1
), refetch AS (
  SELECT pull_id, count(*) AS refetched_offsets FROM
    (SELECT pull_id, page_offset FROM p WHERE usable GROUP BY ALL HAVING count(*) >= 2) GROUP BY 1
)
SELECT p.pull_id, count(*) AS fetches, count(*) FILTER (WHERE status_code <> 200) AS failed_fetches,
       count(*) FILTER (WHERE status_code = 200 AND NOT usable) AS unusable_bodies,
       count(DISTINCT page_offset) AS distinct_offsets,
       CAST(coalesce(any_value(refetch.refetched_offsets), 0) AS BIGINT) AS refetched_offsets,
       CAST(coalesce(any_value(recs.records), 0) AS BIGINT) AS records,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       coalesce(any_value(ends.end_offset) IS NOT NULL
                AND coalesce(any_value(present.n), 0) >= any_value(ends.end_offset) / any_value(ends.page_limit), false) AS complete
FROM p JOIN ends USING (pull_id) LEFT JOIN present USING (pull_id) LEFT JOIN recs USING (pull_id)
     LEFT JOIN refetch USING (pull_id)
GROUP BY p.pull_id"""

FEED_UNKNOWN_FIELDS_SQL = """
WITH k AS (
  SELECT pull_id, rec, unnest(json_keys(rec)) AS field_name FROM r
)
SELECT field_name, count(*) AS records, count(DISTINCT pull_id) AS pulls,
       CAST(max(CASE WHEN json_type(rec, '$."' || field_name || '"') = 'VARCHAR'
                     THEN length(json_extract_string(rec, '$."' || field_name || '"')) END) AS INTEGER) AS max_value_length
FROM k WHERE field_name NOT IN (SELECT api_field FROM field_specs)
GROUP BY field_name"""
