"""The dashboard's report as a stored table that each pull's changed requests keep current.

The report counts the main table's rows by month, channel, status, type and city. A pull changes few
requests. Each of them takes its old row out of the report (-1) and puts its new one in (+1), so the
main table is counted only once, for the first report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityline import schemas
from cityline.operators.conform import raw_columns
from cityline.operators.stage import Lookups, transform, with_created_month
from cityline.operators.versions import PAYLOAD, latest_request_versions
from cityline.plans.warehouse import Warehouse
from cityline.sources.feed import FieldSpec

GROUP = ["created_month", "method_received", "status_desc", "type_desc", "location_city"]
FIGURES = ["requests", "closed_cases", "duration_days"]
REPORT, LAST_PULL = "request_report", "last_pull"


def _figures(stage: DataFrame, by: list[str], sign: F.Column) -> DataFrame:
    days = F.col("case_duration_days")
    return with_created_month(stage).groupBy(*by, *GROUP).agg(
        F.sum(sign).alias("requests"), F.sum(F.when(days.isNotNull(), sign).otherwise(0)).alias("closed_cases"),
        F.sum(F.coalesce(days, F.lit(0)) * sign).alias("duration_days"))


def count_report(stage: DataFrame) -> DataFrame:
    """The report over all stage rows."""
    return _figures(stage, [], F.lit(1).cast("long"))


def pull_order(pages: DataFrame) -> DataFrame:
    """(pull_id, pull_no): pulls by their last fetch, ties by id, from 1. One row per pull is ranked."""
    last = pages.groupBy("pull_id").agg(F.max("fetched_at").alias("run_at"))
    return last.select("pull_id", F.row_number().over(Window.orderBy("run_at", "pull_id")).alias("pull_no"))


def changed_rows(raw: DataFrame, records: DataFrame, specs: list[FieldSpec], pulls: DataFrame) -> DataFrame:
    """Raw rows that each pull takes out of the current rows (``sign`` -1) or puts in (+1), with ``pull_no``.

    The current row of a request is its greatest version by the merge's order, so the state after each
    pull is a running maximum over one row per request and pull. Only requests of the feed are read
    from ``raw``.
    """
    rest = [c for c in PAYLOAD if c not in ("updated_date", "status_date")]
    version = F.struct("updated_date", "src", "fetched_at", "page_id", "record_index", "status_date", *rest)
    delivered = (records.filter(F.col("sr_number").isNotNull()).select("pull_id", "fetched_at", "page_id", "record_index", *raw_columns(specs))
                 .withColumn("src", F.lit(1)).join(pulls, "pull_id").groupBy("request_id", "pull_no").agg(F.max(version).alias("version")))
    types = {f.name: f.dataType for f in schemas.CURRENT_SCHEMA}
    before = (latest_request_versions(raw.join(delivered.select("request_id").distinct(), "request_id", "left_semi"))
              .withColumns({c: F.lit(None).cast(types[c]) for c in ("fetched_at", "page_id", "record_index")})
              .select("request_id", F.lit(0).alias("pull_no"), version_of_raw(rest).alias("version")))
    pulls_so_far = Window.partitionBy("request_id").orderBy("pull_no")
    states = (before.unionByName(delivered).withColumn("now", F.max("version").over(pulls_so_far))
              .withColumn("before", F.lag("now").over(pulls_so_far)).filter("pull_no > 0 AND NOT (now <=> before)"))
    sides = F.array(F.struct(F.lit(-1).cast("long").alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).cast("long").alias("sign"), F.col("now").alias("row")))
    return (states.select("request_id", "pull_no", F.explode(sides).alias("side")).filter("side.row IS NOT NULL")
            .select("request_id", "pull_no", "side.sign", *[F.col(f"side.row.{c}").alias(c) for c in PAYLOAD]))


def version_of_raw(rest: list[str]) -> F.Column:
    return F.struct("updated_date", F.lit(0).alias("src"), "fetched_at", "page_id", "record_index", "status_date", *rest)


def report_changes(raw: DataFrame, records: DataFrame, specs: list[FieldSpec], pulls: DataFrame, lookups: Lookups) -> DataFrame:
    """(pull_no, the group, and each figure's change): one row per pull and group that the pull changes."""
    rows = transform(changed_rows(raw, records, specs, pulls), lookups, keep=("pull_no", "sign"))
    return _figures(rows, ["pull_no"], F.col("sign")).filter(" OR ".join(f"{c} <> 0" for c in FIGURES))


def stored_report(wh: Warehouse) -> DataFrame:
    """The report as it stands."""
    return wh.spark.table(f"{wh.main_db}.{REPORT}")


def _store(wh: Warehouse, report: DataFrame, last_pull: int) -> None:
    """Readers see the new report, and with it the last pull that it counts, in one step."""
    path = wh.write_dataset(report.select(*GROUP, *FIGURES), REPORT)
    wh.ensure_namespace(wh.main_db)
    wh.spark.sql(f"CREATE OR REPLACE VIEW `{wh.main_db}`.`{REPORT}` TBLPROPERTIES ('{LAST_PULL}' = '{last_pull}') AS SELECT * FROM parquet.`{path}`")


def last_counted_pull(wh: Warehouse) -> int:
    return int(wh.spark.sql(f"SHOW TBLPROPERTIES `{wh.main_db}`.`{REPORT}` ('{LAST_PULL}')").first()["value"])


def keep_report(wh: Warehouse, raw: DataFrame, records: DataFrame, specs: list[FieldSpec], pages: DataFrame, lookups: Lookups) -> DataFrame:
    """Bring the stored report up to the last pull; return what each newly counted pull changed.

    The first run counts the rows before all pulls. A pull is counted once: a run that is started
    again, after a stop or by mistake, finds the pulls that the report already holds and leaves them
    out. Groups without rows are removed. Pulls must be added in the order of their last fetch.
    """
    if not wh.table_exists(f"{wh.main_db}.{REPORT}"):
        _store(wh, count_report(transform(latest_request_versions(raw), lookups)), 0)
    pulls, counted = pull_order(pages), last_counted_pull(wh)
    new = report_changes(raw, records, specs, pulls, lookups).filter(F.col("pull_no") > counted)
    changes = wh.spark.read.parquet(wh.write_dataset(new.join(pulls, "pull_no").select("pull_id", *GROUP, *FIGURES), f"{REPORT}_changes"))
    newest = pulls.agg(F.max("pull_no")).first()[0] or 0
    if newest > counted:
        merged = stored_report(wh).unionByName(changes.drop("pull_id")).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES])
        _store(wh, merged.filter("requests <> 0"), newest)
    return changes.withColumnsRenamed({c: f"{c}_change" for c in FIGURES})
