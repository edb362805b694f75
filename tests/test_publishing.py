"""Writing jobs: stage files and external table, main table layout, reads, refreshes, ingest."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cityline import schemas
from cityline.operators.stage import STAGE_ROWS_SQL, stage_cte_sql
from cityline.plans import feed_jobs, pipeline, publishing
from cityline.plans.context import lookups
from cityline.plans.warehouse import Warehouse
from cityline.sources import feed, tables
from tests.compare import assert_same_rows, duckdb_rows


def _root():
    return tempfile.mkdtemp(prefix="cityline-test-")


def test_stage_is_written_in_parallel_and_declared(spark, sf001):
    root = _root()
    raw = tables.read_raw_requests(spark, sf001)
    pipeline.transform_to_stage(Warehouse(spark, root), raw.repartition(5), lookups(spark, sf001))
    files = [f for v in os.listdir(f"{root}/stage") for f in os.listdir(f"{root}/stage/{v}") if f.startswith("part")]
    assert len(files) == 5
    out = publishing.transform_to_stage(spark, sf001)
    assert out.columns == schemas.STAGE_COLUMNS
    assert_same_rows(out, duckdb_rows(sf001, STAGE_ROWS_SQL))


def test_external_table_redeclared_keeps_files(spark, tiny):
    root = _root()
    wh = Warehouse(spark, root)
    path = pipeline.transform_to_stage(wh, tables.read_raw_requests(spark, tiny), lookups(spark, tiny))
    before = sorted(os.listdir(path))
    wh.declare_stage_table(path)
    wh.declare_stage_table(path)
    assert sorted(os.listdir(path)) == before
    assert wh.stage_table().count() == spark.read.parquet(path).count()


def test_main_table_layout_and_pruning(spark, sf001):
    root = _root()
    main = publishing.publish_main_table(spark, sf001, root=root)
    assert main.columns == schemas.MAIN_COLUMNS
    assert_same_rows(main, duckdb_rows(sf001, stage_cte_sql(pipeline.MAIN_ROWS_SQL)))
    version = os.path.join(root, "main", sorted(os.listdir(os.path.join(root, "main")))[0])
    months = [d for d in os.listdir(version) if d.startswith("created_month=")]
    assert len(months) == main.select("created_month").distinct().count()
    # Files inside a month are sorted by channel.
    month_dir = os.path.join(version, months[0])
    for f in [f for f in os.listdir(month_dir) if f.endswith(".parquet")]:
        chans = [r[0] for r in spark.read.parquet(os.path.join(month_dir, f)).select("method_received").collect()]
        assert chans == sorted(chans)
    plan = main.filter(F.col("created_month") == F.lit(dt.date(2022, 7, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan


def test_range_and_channel_reads(spark, sf001):
    got = publishing.month_range_read(spark, sf001)
    assert_same_rows(got, duckdb_rows(sf001, stage_cte_sql(pipeline.MONTH_RANGE_READ_SQL)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2021-03-01" in plan and "2021-06-01" in plan
    root = _root()
    publishing.refresh_weekly(spark, sf001, root=root)
    got = publishing.channel_month_read(spark, sf001, root=root)
    assert len(os.listdir(f"{root}/main")) == 1  # the table that was there is read, not built again
    assert_same_rows(got, duckdb_rows(sf001, stage_cte_sql(pipeline.CHANNEL_MONTH_READ_SQL)))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(method_received,phone)" in plan


def test_refresh_replaces_everything_and_failure_keeps_old_table(spark, sf001, tiny):
    root = _root()
    wh = Warehouse(spark, root)
    big = pipeline.refresh_weekly(wh, tables.read_raw_requests(spark, sf001), lookups(spark, sf001)).count()
    small_raw = tables.read_raw_requests(spark, tiny)
    small = pipeline.refresh_weekly(wh, small_raw, lookups(spark, tiny))
    assert small.count() < big
    assert_same_rows(small, duckdb_rows(tiny, stage_cte_sql(pipeline.MAIN_ROWS_SQL)))
    # A failing transform (a made-up raw table with a missing column) publishes nothing.
    broken = small_raw.drop("location_lat")
    with pytest.raises(Exception):
        pipeline.refresh_weekly(wh, broken, lookups(spark, tiny))
    assert wh.main_table().count() == small.count()


def test_ingest_strict_fails_and_lenient_nulls(spark, sf001):
    root = _root()
    with pytest.raises(Exception):
        publishing.ingest_feed_pages(spark, sf001, strict=True, root=root)
    raw = publishing.ingest_feed_pages(spark, sf001, root=root)
    assert raw.columns == schemas.RAW_COLUMNS
    assert feed_jobs.ingest_cast_errors(spark, sf001).count() > 0
    assert raw.count() == feed_jobs.parse_feed_records(spark, sf001).count()


def test_strict_ingest_lands_all_or_nothing(spark, tiny, tmp_path):
    wh = Warehouse(spark, _root())
    publishing.ingest_feed_pages(spark, tiny, root=wh.root)
    before = spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}").inputFiles()
    # Made-up pages: one pull of one record, first with a date that can't be read, then with a good one.
    tables.read_field_specs(spark, tiny).write.parquet(f"{tmp_path}/field_specs.parquet")
    for date, landed in (("soon", False), ("2024-01-01", True)):
        rows = [(i, 1, i, 1, dt.datetime(2024, 1, 2), 200, body) for i, body in enumerate((f'[{{"sr_number":"a","sr_created_date":"{date}"}}]', "[]"))]
        spark.createDataFrame(rows, schemas.API_PAGES_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/api_pages.parquet")
        errors = publishing.ingest_feed_pages_strict(spark, str(tmp_path), root=wh.root).collect()
        assert [(e["api_field"], e["bad_value"], e["fails_first"]) for e in errors] == ([] if landed else [("sr_created_date", date, True)])
        assert (spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}").inputFiles() != before) == landed
    assert spark.table(f"{wh.raw_db}.{pipeline.RAW_TABLE}").count() == 1


def test_ingest_with_quarantine_splits_records(spark, sf001):
    wh = Warehouse(spark, _root())
    pages = tables.read_api_pages(spark, sf001)
    specs = feed.load_field_specs(tables.read_field_specs(spark, sf001))
    result = pipeline.ingest(wh, pages, specs, quarantine=True)
    accepted = spark.read.parquet(result.raw_path).count()
    quarantined = spark.read.parquet(result.quarantine_path).count()
    assert quarantined == feed_jobs.ingest_record_quarantine(spark, sf001).count()
    assert accepted + quarantined == feed_jobs.parse_feed_records(spark, sf001).count()


def test_resumed_ingest_equals_one_run(spark, sf001):
    wh = Warehouse(spark, _root())
    pages = tables.read_api_pages(spark, sf001)
    specs = feed.load_field_specs(tables.read_field_specs(spark, sf001))
    for stop in (1, 2):
        with pytest.raises(pipeline.IngestStopped):
            pipeline.resumable_ingest(wh, pages, specs, run="r", stop_after=1, pulls_per_batch=1)
    final = pipeline.resumable_ingest(wh, pages, specs, run="r")
    once = feed_jobs.feed_raw_rows(spark, sf001)
    assert final.exceptAll(once).count() == 0 and once.exceptAll(final).count() == 0


def test_the_number_of_batches_does_not_grow_with_the_pulls(spark, tiny):
    # Made up for the test: each pull delivers one request, then an empty page.
    rows = [(2 * pull + end, pull, end, 1, dt.datetime(2024, 1, 1), 200, "[]" if end else f'[{{"sr_number": "r{pull}"}}]')
            for pull in range(100) for end in (0, 1)]
    pages = spark.createDataFrame(rows, schemas.API_PAGES_SCHEMA)
    wh = Warehouse(spark, _root())
    landed = pipeline.resumable_ingest(wh, pages, feed.load_field_specs(tables.read_field_specs(spark, tiny)), run="r")
    assert sorted(r.request_id for r in landed.collect()) == sorted(f"r{pull}" for pull in range(100))
    assert len(os.listdir(f"{wh.root}/ingest-runs/r/batches")) <= pipeline.MOST_BATCHES


def test_incremental_publish_equals_full_republish(spark, sf001):
    from cityline.operators.stage import transform, with_created_month
    root = _root()
    got = publishing.incremental_publish_changed_months(spark, sf001, root=root)
    merged = feed_jobs.upsert_daily_changes(spark, sf001).select(*schemas.RAW_COLUMNS)
    expect = with_created_month(transform(merged, lookups(spark, sf001)))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_refresh_from_feed_publishes_staged_feed(spark, sf001):
    from cityline.operators.stage import transform, with_created_month
    wh = Warehouse(spark, _root())
    pages = tables.read_api_pages(spark, sf001)
    specs = feed.load_field_specs(tables.read_field_specs(spark, sf001))
    main = pipeline.refresh_from_feed(wh, pages, specs, lookups(spark, sf001))
    expect = with_created_month(transform(feed_jobs.feed_raw_rows(spark, sf001), lookups(spark, sf001)))
    assert main.exceptAll(expect).count() == 0 and expect.exceptAll(main).count() == 0


def test_external_table_reads_only_part_files(spark, tiny):
    wh = Warehouse(spark, _root())
    path = pipeline.transform_to_stage(wh, tables.read_raw_requests(spark, tiny), lookups(spark, tiny))
    n = wh.stage_table().count()
    # A stray Parquet file whose name does not start with "part" must not be read.
    spark.read.parquet(path).limit(5).write.parquet(os.path.join(path, "stray"))
    for f in os.listdir(os.path.join(path, "stray")):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, "stray", f), os.path.join(path, "copy-" + f))
    wh.declare_stage_table(path)
    assert wh.stage_table().count() == n


def _partition_locations(spark, table):
    out = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        desc = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({spec.replace('=', '=' + chr(39))}')").collect()
        out[spec] = [r[1] for r in desc if r[0] == "Location"][0]
    return out


def test_incremental_publish_keeps_unchanged_months(spark, sf001):
    from cityline.operators import versions
    wh = Warehouse(spark, _root())
    maps = lookups(spark, sf001)
    raw = tables.read_raw_requests(spark, sf001)
    pipeline.publish_current(wh, versions.latest_request_versions(raw), maps)
    table = wh.current_main_table_name()
    before = _partition_locations(spark, table)
    current = spark.table(f"{wh.raw_db}.{pipeline.CURRENT_TABLE}")
    changed = pipeline.publish_changed_months(wh, current, maps)
    assert changed == []
    assert _partition_locations(spark, table) == before
    pages = tables.read_api_pages(spark, sf001)
    specs = feed.load_field_specs(tables.read_field_specs(spark, sf001))
    fv = versions.feed_versions(feed.feed_records(pages, specs), specs)
    merged = versions.upsert(current, fv).select(*schemas.RAW_COLUMNS)
    changed = {f"created_month={m.isoformat()}" for m in pipeline.publish_changed_months(wh, merged, maps)}
    assert _partition_locations(spark, table) == before
    after = _partition_locations(spark, wh.current_main_table_name())
    moved = {k for k in before if after.get(k) != before[k]}
    assert changed and moved == changed & set(before)
    assert all(after[k] == before[k] for k in set(before) - changed)


def test_daily_refresh_rerun_changes_nothing(spark, sf001):
    root = _root()
    first = publishing.daily_change_refresh(spark, sf001, root=root)
    rows = first.collect()
    again = publishing.daily_change_refresh(spark, sf001, root=root)
    assert again.exceptAll(spark.createDataFrame(rows, first.schema)).count() == 0
    assert again.count() == len(rows)


def test_daily_refresh_equals_merge_in_any_warehouse(spark, tiny, odd):
    for folder in (tiny, odd):
        got = publishing.daily_change_refresh(spark, folder)
        assert_same_rows(got, duckdb_rows(folder, pipeline.merged_main_rows_sql()))


@pytest.mark.parametrize("step", ["resumable_ingest", "merge_and_publish", "publish_changed_months"])
def test_daily_refresh_restarts_after_a_stop(spark, tiny, monkeypatch, step):
    root = _root()

    def stop(*args, **kwargs):
        raise InterruptedError(step)

    with monkeypatch.context() as broken:
        broken.setattr(pipeline, step, stop)
        with pytest.raises(InterruptedError):
            publishing.daily_change_refresh(spark, tiny, root=root)
    assert not Warehouse(spark, root).has_main_table()
    assert_same_rows(publishing.daily_change_refresh(spark, tiny, root=root), duckdb_rows(tiny, pipeline.merged_main_rows_sql()))


def test_changed_months_switch_together_or_not_at_all(spark, tiny, monkeypatch):
    from cityline.operators import versions
    wh, maps = Warehouse(spark, _root()), lookups(spark, tiny)
    raw = versions.latest_request_versions(tables.read_raw_requests(spark, tiny))
    pipeline.publish_current(wh, raw, maps)
    before = wh.main_table().collect()
    fewer = raw.where("crc32(request_id) % 2 = 0")

    def stop(self, table):
        raise InterruptedError(table)

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "_switch_main", stop)
        with pytest.raises(InterruptedError):
            pipeline.publish_changed_months(wh, fewer, maps)
    assert sorted(map(repr, wh.main_table().collect())) == sorted(map(repr, before))
    assert len(pipeline.publish_changed_months(wh, fewer, maps)) > 2
    assert 0 < wh.main_table().count() < len(before)


def test_pages_merged_again_change_nothing(spark, tiny):
    from cityline.operators import versions
    raw = tables.read_raw_requests(spark, tiny).limit(1)
    # Two made-up deliveries of one request with the same update time: the later fetch stays.
    pulls = [raw.select(*[F.lit(status).alias(c) if c == "status_desc" else F.col(c) for c in schemas.RAW_COLUMNS],
                        F.lit(fetched).cast("timestamp").alias("fetched_at"), F.lit(page).cast("long").alias("page_id"),
                        F.lit(0).alias("record_index"))
             for status, fetched, page in (("first", "2024-01-01 00:00:00", 1), ("second", "2024-01-02 00:00:00", 2))]
    wh, seen = Warehouse(spark, _root()), []
    current = pipeline.store_current(wh, raw)
    for pull in (pulls[0], pulls[1], pulls[0]):
        current = pipeline.store_current(wh, versions.merge(current, pull))
        seen += [r["status_desc"] for r in current.collect()]
    assert seen == ["first", "second", "second"]


def test_quarantine_job_writes_apart(spark, sf001):
    from cityline.operators.conform import QUARANTINE_SQL
    from cityline.sources.feed import records_cte_sql
    assert_same_rows(publishing.ingest_record_quarantine(spark, sf001), duckdb_rows(sf001, records_cte_sql(QUARANTINE_SQL)))
