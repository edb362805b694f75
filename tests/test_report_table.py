"""The stored report against counting the merged table again."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cityline.operators import versions
from cityline.operators.stage import transform
from cityline.plans import context, feed_jobs, report_table
from cityline.plans.warehouse import Warehouse
from cityline.sources import feed, tables


def figures(df):
    return {tuple(r)[:5]: tuple(r)[5:] for r in df.select(*report_table.GROUP, *report_table.FIGURES).collect()}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_changes_keep_the_report_right(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    raw, specs, lookups = tables.read_raw_requests(spark, d), context.field_specs(spark, d), context.lookups(spark, d)
    pages = context.checked_pages(spark, d)
    records = feed_jobs.records(spark, d).cache()
    pulls = [r.pull_id for r in report_table.pull_order(pages).orderBy("pull_no").collect()]
    wh = Warehouse(spark, str(tmp_path))

    def counted_again(upto):
        current = versions.merge(versions.latest_request_versions(raw), versions.feed_versions(records.filter(F.col("pull_id").isin(upto)), specs))
        return figures(report_table.count_report(transform(current, lookups)))

    # Half of the pulls first, then all of them, then nothing new.
    half = len(pulls) // 2
    early = F.col("pull_id").isin(pulls[:half])
    first = report_table.keep_report(wh, raw, records.filter(early), specs, pages.filter(early), lookups).collect()
    assert figures(report_table.stored_report(wh)) == counted_again(pulls[:half])
    rest = report_table.keep_report(wh, raw, records, specs, pages, lookups).collect()
    assert figures(report_table.stored_report(wh)) == counted_again(pulls)
    assert report_table.keep_report(wh, raw, records, specs, pages, lookups).collect() == []
    assert figures(report_table.stored_report(wh)) == counted_again(pulls)

    assert {r.pull_id for r in first} <= set(pulls[:half]) and {r.pull_id for r in rest} <= set(pulls[half:])
    for k in (half, len(pulls) - 1):
        before, after = counted_again(pulls[:k]), counted_again(pulls[:k + 1])
        moved = {g: tuple(a - b for a, b in zip(after.get(g, (0,) * 3), before.get(g, (0,) * 3), strict=True)) for g in before | after}
        assert {tuple(r)[1:6]: tuple(r)[6:] for r in rest if r.pull_id == pulls[k]} == {g: m for g, m in moved.items() if any(m)}
    assert max(Counter(tuple(r)[:6] for r in first + rest).values(), default=1) == 1


def test_a_feed_without_pages(spark, tiny, tmp_path):
    raw, specs, lookups = tables.read_raw_requests(spark, tiny), context.field_specs(spark, tiny), context.lookups(spark, tiny)
    pages = tables.read_api_pages(spark, tiny).limit(0)
    wh = Warehouse(spark, str(tmp_path))
    assert report_table.keep_report(wh, raw, feed.feed_records(pages, specs), specs, pages, lookups).collect() == []
    assert report_table.stored_report(wh).count() > 0
