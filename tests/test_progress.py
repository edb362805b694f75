"""Expected time to closure, by hand and against the history's own steps."""

from collections import defaultdict

import pytest

from cityline.operators import clean, progress
from cityline.plans import context, feed_jobs, publishing


def test_expected_days_by_hand():
    steps = [("New", "Open", 3, 3.0), ("New", "Closed", 1, 1.0), ("Open", "Open", 1, 4.0), ("Open", "Closed", 1, 2.0), ("Closed", "Open", 5, 9.0),
             ("Lost", "Nowhere", 1, 2.0), (None, "Lost", 1, 1.0), (None, "Closed", 1, 1.0), ("Loop", "Loop", 2, 2.0)]
    assert {r[0]: r[1:] for r in progress.expected_days(steps)} == {
        "New": (4, 1.0, 5.5), "Open": (2, 3.0, 6.0), "Lost": (1, 2.0, None), None: (2, 1.0, None), "Loop": (2, 1.0, None)}
    assert progress.expected_days([]) == []


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_expected_days_fit_the_history(spark, request, tables):
    d = request.getfixturevalue(tables)
    history = clean.standardise_status(feed_jobs.request_version_history(spark, d), context.lookups(spark, d).status).collect()
    by_place = {(r.request_id, r.version_no): r for r in history}
    steps = defaultdict(list)
    for r in history:
        if r.status_desc not in progress.END_STATUSES and (r.request_id, r.version_no + 1) in by_place:
            after = by_place[r.request_id, r.version_no + 1]
            steps[r.status_desc].append(((after.valid_from - r.valid_from).total_seconds() / 86400, after.status_desc))
    found = {r.status: r for r in publishing.expected_days_to_close_by_status(spark, d).collect()}
    assert {s: r.steps for s, r in found.items()} == {s: len(x) for s, x in steps.items()}
    for status, r in found.items():
        assert r.mean_days == pytest.approx(sum(days for days, _ in steps[status]) / r.steps)
        after = [0 if s in progress.END_STATUSES else getattr(found.get(s), "expected_days", None) for _, s in steps[status]]
        if r.expected_days is None:
            assert None in after or all(s == status for _, s in steps[status])
        else:
            assert r.expected_days == pytest.approx(r.mean_days + sum(after) / r.steps)
