"""Feed page rules on page rows built here: retries, restarts, cut-off bodies, end pages."""

import datetime as dt
import json

import pytest

from cityline import schemas
from cityline.operators import conform
from cityline.sources import feed, tables

T0 = dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)


def _rec(i, **extra):
    # A made-up record with every declared key.
    r = {f: f"v{i}" for f in schemas.API_FIELD_ORDER}
    r["sr_number"] = f"SR-{i:010d}"
    r.update(extra)
    return r


def _pages(spark, rows):
    data = [(i, pull, off, 2, T0 + dt.timedelta(seconds=i), status, body)
            for i, (pull, off, status, body) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.API_PAGES_SCHEMA)


def _specs(spark, tiny):
    return feed.load_field_specs(tables.read_field_specs(spark, tiny))


def test_retries_restarts_and_boundaries(spark, tiny):
    a, b, c = _rec(1), _rec(2), _rec(3)
    rows = [
        (0, 0, 503, '{"code":"server_error"}'),          # failed fetch, retried below
        (0, 0, 200, json.dumps([a, b])),
        (0, 2, 200, json.dumps([b, c])[:-5]),              # cut off mid-way, retried below
        (0, 2, 200, json.dumps([b, c])),                   # b repeated at the page boundary
        (0, 4, 200, "[]"),
        (0, 6, 200, json.dumps([a])),                      # above the end page: ignored
        (1, 0, 200, json.dumps([c])),                      # a second pull, restarted from 0
        (1, 0, 200, json.dumps([c])),
        (1, 2, 200, "[]"),
    ]
    recs = feed.parse_feed_records(_pages(spark, rows), _specs(spark, tiny)).collect()
    got = sorted((r["pull_id"], r["page_offset"], r["record_index"], r["sr_number"]) for r in recs)
    assert got == [(0, 0, 0, a["sr_number"]), (0, 0, 1, b["sr_number"]), (0, 2, 0, b["sr_number"]),
                   (0, 2, 1, c["sr_number"]), (1, 0, 0, c["sr_number"])]
    page_ids = {r["page_offset"]: r["page_id"] for r in recs if r["pull_id"] == 1}
    assert page_ids == {0: 7}


@pytest.mark.parametrize("rows", [
    [(0, 0, 200, json.dumps([_rec(1)]))],                                     # no empty page
    [(0, 0, 200, json.dumps([_rec(1)])), (0, 4, 200, "[]")],                  # offset 2 missing
    [(0, 0, 500, "{}"), (0, 2, 200, "[]")],                                   # offset 0 never usable
])
def test_incomplete_pull_fails(spark, tiny, rows):
    with pytest.raises(feed.IncompletePullError):
        feed.parse_feed_records(_pages(spark, rows), _specs(spark, tiny)).collect()


def test_quarantine_reasons(spark, tiny):
    full = _rec(1)
    narrow = {k: v for k, v in _rec(2).items() if k not in ("sr_location_street_number", "sr_location_council_district")}
    missing = dict(_rec(3), extra_a="x", extra_b="y")
    del missing["sr_location_map_tile"]
    both = {k: v for k, v in narrow.items() if k != "sr_location"}
    rows = [(0, 0, 200, json.dumps([full, narrow, missing, both])), (0, 2, 200, "[]")]
    specs = _specs(spark, tiny)
    recs = feed.feed_records(_pages(spark, rows), specs)
    q = {r["request_id"]: (r["reason"], r["missing_fields"], r["key_count"]) for r in conform.quarantined(recs, specs).collect()}
    assert q == {narrow["sr_number"]: ("narrow", [], 19), missing["sr_number"]: ("missing", ["sr_location_map_tile"], 22),
                 both["sr_number"]: ("both", ["sr_location"], 18)}
