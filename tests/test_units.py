"""Stage transform rules on small rows built here, including odd values, and lookup paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cityline import schemas
from cityline.functions import lookups, parsing
from cityline.operators import clean
from cityline.operators.stage import FIXED, Lookups, StageOptions, transform

# A made-up code map in the shape of the real one.
CODE_MAP = [
    ("city", "Varrow, Vr", "Varrow"), ("city", "V", "Varrow"), ("city", "Kessel County", "Varrow"),
    ("city", "Village Of Pell", "Pell"),
    ("status", "Resolved", "Closed"), ("status", "Duplicate (closed)", "Duplicate"),
    ("status", "Closed -Incomplete Information", "Closed -Incomplete"), ("status", "New", "Open"),
    ("channel", "Phone", "phone"), ("channel", "Voice Portal", "phone"), ("channel", "Web", "web"),
]


def _row(**over):
    base = dict(request_id="SR-1", status_desc="Closed", type_desc="Pothole Repair", method_received_desc="Phone",
                created_date=dt.datetime(2024, 1, 15, 10, 0), status_date=dt.datetime(2024, 1, 17, 9, 0),
                updated_date=dt.datetime(2024, 1, 18), location_county="KESSEL", location_city="VARROW",
                location_zip_code="47701", location_x=1.0, location_y=2.0, location_lat=35.2, location_long=-101.8)
    base.update(over)
    return base


def _stage(spark, rows, options=StageOptions(), max_inline=lookups.MAX_INLINE_ENTRIES):
    raw = spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_SCHEMA)
    cm = spark.createDataFrame(CODE_MAP, schemas.CODE_MAP_SCHEMA)
    maps = lookups.load_lookups(cm, ["city", "status", "channel"], max_inline=max_inline)
    return transform(raw, Lookups(maps["city"], maps["status"], maps["channel"]), options).collect()


@pytest.mark.parametrize("max_inline", [10_000, 0], ids=["inline-map", "join"])
def test_city_status_channel_rules(spark, max_inline):
    rows = _stage(spark, [
        _row(request_id="a", location_city="VARROW, VR"), _row(request_id="b", location_city="v"),
        _row(request_id="c", location_city="VILLAGE OF PELL"), _row(request_id="d", location_city="varrow,vr"),
        _row(request_id="e", location_city="var "), _row(request_id="f", location_county="Kessel County"),
        _row(request_id="g", location_county="KESSEL COUNTY"), _row(request_id="h", location_city="del-valle"),
        _row(request_id="i", status_desc="resolved"), _row(request_id="j", status_desc="Duplicate (closed)"),
        _row(request_id="k", status_desc="Closed -Incomplete Information"),
        _row(request_id="l", method_received_desc="Voice Portal"), _row(request_id="m", method_received_desc="phone"),
        _row(request_id="n", method_received_desc=""),
    ], max_inline=max_inline)
    by = {r["request_id"]: r for r in rows}
    assert by["a"]["location_city"] == "Varrow" and by["b"]["location_city"] == "Varrow"
    assert by["c"]["location_city"] == "Pell"
    assert by["d"]["location_city"] == "Varrow,vr" and by["e"]["location_city"] == "Var "
    assert by["f"]["location_county"] == "Varrow" and by["g"]["location_county"] == "KESSEL COUNTY"
    assert by["h"]["location_city"] == "Del-valle"
    assert by["i"]["status_desc"] == "resolved" and by["i"]["case_duration_days"] is None
    assert by["j"]["status_desc"] == "Duplicate" and by["j"]["case_duration_days"] is None
    assert by["k"]["status_desc"] == "Closed -Incomplete" and by["k"]["case_duration_days"] is None
    assert by["l"]["method_received"] == "phone" and by["m"]["method_received"] == "other"
    assert by["n"]["method_received"] == "other" and by["a"]["method_received"] == "phone"


def test_calendar_fields_and_durations(spark):
    rows = _stage(spark, [
        _row(request_id="jan", created_date=dt.datetime(2024, 1, 15), status_date=dt.datetime(2024, 1, 15)),
        _row(request_id="oct", created_date=dt.datetime(2024, 10, 15), status_date=dt.datetime(2024, 10, 15)),
        _row(request_id="midnight", created_date=dt.datetime(2024, 1, 1, 23, 59), status_date=dt.datetime(2024, 1, 2, 0, 1)),
        _row(request_id="leap", created_date=dt.datetime(2024, 2, 28), status_date=dt.datetime(2024, 3, 1)),
        _row(request_id="neg", created_date=dt.datetime(2024, 3, 2), status_date=dt.datetime(2024, 3, 1),
             status_desc="Resolved"),
    ])
    by = {r["request_id"]: r for r in rows}
    assert (by["jan"]["month_created"], by["jan"]["month"], by["jan"]["year"]) == ("20241", "January", 2024)
    assert (by["oct"]["month_created"], by["oct"]["month"]) == ("202410", "October")
    assert by["midnight"]["case_duration_days"] == 1 and by["leap"]["case_duration_days"] == 2
    assert by["neg"]["case_duration_days"] == -1 and by["neg"]["status_desc"] == "Closed"


def test_incomplete_rows_and_options(spark):
    rows = [_row(request_id="ok"), _row(request_id="ok"), _row(request_id="no-upd", updated_date=None),
            _row(request_id="nan-x", location_x=float("nan")), _row(request_id="empty", type_desc=""),
            _row(request_id="no-lat", location_lat=None), _row(request_id="kc", location_county="Kessel County")]
    default = _stage(spark, rows)
    assert sorted(r["request_id"] for r in default) == ["empty", "kc", "ok", "ok"]
    fixed = _stage(spark, rows, FIXED)
    assert sorted(r["request_id"] for r in fixed) == ["empty", "kc", "nan-x", "no-upd", "ok", "ok"]
    kc = [r for r in fixed if r["request_id"] == "kc"][0]
    assert kc["location_county"] == "Kessel County" and kc["month_created"] == "202401"


def test_null_columns_in_order(spark):
    raw = spark.createDataFrame([tuple(_row(status_desc=None, location_long=float("nan"))[c] for c in schemas.RAW_COLUMNS)],
                                schemas.RAW_SCHEMA)
    assert clean.incomplete_rows(raw).first()["null_columns"] == ["status_desc", "location_long"]


def test_lenient_and_strict_parsing(spark):
    df = spark.createDataFrame([("2024-01-02T03:04:05.678",), ("2024-01-02",), ("junk",), ("",), ("2024",),
                                ("2024-02-30",), (None,)], "t string")
    got = [r[0] for r in df.select(parsing.parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5, 678000) and got[1] == dt.datetime(2024, 1, 2)
    assert got[2:] == [None] * 5
    d = spark.createDataFrame([("1.5",), ("-2e3",), ("NaN",), ("n/a",), ("",), ("1.5d",), (" 1",), (None,)], "x string")
    vals = [r[0] for r in d.select(parsing.parse_double("x")).collect()]
    assert vals[:2] == [1.5, -2000.0] and vals[2] != vals[2] and vals[3:] == [None] * 5
    with pytest.raises(Exception):
        d.select(parsing.parse_double("x", strict=True)).collect()
    assert d.filter(F.col("x").isin("1.5", "NaN") | F.col("x").isNull()).select(
        parsing.parse_double("x", strict=True)).count() == 3


def test_version_history_across_hour_buckets(spark):
    from cityline.operators import versions
    times = [dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 20), dt.datetime(2024, 1, 1, 10, 50),
             dt.datetime(2024, 1, 1, 13, 0), dt.datetime(2024, 1, 3, 9, 0)]
    statuses = ["New", "Open", "Open", "Closed", "Open"]
    rows = [_row(request_id="R", updated_date=t, status_desc=s) for t, s in zip(times, statuses)]
    rows.append(rows[1])  # an identical copy counts once
    rows.append(_row(request_id="R", updated_date=None, status_desc="Gone"))  # no update time: not a version
    raw = spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_SCHEMA)
    feed = raw.limit(0).select(F.lit(None).cast("timestamp").alias("fetched_at"), *schemas.RAW_COLUMNS)
    hist = versions.version_history(raw, feed).orderBy("version_no").collect()
    assert [h["version_no"] for h in hist] == [1, 2, 3, 4, 5]
    assert [h["valid_from"] for h in hist] == times
    assert [h["valid_to"] for h in hist] == times[1:] + [None]
    assert [h["is_current"] for h in hist] == [False] * 4 + [True]
    trans = {(r["from_status"], r["to_status"]): r["transitions"]
             for r in versions.status_transitions(raw, feed).collect()}
    assert trans == {("New", "Open"): 1, ("Open", "Closed"): 1, ("Closed", "Open"): 1}


def test_stale_updates_across_fetch_hours(spark):
    from cityline.operators import versions
    raw = spark.createDataFrame([tuple(_row(request_id="R", updated_date=dt.datetime(2024, 1, 5))[c]
                                       for c in schemas.RAW_COLUMNS)], schemas.RAW_SCHEMA)
    t0 = dt.datetime(2024, 2, 1, 8, 0, tzinfo=dt.timezone.utc)
    feed_rows = [  # fetch time, page, record, updated
        (t0, 1, 0, dt.datetime(2024, 1, 10)),
        (t0 + dt.timedelta(hours=3), 2, 0, dt.datetime(2024, 1, 8)),      # older than the 01-10 version
        (t0 + dt.timedelta(hours=3), 2, 1, dt.datetime(2024, 1, 12)),
        (t0 + dt.timedelta(hours=3, minutes=5), 3, 0, dt.datetime(2024, 1, 11)),  # older than 01-12
        (t0 + dt.timedelta(days=1), 4, 0, dt.datetime(2024, 1, 4)),       # older than everything
    ]
    feed = spark.createDataFrame(
        [(f, p, i) + tuple(_row(request_id="R", updated_date=u)[c] for c in schemas.RAW_COLUMNS)
         for f, p, i, u in feed_rows],
        "fetched_at timestamp, page_id long, record_index int, " + ", ".join(
            f"{x.name} {x.dataType.simpleString()}" for x in schemas.RAW_SCHEMA))
    got = {(r["page_id"], r["record_index"]): (r["newest_seen"], r["lag_hours"])
           for r in versions.stale_updates(raw, feed).collect()}
    assert got == {(2, 0): (dt.datetime(2024, 1, 10), 48), (3, 0): (dt.datetime(2024, 1, 12), 24),
                   (4, 0): (dt.datetime(2024, 1, 12), 192)}
