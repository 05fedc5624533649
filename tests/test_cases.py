"""Hand-derived cases: filters, window edges, gaps, calendar, keys, cells, errors.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from airtrail.operators.reshape import from_cells, row_key_of, to_cells
from airtrail.operators.series import rolling_mean
from airtrail.operators.timeaxis import from_hour_ordinal, with_hour_ordinal, with_report_label
from airtrail.plans import hourly as H
from airtrail.schema import HOURLY_SCHEMA, LINES_SCHEMA
from airtrail.sources.lines import quarantined_lines, split_readings

# Made-up reading lines: kept, duplicate, 13-field, negative, then rejected ones.
C1_LINES = [
    '2011,2,3,9,0,12,1,"o3",8,8,10.0,""',
    '2011,2,3,9,5,12,1,"o3",8,8,20.0,""',
    '2011,2,3,9,5,12,1,"o3",8,8,20.0,""',
    '2011,2,3,9,10,7,1,"o3",8,99,50.0,"",extra',
    '2011,2,3,9,0,12,1,"o3",1001,1001,-1.5,""',
    '2011,2,3,9,15,12,1,"o3",8,8,oops,"BAD"',
    '2011,2,3,9,20,12,1,"o3",8,8,900.0,',
    '2011,2,3,9,25,12,2,"co",8,8,900.0,""',
    '2011,2,3,9,30,12,1,o3,8,8,900.0,""',
    '2011,2,3,9,35,12,1,,8,8,900.0,""',
    '2011,2,3,9,40,12,1,"o3",2,2,900.0,""',
    '2011,2,3,9,45,12,1,"o3",08,8,900.0,""',
]
LANDED = dt.datetime(2011, 2, 4, 1, 0)


def lines_df(spark, texts, source="landing/test.csv"):
    rows = [(source, i + 1, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def hourly_df(spark, site, start, means):
    rows = [(site, start + dt.timedelta(hours=i), float(m)) for i, m in enumerate(means)
            if m is not None]
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def test_filters_and_hourly_mean(spark):
    readings = split_readings(lines_df(spark, C1_LINES))
    got = sorted(H.hourly_report(readings).collect())
    hour = dt.datetime(2011, 2, 3, 9)
    assert got == [Row(site="1001", hour_ts=hour, mean=-1.5), Row(site="8", hour_ts=hour, mean=25.0)]


def test_bad_value_of_accepted_reading_fails(spark):
    bad = ['2011,2,3,9,0,12,1,"o3",8,8,oops,""']
    with pytest.raises(PySparkException):
        H.hourly_report(split_readings(lines_df(spark, bad))).collect()


@pytest.mark.parametrize("text", ['2011,13,3,9,0,12,1,"o3",8,8,1.0,""',
                                  '2011,2,3,24,0,12,1,"o3",8,8,1.0,""',
                                  '2011,x,3,9,0,12,1,"o3",8,8,1.0,""'])
def test_impossible_date_of_accepted_reading_fails(spark, text):
    with pytest.raises(PySparkException):
        H.hourly_report(split_readings(lines_df(spark, [text]))).collect()


def test_zero_padded_date_parts_pool(spark):
    texts = ['2011,2,3,9,0,12,1,"o3",8,8,10.0,""', '2011,02,03,09,0,12,1,"o3",8,8,30.0,""']
    got = H.hourly_report(split_readings(lines_df(spark, texts))).collect()
    assert got == [Row(site="8", hour_ts=dt.datetime(2011, 2, 3, 9), mean=20.0)]


def _window_table(spark, means):
    hourly = hourly_df(spark, "8", dt.datetime(2011, 2, 3, 9), means)
    rolled = rolling_mean(hourly).collect()
    return {r.label_ts.hour: (r.n_hours, r.mean) for r in rolled}


def test_window_edges(spark):
    table = _window_table(spark, [10, 20, 30, 40, 50, 60, 70, 80, 90, 100])
    assert sorted(table) == list(range(0, 18))
    assert [table[h][0] for h in range(18)] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    assert table[8][1] == pytest.approx(50.0)
    assert table[9][1] == pytest.approx(60.0)
    assert all(table[h][1] is None for h in range(18) if h not in (8, 9))


def test_window_gap(spark):
    table = _window_table(spark, [10, 20, 30, 40, None, 60, 70, 80, 90, 100])
    assert [table[h][0] for h in range(18)] == [1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 7, 6, 5, 5, 4, 3, 2, 1]
    assert all(v[1] is None for v in table.values())


def test_window_law_and_crossing_midnight(spark):
    hourly = hourly_df(spark, "8", dt.datetime(2011, 12, 31, 20), [1.0] * 12)
    rolled = rolling_mean(hourly)
    assert rolled.agg(F.sum("n_hours")).first()[0] == 9 * 12
    labels = {r.label_ts: r.mean for r in rolled.collect() if r.mean is not None}
    assert labels[dt.datetime(2011, 12, 31, 22)] == pytest.approx(1.0)


def test_eight_hour_average_is_first_hour_labelled(spark):
    hourly = hourly_df(spark, "8", dt.datetime(2011, 2, 3, 0), [float(i) for i in range(8)])
    got = {r.label_ts: (r.n_hours, r.mean) for r in H.eight_hour_means(hourly).collect()}
    assert got[dt.datetime(2011, 2, 3, 0)] == (8, pytest.approx(3.5))
    assert len(got) == 8 + 7


CALENDAR = [
    (dt.datetime(2010, 12, 29, 23), -25, -25, "2010/12/29-23:00:00"),
    (dt.datetime(2010, 12, 30, 23), -1, -1, "2010/12/30-23:00:00"),
    (dt.datetime(2010, 12, 31, 23), 23, 23, "2010/12/31-23:00:00"),
    (dt.datetime(2011, 1, 1, 0), 24, 24, "2011/1/1-0:00:00"),
    (dt.datetime(2011, 1, 31, 23), 767, 767, "2011/1/31-23:00:00"),
    (dt.datetime(2011, 2, 3, 9), 825, 825, "2011/2/3-9:00:00"),
    (dt.datetime(2011, 3, 13, 2), 1730, 1730, "2011/3/13-2:00:00"),
    (dt.datetime(2011, 12, 31, 23), 8783, 8783, "2011/12/31-23:00:00"),
    (dt.datetime(2012, 2, 29, 0), 10200, 10200, "2012/2/29-0:00:00"),
    (dt.datetime(2012, 3, 1, 0), 10224, 10200, "2012/3/1-0:00:00"),
    (dt.datetime(2013, 1, 1, 0), 17568, 17544, "2013/1/1-0:00:00"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_calendar(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR], "label_ts timestamp_ntz")
        df = with_hour_ordinal(df, "label_ts", "gregorian", "ordinal")
        df = with_hour_ordinal(df, "label_ts", "noleap", "noleap")
        df = with_report_label(from_hour_ordinal(df, "ordinal", "gregorian", "back"), "label_ts")
        got = sorted((r.label_ts, r.ordinal, r.noleap, r.label, r.back) for r in df.collect())
        assert got == sorted((c[0], c[1], c[2], c[3], c[0]) for c in CALENDAR)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_noleap_ordinal_inverts_except_leap_day(spark):
    hours = [dt.datetime(2011, 1, 1) + dt.timedelta(hours=7 * i) for i in range(3000)]
    df = spark.createDataFrame([(h,) for h in hours], "hour_ts timestamp_ntz")
    back = from_hour_ordinal(with_hour_ordinal(df, "hour_ts", "noleap"), "ordinal", "noleap")
    bad = [r for r in back.collect() if r.label_ts != r.hour_ts
           and not (r.hour_ts.month == 2 and r.hour_ts.day == 29)]
    assert bad == []


def test_row_key_layout(spark):
    r = split_readings(lines_df(spark, C1_LINES[:1]))
    keys = r.select(row_key_of(F.lit("0007")).alias("k"), row_key_of(F.lit("10000")).alias("k2")).first()
    assert keys.k == "00072011/2/3-9:0-12-1-8-8"
    assert keys.k2 == "100002011/2/3-9:0-12-1-8-8"


def _cells(spark, changes=None, extra=()):
    r = split_readings(lines_df(spark, C1_LINES[:1])).withColumn("row_key", F.lit("k1"))
    cells = [c.asDict() for c in to_cells(r, 100).collect()]
    assert len(cells) == 12
    out = []
    for c in cells:
        key = (c["family"], c["qualifier"])
        if changes and key in changes:
            if changes[key] is None:
                continue
            c = {**c, **changes[key]}
        out.append(c)
    out += list(extra)
    return spark.createDataFrame(out, "row_key string, family string, qualifier string, "
                                      "version bigint, value string")


@pytest.mark.parametrize("changes,extra,expected", [
    ({("data", "flag"): None}, (), 10.0),
    ({("data", "param_name"): None}, (), 10.0),
    ({("data", "flag"): {"value": ""}}, (), None),
    ({("location", "site"): None}, (), None),
    ({("location", "site"): {"family": "data"}}, (), None),
    ({}, ({"row_key": "k1", "family": "data", "qualifier": "value", "version": 200,
           "value": "30.0"},), 30.0),
])
def test_sparse_and_versioned_cells(spark, changes, extra, expected):
    hourly = H.hourly_report(from_cells(_cells(spark, changes, extra))).collect()
    if expected is None:
        assert hourly == []
    else:
        assert [r.mean for r in hourly] == [expected]


def test_missing_value_cell_fails(spark):
    cells = _cells(spark, {("data", "value"): None})
    with pytest.raises(PySparkException):
        H.hourly_report(from_cells(cells)).collect()


def test_cells_round_trip(spark):
    r = split_readings(lines_df(spark, C1_LINES)).withColumn(
        "row_key", F.concat(F.lit("k"), F.col("line_no").cast("string")))
    back = from_cells(to_cells(r, 5)).drop("version_ms")
    cols = back.columns
    assert sorted(back.collect()) == sorted(r.select(*cols).collect())


def test_short_lines_are_quarantined_and_header_kept(spark):
    texts = ["", "2011,2,3", "year,month,day,hour,minute,region,param_id,param_name,site,cams,value,flag",
             C1_LINES[0]]
    lines = lines_df(spark, texts)
    q = sorted((r.line_no, r.n_fields) for r in quarantined_lines(lines).collect())
    assert q == [(1, 1), (2, 3)]
    assert split_readings(lines).count() == 2
    assert H.hourly_report(split_readings(lines)).count() == 1


LEGACY = [(-25, "2010/12/30--1:00:00"), (-1, "2011/0/0--1:00:00"), (23, "2011/0/0-23:00:00"),
          (24, "2011/1/-30-0:00:00"), (767, "2011/1/0-23:00:00"), (825, "2011/2/3-9:00:00"),
          (1730, "2011/3/13-2:00:00"), (8783, "2011/12/31-23:00:00"),
          (10200, "2012/3/1-0:00:00"), (17544, "2012/0/366-0:00:00")]


def test_legacy_labels(spark):
    from airtrail.operators.timeaxis import legacy_label
    df = spark.createDataFrame([(o,) for o, _ in LEGACY], "noleap_ordinal bigint")
    got = [(r.noleap_ordinal, r.l) for r in df.select("noleap_ordinal", legacy_label().alias("l")).collect()]
    assert sorted(got) == sorted(LEGACY)



def test_legacy_rolling_report_pools_leap_day(spark):
    start = dt.datetime(2012, 2, 28, 12)
    hours = [start + dt.timedelta(hours=i) for i in range(48)]
    means = [float(i % 13) for i in range(48)]
    df = spark.createDataFrame([("8", h, m) for h, m in zip(hours, means)], HOURLY_SCHEMA)
    got = {r.label_ordinal: (r.n_hours, r.mean) for r in H.legacy_rolling_report(df).collect()}

    def ordinal(h):
        before = (dt.date(2011, h.month, 1) - dt.date(2011, 1, 1)).days
        return ((h.year - 2011) * 365 + before + h.day) * 24 + h.hour
    want = {}
    for h, m in zip(hours, means):
        for k in range(1, 10):
            n, s = want.get(ordinal(h) - k, (0, 0.0))
            want[ordinal(h) - k] = (n + 1, s + m)
    assert got.keys() == want.keys()
    for o, (n, s) in want.items():
        assert got[o][0] == n
        assert got[o][1] == (pytest.approx(s / 9) if n == 9 else None)
    assert any(n > 9 for n, _ in got.values())


def _legacy_label_python(o: int) -> str:
    """The old-report rule in plain Python: truncating division and remainder,
    2010/2012 year shifts, 365-day months, month 0 outside 1..365, January
    printed 31 days back."""
    hour = int(math.fmod(o, 24))
    d = int(o / 24)
    year = 2011
    if d < 0:
        year, d = 2010, d + 365
    elif d > 365:
        year, d = 2012, d - 365
    month = 0
    if 1 <= d <= 365:
        month = (dt.date(2011, 1, 1) + dt.timedelta(days=d - 1)).month
    if month == 0:
        day = d
    elif month == 1:
        day = d - 31
    else:
        day = d - (dt.date(2011, month, 1) - dt.date(2011, 1, 1)).days
    return f"{year}/{month}/{day}-{hour}:00:00"


def test_legacy_labels_match_rule_on_random_ordinals(spark):
    from airtrail.operators.timeaxis import legacy_label
    rng = random.Random(5)
    ords = [rng.randint(-9000, 26000) for _ in range(5000)] + [0, -24, 8760, 8784, 17520]
    df = spark.createDataFrame([(o,) for o in ords], "noleap_ordinal bigint")
    got = {r.noleap_ordinal: r.l for r in df.select("noleap_ordinal", legacy_label().alias("l")).collect()}
    assert all(got[o] == _legacy_label_python(o) for o in ords)
