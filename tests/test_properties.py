"""Hourly and rolling means against a plain-Python brute force on random lines.

The generated lines are made up for the test: they mix accepted and rejected
readings, repeated lines, zero-padded date parts, gaps, 29 February and a
year end, and are split over files and partitions in random ways.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from airtrail.operators.series import rolling_mean
from airtrail.plans import hourly as H
from airtrail.schema import LINES_SCHEMA
from airtrail.sources.lines import split_readings

START = dt.datetime(2012, 2, 27, 18)


def _random_lines(seed: int):
    rng = random.Random(seed)
    lines = []
    for _ in range(rng.randint(50, 400)):
        t = START + dt.timedelta(hours=rng.choice([*range(0, 30), *range(40, 60)]),
                                 minutes=rng.randint(0, 59))
        if rng.random() < 0.1:
            t = dt.datetime(2011, 12, 31, 20) + dt.timedelta(hours=rng.randint(0, 8))
        pad = rng.random() < 0.2
        parts = [str(t.year), f"{t.month:02d}" if pad else str(t.month),
                 f"{t.day:02d}" if pad else str(t.day), str(t.hour), str(t.minute)]
        site = rng.choice(["8", "48", "1001", "08", "2"])
        param = rng.choice(['"o3"'] * 6 + ['"co"', "o3"])
        flag = rng.choice(['""'] * 8 + ['"BAD"', '""\r'])
        value = f"{rng.randint(-5, 120)}.{rng.randint(0, 9)}"
        line = ",".join(parts + ["12", "1", param, site, "17", value, flag])
        lines.append(line)
        if rng.random() < 0.1:
            lines.append(line)
    return lines


def _brute(lines):
    sums = {}
    for line in lines:
        f = line.split(",")
        if f[7] != '"o3"' or f[11] != '""' or f[8] not in ("8", "48", "1001"):
            continue
        h = dt.datetime(int(f[0]), int(f[1]), int(f[2]), int(f[3]))
        s = sums.setdefault((f[8], h), [0.0, 0])
        s[0] += float(f[10])
        s[1] += 1
    hourly = {k: v[0] / v[1] for k, v in sums.items()}
    rolled = {}
    for (site, h), m in hourly.items():
        for k in range(1, 10):
            key = (site, h - dt.timedelta(hours=k))
            r = rolled.setdefault(key, [0, 0.0])
            r[0] += 1
            r[1] += m
    return hourly, {k: (n, s / 9 if n == 9 else None) for k, (n, s) in rolled.items()}


@pytest.mark.parametrize("seed", range(6))
def test_hourly_and_rolling_match_brute_force(spark, seed):
    lines = _random_lines(seed)
    rng = random.Random(seed)
    rows = [(f"f{rng.randint(0, 3)}", i + 1, t, dt.datetime(2012, 3, 5)) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, LINES_SCHEMA).repartition(rng.randint(1, 7))
    hourly = H.hourly_report(split_readings(df))
    got_h = {(r.site, r.hour_ts): r.mean for r in hourly.collect()}
    got_r = {(r.site, r.label_ts): (r.n_hours, r.mean) for r in rolling_mean(hourly).collect()}
    want_h, want_r = _brute(lines)
    assert got_h.keys() == want_h.keys()
    for k, v in want_h.items():
        assert got_h[k] == pytest.approx(v)
    assert got_r.keys() == want_r.keys()
    for k, (n, m) in want_r.items():
        assert got_r[k][0] == n
        assert (got_r[k][1] is None) == (m is None)
        if m is not None:
            assert got_r[k][1] == pytest.approx(m)


def _rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["rolling_ozone_report", "lines_to_rolling_report",
                                  "upsert_readings_by_natural_key"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    from airtrail.plans import queries as Q
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(_rounded(getattr(Q, name)(spark, sf001)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_rolling_hours_sum_to_nine_per_hourly_row(spark, sf001):
    from pyspark.sql import functions as F

    from airtrail.plans import queries as Q
    hourly = Q.hourly_ozone_means(spark, sf001).count()
    total = Q.rolling_ozone_report(spark, sf001).agg(F.sum("n_hours")).first()[0]
    assert total == 9 * hourly
    eight = Q.eight_hour_rolling_means(spark, sf001).agg(F.sum("n_hours")).first()[0]
    assert eight == 8 * hourly
