"""Learned models on later rows they haven't seen; all readings are made up for the test."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from airtrail.plans import queries as Q
from airtrail.plans.learned import flag_likelihoods, next_hour_forecast, profile_clusters

START = datetime(2012, 3, 1)
READINGS = "site string, cams string, param_id string, reading_ts timestamp_ntz, value string, flag string"
HOURLY = "site string, hour_ts timestamp_ntz, o3 double, no2 double, co double"


def test_later_faults_get_a_high_flag_likelihood(spark):
    draw, rows = random.Random(3), []
    for cams in ("17", "18"):
        for i in range(1500):
            bad = draw.random() < 0.1
            value = draw.choice(["n/a", "-999", "450"]) if bad else f"{draw.gauss(30, 4):.1f}"
            rows.append(("8", cams, "1", START + timedelta(minutes=15 * i), value, draw.choice(['"MAL"', "QRE"]) if bad else '""'))
    got = flag_likelihoods(spark.createDataFrame(rows, READINGS)).collect()
    assert 740 <= len(got) <= 750 and min(r["reading_ts"] for r in got) > START + timedelta(minutes=15 * 1100)
    caught = [r["flag"] != '""' for r in got if r["likelihood"] > 0.5]
    assert sum(caught) / len(caught) > 0.95
    assert sum(caught) / sum(r["flag"] != '""' for r in got) > 0.95


@pytest.mark.parametrize("flag, share", [('""', 0.0), ("MAL", 1.0)])
def test_a_past_of_one_kind_gives_its_share(spark, flag, share):
    rows = [("8", "17", "1", START + timedelta(hours=i), None if i % 3 else "5", flag) for i in range(20)]
    got = flag_likelihoods(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == 5 and {r["likelihood"] for r in got} == {share}


def test_flag_features_are_worked_out_once(spark):
    rows = [("8", "17", "1", START + timedelta(hours=i), str(i % 5), "MAL" if i % 4 == 0 else '""') for i in range(40)]
    plan = flag_likelihoods(spark.createDataFrame(rows, READINGS))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def _ozone(i: int) -> float:
    return 30 + 15 * math.sin(i * math.pi / 12)


def test_forecasts_beat_the_last_value_on_later_hours(spark):
    draw = random.Random(4)
    rows = [(site, START + timedelta(hours=i), _ozone(i) + draw.gauss(0, 1), None if i % 7 == 0 else 10.0, None)
            for site in ("8", "26") for i in range(800) if i not in (700, 701)]
    got = next_hour_forecast(spark.createDataFrame(rows, HOURLY)).collect()
    error = [abs(r["forecast"] - r["mean"]) for r in got if r["mean"] is not None]
    assert sum(error) / len(error) < 1.5  # repeating the last value is off by 2.6 on average
    hours = {r["hour_ts"] for r in got if r["site"] == "8"}
    assert START + timedelta(hours=800) in hours and START + timedelta(hours=701) not in hours
    assert {r["hour_ts"] for r in got if r["mean"] is None} == {START + timedelta(hours=h) for h in (700, 800)}


def test_sites_cluster_by_shape_and_not_by_level(spark):
    rows = [(f"{peak}-{level}", h, level + level / 4 * math.cos((h - peak) * math.pi / 12))
            for peak in (3, 9, 15, 21) for level in (10.0, 40.0, 80.0) for h in range(24) if (peak, level, h) != (3, 10.0, 9)]
    profile = spark.createDataFrame(rows, "site string, hour_of_day int, mean double")
    got = {r["site"]: r for r in profile_clusters(profile).collect()}
    assert {s: (r["cluster"], r["peak_hour"]) for s, r in got.items()} == {
        f"{peak}-{level}": (n, peak) for n, peak in enumerate((3, 9, 15, 21)) for level in (10.0, 40.0, 80.0)}
    assert all(r["distance"] < 1 for r in got.values())


def test_no_rows(spark):
    assert flag_likelihoods(spark.createDataFrame([], READINGS)).count() == 0
    assert next_hour_forecast(spark.createDataFrame([], HOURLY)).count() == 0
    assert profile_clusters(spark.createDataFrame([], "site string, hour_of_day int, mean double")).count() == 0


def test_over_the_test_tables(spark, sf001):
    forecast = Q.next_hour_ozone_forecast(spark, sf001)
    assert forecast.where("forecast IS NULL").count() == 0 and forecast.count() > 0
    flags = Q.flag_prediction_model(spark, sf001).selectExpr(
        "likelihood > 0.5 AS likely", r"regexp_replace(flag, '[\"\\s]', '') <> '' AS flagged").groupBy("likely", "flagged").count()
    counts = {(r["likely"], r["flagged"]): r["count"] for r in flags.collect()}
    assert counts[True, True] > 9 * counts.get((True, False), 0)
    clusters = Q.site_clustering_by_profile(spark, sf001).collect()
    assert len({r["site"] for r in clusters}) == len(clusters) and {r["cluster"] for r in clusters} == {0, 1, 2, 3}
