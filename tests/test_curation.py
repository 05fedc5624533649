"""Curated tables, reading histories and odd readings on rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from airtrail.plans.curation import (
    analysis_ready, merged_history, reading_key, rekey_store, rekeyed_cells, update_history, validity_history)
from airtrail.plans.monitoring import anomaly_scores
from airtrail.schema import CELLS_SCHEMA, LINES_SCHEMA

START = datetime(2012, 3, 1)
DAY = timedelta(days=1)


def _line(no: int, landed: datetime, value: str, flag: str = '""', site: str = "8", hour: int = 0):
    return (f"{landed:%m%d}.csv", no, f'2012,3,1,{hour},0,12,1,"o3",{site},17,{value},{flag}', landed)


def test_one_spelling_of_sites_and_flags(spark):
    lines = [_line(1, START, "5", site=" 08"), _line(2, START, "6", '""\r'), _line(3, START, "n/a", hour=1),
             _line(4, START, "7", '"MAL"\r', hour=2), _line(5, START, "7", "", hour=3)]
    units = spark.createDataFrame([("1", "Ozone", "ppb")], "param_id string, description string, units string")
    got = sorted(tuple(r)[3:] for r in analysis_ready(spark.createDataFrame(lines, LINES_SCHEMA), units).collect())
    at = [START + timedelta(hours=h) for h in range(4)]
    assert got == [(at[0], "Ozone", "ppb", 6.0, None, True), (at[1], "Ozone", "ppb", None, None, False),
                   (at[2], "Ozone", "ppb", 7.0, "MAL", False), (at[3], "Ozone", "ppb", 7.0, "", False)]


def test_a_history_built_file_by_file_equals_one_built_at_once(spark, scratch):
    draw = random.Random(3)
    days = [[_line(no, START + DAY * d, draw.choice("12"), hour=draw.randrange(6)) for no in range(8)] for d in range(6)]
    frames = [spark.createDataFrame(rows, LINES_SCHEMA) for rows in days]
    whole = validity_history(spark.createDataFrame(sum(days, []), LINES_SCHEMA))
    want = sorted(map(str, whole.collect()))
    assert len(want) > 12
    early = validity_history(frames[0].union(frames[1]).union(frames[2]))
    late = merged_history(early, frames[3].union(frames[4]).union(frames[5]))
    assert sorted(map(str, late.collect())) == want
    table = f"{scratch}/history"
    for d, frame in enumerate(frames):
        frame.write.parquet(f"{scratch}/landed-{d}")
        update_history(spark, f"{scratch}/landed-{d}", table, 2)
    update_history(spark, f"{scratch}/landed-2", table, 2)  # again: changes nothing
    assert sorted(map(str, spark.read.parquet(table).select(whole.columns).collect())) == want


def test_a_history_sorts_the_lines_once(spark):
    lines = spark.createDataFrame([_line(1, START, "5")], LINES_SCHEMA)
    plan = validity_history(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_versions_of_odd_landings(spark):
    """A line without a landing time comes before all others; lines of one moment count as one."""
    def untimed(no: int, value: str, hour: int):
        return (*_line(no, START, value, hour=hour)[:3], None)

    lines = [untimed(1, "5", 0), _line(2, START, "5"), _line(2, START, "5"), _line(3, START + DAY, "6"), _line(4, START + DAY, "5"),
             _line(5, START + DAY * 2, "7"), _line(6, START + DAY * 3, "5"), untimed(7, "1", 1), _line(8, START, "2", hour=1)]
    got = validity_history(spark.createDataFrame(lines, LINES_SCHEMA)).orderBy("reading_ts", "valid_from").collect()
    assert [(r["reading_ts"].hour, r["value"], r["valid_from"], r["valid_to"], r["confirmed_at"]) for r in got] == [
        (0, "5", START, START + DAY * 2, START + DAY), (0, "7", START + DAY * 2, START + DAY * 3, START + DAY * 2),
        (0, "5", START + DAY * 3, None, START + DAY * 3), (1, "1", None, START, None), (1, "2", START, None, START)]


def test_keys_without_salt(spark, scratch):
    keys = {"100002011/2/3-9:5-12-1-8-17": "2011/2/3-9:5-12-1-8-17", "00072011/2/3-9:5-12-1-8-17": "2011/2/3-9:5-12-1-8-17",
            "abc": "abc", "11/2": "11/2", "2011/2/3": "2011/2/3"}
    cells = spark.createDataFrame([(k, "data", "value", 1, str(i)) for i, k in enumerate(keys)], CELLS_SCHEMA)
    assert {r["row_key"]: r["k"] for r in cells.select("row_key", reading_key("row_key").alias("k")).collect()} == keys
    once = rekeyed_cells(cells)
    assert {r["reading_key"]: r["value"] for r in once.collect()} == {
        "2011/2/3-9:5-12-1-8-17": "1", "abc": "2", "11/2": "3", "2011/2/3": "4"}
    assert sorted(rekeyed_cells(once.withColumnRenamed("reading_key", "row_key")).collect()) == sorted(once.collect())
    cells.write.parquet(f"{scratch}/salted")
    rekey_store(spark, f"{scratch}/salted", f"{scratch}/rekeyed", 2)
    assert sorted(rekeyed_cells(spark.read.parquet(f"{scratch}/rekeyed")).collect()) == sorted(once.collect())


def test_faults_stand_out_from_an_analyzers_day(spark):
    draw, rows = random.Random(7), []
    for i in range(24 * 60):
        at = START + timedelta(hours=i)
        rows.append(("8", "17", "1", at, f"{20 + 2 * at.hour + draw.gauss(0, 1):.2f}", '""'))
    night, noon = 24 * 30 + 1, 24 * 40 + 12
    rows[night] = (*rows[night][:4], "44", '""')  # usual at noon, not at night
    rows[noon] = (*rows[noon][:4], "-99", '"M"')
    rows += [("9", "18", "1", START, "5", '"M"'), ("9", "19", "1", START, "5", '""'), ("9", "19", "1", START + DAY, "x", '""')]
    scores = anomaly_scores(spark.createDataFrame(
        rows, "site string, cams string, param_id string, reading_ts timestamp_ntz, value string, flag string"))
    got = {(r["cams"], r["reading_ts"]): r["score"] for r in scores.collect()}
    assert len(got) == 24 * 60 + 2 and got["18", START] is None and got["19", START] == 0
    del got["18", START]
    top = sorted(got, key=got.get, reverse=True)[:2]
    assert {t[1] for t in top} == {rows[night][3], rows[noon][3]} and min(got[t] for t in top) > 8
    assert scores.where(F.col("score") > 6).count() == 2
