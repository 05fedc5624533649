"""Corrections, the unified history and report revisions on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airtrail.plans.revisions import (
    apply_corrections, corrected_cells, report_revisions, retire_store, time_of, unified_history, version_of)
from airtrail.schema import CELLS_SCHEMA, FAMILY_OF, LINES_SCHEMA, READING_FIELDS

START = datetime(2012, 3, 1)


def _ms(ts: datetime) -> int:
    return round((ts - datetime(1970, 1, 1)).total_seconds() * 1000)


def _cells(key: str, hour: datetime, value: str, written: datetime, flag: str | None = '""', site: str = "8", cams: str = "17"):
    parts = dict(year=hour.year, month=hour.month, day=hour.day, hour=hour.hour, minute=0, region=12, param_id=1,
                 param_name='"o3"', site=site, cams=cams, value=value, flag=flag)
    return [(key, FAMILY_OF[n], n, _ms(written), str(parts[n])) for n in READING_FIELDS if parts[n] is not None]


def _line(hour: datetime, value: str, landed: datetime, flag: str = '""', file: str = "a.csv", no: int = 1, site: str = "8"):
    text = f'{hour.year},0{hour.month},{hour.day},{hour.hour},0,12,1,"o3",{site},17,{value},{flag}'
    return (file, no, text, landed)


@pytest.fixture(scope="module")
def store_and_lines(spark):
    cells = (_cells("k1", START, "20", START) + _cells("k2", START, "20", START)                      # stored twice
             + _cells("k3", START + timedelta(hours=1), "30", START + timedelta(days=9))               # newer than its line
             + _cells("k4", START + timedelta(hours=2), "40", START, flag=None)                        # no flag cell
             + _cells("k5", START + timedelta(hours=3), "50", START) + _cells("k6", START, "1", START, site="9"))
    lines = [_line(START, "21.5", START + timedelta(days=1), '""\r'),
             _line(START, "21", START + timedelta(days=1), no=0),
             _line(START + timedelta(hours=1), "31", START + timedelta(days=1), no=2),
             _line(START + timedelta(hours=2), "40", START + timedelta(days=1, microseconds=1999), '"M"', no=3),
             _line(START + timedelta(hours=3), "50", START + timedelta(days=1), no=4),
             _line(START + timedelta(hours=4), "60", START + timedelta(days=1), no=5),
             ("a.csv", 6, "2012,2,30,1,0,12,1,x,8,17,1,", START), ("a.csv", 7, "", START)]
    return spark.createDataFrame(cells, CELLS_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def test_corrections(store_and_lines):
    rows = sorted(tuple(r) for r in corrected_cells(*store_and_lines).collect())
    day = _ms(START + timedelta(days=1))
    assert rows == [("k1", "data", "value", day, "21.5", "20"), ("k2", "data", "value", day, "21.5", "20"),
                    ("k4", "data", "flag", day + 1, '"M"', None)]


def test_applied_corrections_leave_nothing_to_correct(spark, store_and_lines, scratch):
    cells, lines = store_and_lines
    store, landed = f"{scratch}/corrected-store", f"{scratch}/correcting-lines"
    cells.write.parquet(store)
    lines.write.parquet(landed)
    for _ in range(2):
        apply_corrections(spark, landed, store)
        assert spark.read.parquet(store).count() == cells.count() + 3
    assert corrected_cells(spark.read.parquet(store), lines).isEmpty()


def test_history_and_quarantine(spark, store_and_lines, scratch):
    cells, lines = store_and_lines
    got = {(r["site"], r["reading_ts"].hour): (r["value"], r["flag"], r["origin"], r["n_received"])
           for r in unified_history(cells, lines).collect()}
    assert got == {("8", 0): ("21.5", '""\r', "line", 4), ("8", 1): ("30", '""', "store", 2), ("8", 2): ("40", '"M"', "line", 2),
                   ("8", 3): ("50", '""', "line", 2), ("8", 4): ("60", '""', "line", 1), ("9", 0): ("1", '""', "store", 1)}
    base = f"{scratch}/retired"
    broken = spark.createDataFrame([c for c in _cells("k7", START, "1", START) if c[2] != "cams"], CELLS_SCHEMA)
    cells.union(broken).write.parquet(f"{base}/store")
    lines.write.parquet(f"{base}/lines")
    retire_store(spark, f"{base}/lines", f"{base}/store", f"{base}/history", f"{base}/quarantine", 2)
    assert spark.read.parquet(f"{base}/history").count() == len(got)
    assert [r["line_no"] for r in spark.read.parquet(f"{base}/quarantine/lines").sort("line_no").collect()] == [6, 7]
    assert [r["row_key"] for r in spark.read.parquet(f"{base}/quarantine/store").collect()] == ["k7"]


def test_a_line_beats_a_store_reading_known_at_the_same_time(spark):
    cells = spark.createDataFrame(_cells("k", START, "1", START), CELLS_SCHEMA)
    lines = spark.createDataFrame([_line(START, "2", START)], LINES_SCHEMA)
    assert unified_history(cells, lines).first()["value"] == "2"


def test_report_revisions(spark):
    published, later = START + timedelta(days=2), START + timedelta(days=3)
    cells = [c for h in range(9) for c in _cells(f"k{h}", START + timedelta(hours=h), "10", START)]
    cells += [("k8", "data", "value", _ms(later), "19")]                             # a corrected value
    cells += _cells("k9", START + timedelta(hours=9), "10", later)                    # a reading that came late
    df = spark.createDataFrame(cells, CELLS_SCHEMA)
    got = {r["label_ts"]: tuple(r)[2:] for r in report_revisions(df, published).collect()}
    assert got == {START - timedelta(hours=1): (9, 9, 10.0, 11.0), START: (8, 9, None, 11.0)}
    assert report_revisions(df, later).isEmpty()
    flagged = df.union(spark.createDataFrame([("k0", "data", "flag", _ms(later), '"M"')], CELLS_SCHEMA))
    lost = report_revisions(flagged, published).where(F.col("label_ts") == START - timedelta(hours=1)).first()
    assert tuple(lost)[2:] == (9, 8, 10.0, None)


def test_versions_are_whole_milliseconds(spark):
    row = spark.range(1).select(version_of(F.lit(START + timedelta(microseconds=1999)).cast("timestamp_ntz")).alias("v")).select(
        "v", time_of(F.col("v")).alias("t")).first()
    assert row["v"] == _ms(START) + 1 and row["t"] == START + timedelta(milliseconds=1)
