"""Hourly and report text: layout, ordering, exact round trip, malformed input.

The hourly rows and text lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from airtrail.schema import HOURLY_SCHEMA
from airtrail.sources.text_io import read_hourly, write_hourly, write_report


def _dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


ROWS = [("18", dt.datetime(2011, 2, 3, 10), 25.0), ("18", dt.datetime(2011, 2, 3, 2), 0.1 + 0.2),
        ("1001", dt.datetime(2012, 12, 31, 23), -1.5), ("8", dt.datetime(2011, 2, 3, 9), 1e7)]


def _text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_hourly_text_layout_order_and_round_trip(spark):
    path = f"{_dir()}/hourly"
    df = spark.createDataFrame(ROWS, HOURLY_SCHEMA)
    write_hourly(df, path)
    assert _text(spark, path) == [
        "1001\t2012-12-31-23\t-1.5", "18\t2011-2-3-2\t0.30000000000000004",
        "18\t2011-2-3-10\t25.0", "8\t2011-2-3-9\t1.0E7"]
    assert sorted(read_hourly(spark, path).collect()) == sorted(df.collect())


def test_report_text_prints_na(spark):
    path = f"{_dir()}/report"
    df = spark.createDataFrame(
        [("8", dt.datetime(2011, 2, 3, 8), 9, 50.0), ("8", dt.datetime(2011, 2, 3, 7), 8, None)],
        "site string, label_ts timestamp_ntz, n_hours long, mean double")
    write_report(df, path)
    assert _text(spark, path) == ["8\t2011/2/3-7:00:00\tNA", "8\t2011/2/3-8:00:00\t50.0"]


@pytest.mark.parametrize("line", ["8\t2011-2-3-9", "8\t2011-2-3\t1.0", "8\t2011-2-30-9\t1.0",
                                  "8\t2011-2-3-9\tabc", "8\t2011-2-3-9\t1.0\textra"])
def test_malformed_hourly_text_fails(spark, line):
    path = f"{_dir()}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.txt", "w") as fh:
        fh.write("8\t2011-2-3-8\t2.0\n" + line + "\n")
    with pytest.raises(PySparkException):
        read_hourly(spark, path).collect()
