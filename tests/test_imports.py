"""Reruns, newest imports, odd values and late or future-dated lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airtrail.functions.text import is_decimal
from airtrail.functions.time import clock_minute, valid_clock_minute
from airtrail.plans import imports as I
from airtrail.plans import jobs as J
from airtrail.schema import LINES_SCHEMA

NOW = dt.datetime(2011, 2, 3, 12)


def _line(hour: int, value: str = "20.4", year: int = 2011) -> str:
    return f'{year},2,3,{hour},5,12,1,"o3",8,17,{value},""'


def _land(spark, path: str, lines: list[str], file: str = "a.csv", mode: str = "overwrite") -> str:
    rows = [(file, i + 1, line, NOW) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode(mode).parquet(path)
    return path


def test_a_rerun_replaces_its_batch_even_without_rows(spark, scratch):
    table, bad = f"{scratch}/rerun/table", f"{scratch}/rerun/bad"
    I.import_reading_files(spark, _land(spark, f"{scratch}/rerun/1", [_line(1), "short"]), table, "b1", 2, bad)
    I.import_reading_files(spark, _land(spark, f"{scratch}/rerun/2", [_line(1)]), table, "b1", 2, bad)
    assert spark.read.parquet(bad).count() == 0 and spark.read.parquet(table).count() == 1
    I.import_reading_files(spark, _land(spark, f"{scratch}/rerun/3", ["short"]), table, "b1", 2, bad)
    assert spark.read.parquet(bad).count() == 1 and spark.read.parquet(table).count() == 0


def test_the_import_written_last_is_read(spark, scratch):
    table = f"{scratch}/newest/table"
    for batch, value in (("b9", "1.0"), ("b10", "2.0")):
        I.import_reading_files(spark, _land(spark, f"{scratch}/newest/{batch}", [_line(1, value)]), table, batch, 1)
    assert [r["value"] for r in J.stored_readings(spark, table).collect()] == ["2.0"]


def test_a_carriage_return_is_part_of_its_field(spark):
    row = spark.range(1).select(
        is_decimal(F.lit("20.4\r")).alias("value"), is_decimal(F.lit("20.4\n")).alias("newline"),
        *[valid_clock_minute(*map(F.lit, parts)).alias(name) for name, parts in (
            ("hour", ("2011", "2", "3", "9\r", "5")), ("far", ("2101", "2", "3", "9", "5")))],
        clock_minute(*map(F.lit, ("2101", "2", "3", "9", "5"))).alias("ts")).first()
    assert tuple(row) == (False, False, False, False, dt.datetime(2101, 2, 3, 9, 5))
