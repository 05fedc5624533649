"""Tab-separated text outputs of the hourly and rolling jobs.

Hourly lines are `site TAB year-month-day-hour TAB mean`; report lines are
`site TAB year/month/day-hour:00:00 TAB mean`, with `NA` for an incomplete
window.  Means are written in Java's shortest round-trip decimal form, so
reading the hourly text back gives exactly the same doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrail.functions.text import decimal_value
from airtrail.functions.time import clock_hour, hour_label, hourly_time_key

_HOURLY_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def hourly_lines(hourly: DataFrame) -> DataFrame:
    """Hourly rows as text lines, ordered by site text, then time."""
    return hourly.orderBy("site", "hour_ts").select(
        F.concat_ws("\t", "site", hourly_time_key("hour_ts"), F.col("mean").cast("string"))
        .alias("value"))


def write_hourly(hourly: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write hourly means as tab-separated text, no header, sorted."""
    hourly_lines(hourly).write.mode(mode).text(path)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly text back into (site, hour_ts, mean).

    A line with other than three fields, or an unreadable time or mean, fails
    the job instead of being skipped.
    """
    raw = spark.read.schema(_HOURLY_TEXT_SCHEMA).text(path)
    parts = F.split("value", "\t", -1)
    time_parts = F.split(F.get(parts, 1), "-", -1)
    bad_line = F.raise_error(F.concat(F.lit("malformed hourly line: "), F.col("value")))
    checked = raw.select(
        F.when(F.size(parts) == 3, parts).otherwise(bad_line).alias("p"),
    ).select(
        F.get("p", 0).alias("site"),
        F.split(F.get("p", 1), "-", -1).alias("t"),
        F.get("p", 2).alias("m"),
    )
    bad_time = F.raise_error(F.lit("malformed hourly time key"))
    return checked.select(
        "site",
        F.when(F.size("t") == 4,
               clock_hour(F.get("t", 0), F.get("t", 1), F.get("t", 2), F.get("t", 3)))
        .otherwise(bad_time).alias("hour_ts"),
        decimal_value("m", "hourly mean").alias("mean"),
    )


def report_lines(rolling: DataFrame, na: str = "NA") -> DataFrame:
    """Report rows as text lines, ordered by site text, then label time."""
    return rolling.orderBy("site", "label_ts").select(
        F.concat_ws("\t", "site", hour_label("label_ts"),
                    F.coalesce(F.col("mean").cast("string"), F.lit(na))).alias("value"))


def write_report(rolling: DataFrame, path: str, na: str = "NA", mode: str = "overwrite") -> None:
    """Write the rolling report as tab-separated text; null means print as `na`."""
    report_lines(rolling, na).write.mode(mode).text(path)
