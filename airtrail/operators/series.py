"""Hourly series per site: hourly means, forward rolling windows, gaps, runs.

The hourly table holds at most one row per key and clock hour, so its size
is bounded by the calendar rather than by the reading volume.  Operators that
need neighbouring hours use equi-joins on shifted hours where they can, and
window functions partitioned by the series key only over the hourly table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_mean(df: DataFrame, keys: Sequence[str] = ("site",), value: str = "value",
                ts: str = "hour_ts", with_count: bool = False) -> DataFrame:
    """Plain average of values per key and clock hour; empty hours give no row.

    Aggregation is partial on each map task before the shuffle, so a hot
    site costs no more than its number of distinct hours per task.  The means
    are always worked out, even if only hours are used later, so an unreadable
    value never passes unseen.
    """
    aggs = [F.avg(value).alias("mean")]
    if with_count:
        aggs.append(F.count(value).alias("n_readings"))
    return df.groupBy(*keys, ts).agg(*aggs).where(F.col("mean").isNotNull())


def rolling_mean(hourly: DataFrame, keys: Sequence[str] = ("site",), width: int = 9,
                 offset: int = 1, ts: str = "hour_ts", value: str = "mean") -> DataFrame:
    """Forward sliding mean with a completeness rule.

    For label hour T the window V holds the key's hourly rows from
    T+offset to T+offset+width-1.  A row is produced for every T whose
    window is not empty, including labels with no reading of their own;
    `n_hours` counts V and `mean` is sum(V)/width when V is complete, else
    null.  The defaults (9, 1) give the legacy "eight-hour" report: hours
    T+1 .. T+9.  `width=8, offset=0` gives the standard eight-hour average.

    Each hourly row feeds the `width` labels whose window holds it; a
    partial aggregate combines them per task before one shuffle on
    (key, label).  Only the hourly table is expanded, never the readings.
    """
    shifts = F.sequence(F.lit(offset), F.lit(offset + width - 1))
    fed = hourly.select(*keys, ts, value, F.explode(shifts).alias("k")).select(
        *keys, F.timestamp_add("HOUR", -F.col("k"), F.col(ts)).alias("label_ts"), value)
    agg = fed.groupBy(*keys, "label_ts").agg(
        F.count(value).alias("n_hours"), F.sum(value).alias("total"))
    return agg.select(
        *keys, "label_ts", "n_hours",
        F.when(F.col("n_hours") == width, F.col("total") / F.lit(float(width))).alias("mean"))


def shifted_pairs(hourly: DataFrame, keys: Sequence[str] = ("site",), ts: str = "hour_ts",
                  value: str = "mean", hours: int = 1) -> DataFrame:
    """Each hourly row joined to the same key's row exactly `hours` earlier.

    An equi-join on the shifted hour, so rows after a gap find no partner
    and no series is gathered into one task.
    """
    prev = hourly.select(*keys, F.timestamp_add("HOUR", F.lit(hours), F.col(ts)).alias(ts),
                         F.col(value).alias("prev_" + value))
    return hourly.join(prev, [*keys, ts], "inner")


def missing_runs(hourly: DataFrame, keys: Sequence[str] = ("site",), ts: str = "hour_ts",
                 value: str = "mean") -> DataFrame:
    """Maximal runs of missing clock hours strictly inside each key's record.

    Gives gap_start, gap_end, n_missing and the values just before and after
    the gap (`before`, `after`).  Time before the first or after the last row
    is not a gap.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = hourly.select(*keys, ts, value,
                        F.lead(ts).over(w).alias("next_ts"),
                        F.lead(value).over(w).alias("next_value"))
    gaps = nxt.where(F.col("next_ts") > F.timestamp_add("HOUR", F.lit(1), F.col(ts)))
    return gaps.select(
        *keys,
        F.timestamp_add("HOUR", F.lit(1), F.col(ts)).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("next_ts")).alias("gap_end"),
        (F.timestamp_diff("HOUR", F.col(ts), F.col("next_ts")) - 1).cast("bigint").alias("n_missing"),
        F.col(value).alias("before"),
        F.col("next_value").alias("after"),
    )


def gap_hours(gaps: DataFrame, keys: Sequence[str] = ("site",), max_gap: int | None = None) -> DataFrame:
    """One row per missing hour of each gap, with its 1-based position `i`."""
    g = gaps if max_gap is None else gaps.where(F.col("n_missing") <= max_gap)
    return g.select("*", F.explode(F.sequence(F.lit(1), F.col("n_missing"))).alias("i")).select(
        *keys, F.timestamp_add("HOUR", F.col("i") - 1, F.col("gap_start")).alias("hour_ts"),
        "i", "n_missing", "before", "after")


def linear_fill(hourly: DataFrame, keys: Sequence[str] = ("site",), max_gap: int = 3) -> DataFrame:
    """Hourly rows with gaps of at most `max_gap` hours filled on a straight line.

    Original rows keep their mean with `filled` false; each filled hour lies
    on the line between the hours just before and after its gap.
    """
    gaps = missing_runs(hourly, keys)
    filled = gap_hours(gaps, keys, max_gap).select(
        *keys, "hour_ts",
        (F.col("before") + (F.col("after") - F.col("before")) * F.col("i")
         / (F.col("n_missing") + 1)).alias("mean"),
        F.lit(True).alias("filled"))
    return hourly.select(*keys, "hour_ts", "mean", F.lit(False).alias("filled")).unionByName(filled)


def runs_above(hourly: DataFrame, level: float, keys: Sequence[str] = ("site",),
               ts: str = "hour_ts", value: str = "mean") -> DataFrame:
    """Maximal runs of consecutive clock hours with value strictly above `level`.

    A missing hour ends a run.  Consecutive hours share `ordinal - rank`, so
    runs are found with one window over the (already filtered) hourly rows.
    """
    high = hourly.where(F.col(value) > F.lit(level))
    w = Window.partitionBy(*keys).orderBy(ts)
    hours_since = F.timestamp_diff("HOUR", F.lit("2000-01-01").cast("timestamp_ntz"), F.col(ts))
    tagged = high.withColumn("run", hours_since - F.row_number().over(w))
    peak = F.min(F.struct((-F.col(value)).alias("neg"), F.col(ts).alias("at")))
    return tagged.groupBy(*keys, "run").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("n_hours"), F.max(value).alias("peak"),
        peak.alias("p"),
    ).select(*keys, "start_ts", "end_ts", "n_hours", "peak", F.col("p.at").alias("peak_ts"))
