"""The hourly-mean and rolling-report pipelines as lazy DataFrame plans.

Stored readings -> acceptance filters -> typed hour and value -> hourly
mean per site and hour -> forward rolling mean with NA for incomplete
windows.  Everything stays one plan: the filters reach the Parquet scan,
the value is parsed only after filtering (a bad value in a rejected row
never fails the job), and each aggregation is partial before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.functions.time import noleap_hour_ordinal
from airtrail.operators.filters import accepted
from airtrail.operators.reshape import with_measure
from airtrail.operators.series import hourly_mean, rolling_mean
from airtrail.operators.timeaxis import legacy_label, with_hour, with_report_label
from airtrail.schema import CORE_SITES, OZONE, UNFLAGGED


def accepted_readings(readings: DataFrame, name: str = OZONE, ok: str = UNFLAGGED,
                      sites: Iterable[str] | None = CORE_SITES,
                      keep_missing: bool = True) -> DataFrame:
    """Readings passing the parameter, flag and site filters, with typed
    `hour_ts` and `value`.  An accepted reading with an impossible date or an
    unreadable value fails the job."""
    return with_measure(with_hour(accepted(readings, name, ok, sites, keep_missing)))


def hourly_report(readings: DataFrame, name: str = OZONE,
                  sites: Iterable[str] | None = CORE_SITES) -> DataFrame:
    """Mean of accepted readings per site and clock hour: (site, hour_ts, mean)."""
    return hourly_mean(accepted_readings(readings, name, sites=sites))


def rolling_from_hourly(hourly: DataFrame, width: int = 9, offset: int = 1) -> DataFrame:
    """Rolling report of an hourly table: site, label_ts, label, n_hours, mean."""
    rolled = rolling_mean(hourly, ("site",), width=width, offset=offset)
    return with_report_label(rolled).select("site", "label_ts", "label", "n_hours", "mean")


def rolling_report(readings: DataFrame, name: str = OZONE,
                   sites: Iterable[str] | None = CORE_SITES,
                   width: int = 9, offset: int = 1) -> DataFrame:
    """Both stages as one plan: hourly means, then the forward rolling mean.

    Label T averages hours T+1 .. T+9 by default and is null (printed NA)
    unless all nine hours have a mean; labels with no reading of their own
    still get a row when any hour of their window has one.
    """
    return rolling_from_hourly(hourly_report(readings, name, sites), width, offset)


def eight_hour_means(hourly: DataFrame) -> DataFrame:
    """Standard eight-hour averages labelled by their first hour (T .. T+7)."""
    return rolling_mean(hourly, ("site",), width=8, offset=0).select(
        "site", "label_ts", "n_hours", "mean")


def daily_max_eight_hour(eight_hour: DataFrame) -> DataFrame:
    """Daily maximum eight-hour average (MDA8) per site and label day."""
    return eight_hour.groupBy("site", F.col("label_ts").cast("date").alias("day")).agg(
        F.max("mean").alias("mda8"),
        F.count("mean").alias("n_valid"),
        F.count(F.lit(1)).alias("n_windows"),
    )


def legacy_rolling_report(hourly: DataFrame, width: int = 9, offset: int = 1) -> DataFrame:
    """The rolling report on the 365-day hour axis of older reports.

    Hours are placed on the 365-day ordinal, so 29 February and 1 March share
    ordinals and their hourly means feed the same windows: a window holding
    both has more than nine rows and prints NA, as older reports did.  Labels
    are decoded the way those reports decoded them (`legacy_label`).
    Returns site, label_ordinal, legacy_label, n_hours and mean.
    """
    shifts = F.explode(F.sequence(F.lit(offset), F.lit(offset + width - 1))).alias("k")
    fed = hourly.select("site", noleap_hour_ordinal("hour_ts").alias("o"), "mean", shifts).select(
        "site", (F.col("o") - F.col("k")).alias("label_ordinal"), "mean")
    agg = fed.groupBy("site", "label_ordinal").agg(
        F.count("mean").alias("n_hours"), F.sum("mean").alias("total"))
    return agg.select(
        "site", "label_ordinal", legacy_label("label_ordinal").alias("legacy_label"), "n_hours",
        F.when(F.col("n_hours") == width, F.col("total") / F.lit(float(width))).alias("mean"))
