"""Summaries of an hourly ozone table (site, hour_ts, mean).

Each function takes the hourly table and returns one small report.  The
hourly table is already aggregated, so these plans shuffle little; groups
are bounded by the calendar (hours in a day, month or year) or by the site
list, never by the reading volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.time import days_in_month, hour_ordinal, noleap_hour_ordinal
from airtrail.operators.series import gap_hours, linear_fill, missing_runs, runs_above, shifted_pairs


def _day(ts: str = "hour_ts"):
    return F.col(ts).cast("date").alias("day")


def daily_site_means(hourly: DataFrame) -> DataFrame:
    """Daily mean per site, each hour weighing the same."""
    return hourly.groupBy("site", _day()).agg(
        F.avg("mean").alias("mean"), F.count(F.lit(1)).alias("n_hours"))


def daily_max_hourly(hourly: DataFrame) -> DataFrame:
    """Highest hourly mean per site and day, with the earliest hour attaining it."""
    top = F.min(F.struct((-F.col("mean")).alias("neg"), F.col("hour_ts").alias("at")))
    return hourly.groupBy("site", _day()).agg(
        F.max("mean").alias("max_mean"), top.alias("top"), F.count(F.lit(1)).alias("n_hours"),
    ).select("site", "day", "max_mean", F.col("top.at").alias("max_hour_ts"), "n_hours")


def daily_hour_completeness(hourly: DataFrame, min_hours: int = 18) -> DataFrame:
    """Hours with a mean per site and day; a day is complete with `min_hours`.

    The hourly table has one row per site and hour, so counting rows counts
    distinct hours.
    """
    return hourly.groupBy("site", _day()).agg(
        F.count(F.lit(1)).alias("n_hours")).withColumn(
        "complete", F.col("n_hours") >= min_hours)


def monthly_site_summary(hourly: DataFrame) -> DataFrame:
    """Hours covered, mean, lowest and highest hourly mean per site and month."""
    year, month = F.year("hour_ts").alias("year"), F.month("hour_ts").alias("month")
    agg = hourly.groupBy("site", year, month).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("mean").alias("mean"),
        F.min("mean").alias("min_mean"), F.max("mean").alias("max_mean"))
    hours = days_in_month(F.col("year"), F.col("month")) * 24
    return agg.withColumn("coverage", F.col("n_hours") / hours)


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Average by hour of day (0-23) per site over the whole record."""
    return hourly.groupBy("site", F.hour("hour_ts").alias("hour_of_day")).agg(
        F.avg("mean").alias("mean"), F.count(F.lit(1)).alias("n_hours"))


def weekday_weekend_profile(hourly: DataFrame) -> DataFrame:
    """Average by hour of day per site, split into weekdays and weekends."""
    dow = F.dayofweek(F.col("hour_ts").cast("date"))
    day_type = F.when(dow.isin(1, 7), "weekend").otherwise("weekday").alias("day_type")
    return hourly.groupBy("site", day_type, F.hour("hour_ts").alias("hour_of_day")).agg(
        F.avg("mean").alias("mean"), F.count(F.lit(1)).alias("n_hours"))


# Means are ranked after rounding to this many decimals, so means that are
# equal in decimal but differ in the last bit (summation order differs with
# partitioning) share a rank.
RANK_DECIMALS = 9


def site_annual_ranking(hourly: DataFrame) -> DataFrame:
    """Sites ranked within each year by annual mean, highest first (1, 2, 2, 4)."""
    annual = hourly.groupBy(F.year("hour_ts").alias("year"), "site").agg(
        F.avg("mean").alias("mean"), F.count(F.lit(1)).alias("n_hours"))
    w = Window.partitionBy("year").orderBy(F.round("mean", RANK_DECIMALS).desc())
    return annual.withColumn("rank", F.rank().over(w))


def top_hourly_peaks(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Hourly rows ranked within site and year by mean; rank <= k (ties kept)."""
    ranked = hourly.withColumn("year", F.year("hour_ts")).withColumn(
        "rank", F.rank().over(Window.partitionBy("site", "year").orderBy(
            F.round("mean", RANK_DECIMALS).desc())))
    return ranked.where(F.col("rank") <= k).select("site", "year", "hour_ts", "mean", "rank")


def hourly_change_spikes(hourly: DataFrame, min_jump: float = 40.0) -> DataFrame:
    """Hour-to-hour changes of at least `min_jump`; rows after a gap have none."""
    pairs = shifted_pairs(hourly, ("site",), "hour_ts", "mean", hours=1)
    return pairs.select("site", "hour_ts", "mean", "prev_mean",
                        (F.col("mean") - F.col("prev_mean")).alias("delta")).where(
        F.abs(F.col("delta")) >= min_jump)


def ozone_episodes(hourly: DataFrame, level: float = 75.0) -> DataFrame:
    """Runs of consecutive hours strictly above `level` per site."""
    return runs_above(hourly, level, ("site",))


def missing_hour_gaps(hourly: DataFrame) -> DataFrame:
    """Runs of missing hours strictly inside each site's record."""
    return missing_runs(hourly, ("site",)).select("site", "gap_start", "gap_end", "n_missing")


def gap_filled_series(hourly: DataFrame, max_gap: int = 3) -> DataFrame:
    """Hourly series with gaps of at most `max_gap` hours linearly interpolated."""
    return linear_fill(hourly, ("site",), max_gap)


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Every missing hour inside each site's record: (site, hour_ts)."""
    return gap_hours(missing_runs(hourly, ("site",)), ("site",)).select("site", "hour_ts")


def annual_fourth_highest(mda8: DataFrame) -> DataFrame:
    """Fourth-highest daily MDA8 per site and year (null below four days).

    A year holds at most 366 daily values, so sorting them per group is
    bounded work.
    """
    valid = mda8.where(F.col("mda8").isNotNull())
    return valid.groupBy("site", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("mda8").alias("max_mda8"),
        F.sort_array(F.collect_list("mda8"), asc=False).alias("vals"),
    ).select("site", "year", "n_days", "max_mda8",
             F.when(F.col("n_days") >= 4, F.get("vals", 3)).alias("fourth_highest"))


def exceedance_days(mda8: DataFrame, threshold: float = 70.0) -> DataFrame:
    """Days whose MDA8 is strictly above `threshold`."""
    return mda8.where(F.col("mda8") > F.lit(threshold)).select("site", "day", "mda8")


def approx_percentiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of hourly means per site and month.

    `percentile_approx` keeps a bounded quantile sketch per group and merges
    partial sketches across tasks; its rank error is 1/accuracy of n.
    """
    p = F.percentile_approx("mean", [0.5, 0.95], accuracy)
    return hourly.groupBy("site", F.year("hour_ts").alias("year"),
                          F.month("hour_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), p.alias("p")).select(
        "site", "year", "month", "n_hours", F.get("p", 0).alias("p50"), F.get("p", 1).alias("p95"))


def hour_ordinals(hourly: DataFrame) -> DataFrame:
    """Each hourly row on the real-calendar and the 365-day hour axis."""
    return hourly.select("site", "hour_ts", hour_ordinal("hour_ts").alias("ordinal"),
                         noleap_hour_ordinal("hour_ts").alias("noleap_ordinal"))


def trend_fit(monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line through each site's monthly means.

    x is months since January 2011, y the monthly mean; slope is reported
    per year and r2 is null when y has no variance.
    """
    x = ((F.col("year") - 2011) * 12 + F.col("month") - 1).cast("double")
    y = F.col("mean")
    fit = monthly.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2_raw"),
        F.var_pop(y).alias("var_y"),
    ).where(F.col("n_months") >= min_months)
    return fit.select(
        "site", "n_months", (F.col("slope") * 12).alias("slope_per_year"), "intercept",
        F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2"))
