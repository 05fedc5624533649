"""The daily air quality index the public sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.functions.text import decimal_value
from airtrail.operators.series import hourly_mean, rolling_mean
from airtrail.schema import UNFLAGGED

LEVELS = (0, 50, 100, 150, 200, 300)
#: Daily figures of each parameter at the index levels above 0.
SCALES = {
    "1": (54, 70, 85, 105, 200),
    "2": (4.4, 9.4, 12.4, 15.4, 30.4),
    "3": (53, 100, 360, 649, 1249),
    "4": (35, 75, 185, 304, 604),
    "5": (12, 35.4, 55.4, 150.4, 250.4),
}
EIGHT_HOUR_PARAMETERS = ("1", "2")
DAILY_MEAN_PARAMETER = "5"
MIN_HOURS = 18


def index_of(figure: Column, points: tuple[float, ...]) -> Column:
    """The index on straight lines between the points of a scale; the last line goes on."""
    ends = (0, *points)
    index = F.lit(0.0)
    for i in range(len(points)):
        line = LEVELS[i] + (figure - ends[i]) * (LEVELS[i + 1] - LEVELS[i]) / (ends[i + 1] - ends[i])
        index = F.when(figure > ends[i], line).otherwise(index)
    return index


def daily_index(current: DataFrame) -> DataFrame:
    """Each site's index by day, and the parameter that sets it.

    Ozone and carbon monoxide count by their greatest eight-hour average starting that
    day, the nitrogen and sulphur oxides by their greatest hour, and fine particles by
    the day's mean over at least 18 hours.
    """
    used = current.where(F.col("param_id").isin(*SCALES) & (F.col("flag") == UNFLAGGED))
    keys = ("site", "param_id")
    hourly = hourly_mean(used.select(*keys, F.date_trunc("HOUR", "reading_ts").cast("timestamp_ntz").alias("hour_ts"),
                                     decimal_value("value").alias("value")), keys)
    eight = F.col("param_id").isin(*EIGHT_HOUR_PARAMETERS)
    averages = rolling_mean(hourly.where(eight), keys, width=8, offset=0).select(*keys, F.col("label_ts").alias("ts"), "mean")
    figures = averages.unionByName(hourly.where(~eight).select(*keys, F.col("hour_ts").alias("ts"), "mean")).groupBy(
        *keys, F.col("ts").cast("date").alias("day")).agg(
        F.max("mean").alias("greatest"), F.avg("mean").alias("average"), F.count("mean").alias("n_hours"))
    daily_mean = F.col("param_id") == DAILY_MEAN_PARAMETER
    figure = F.when(~daily_mean, F.col("greatest")).when(F.col("n_hours") >= MIN_HOURS, F.col("average"))
    scaled = F.lit(None).cast("double")
    for param_id, points in SCALES.items():
        scaled = F.when(F.col("param_id") == param_id, index_of(F.col("figure"), points)).otherwise(scaled)
    known = figures.withColumn("figure", figure).where(F.col("figure").isNotNull()).withColumn("aqi", scaled)
    # the least of the negated indexes is the greatest index, and of equals the smallest parameter
    main = F.min(F.struct((-F.col("aqi")).alias("low"), "param_id"))
    return known.groupBy("site", "day").agg(main.alias("main"), F.count(F.lit(1)).alias("n_params")).select(
        "site", "day", (-F.col("main.low")).alias("aqi"), F.col("main.param_id").alias("main_param_id"), "n_params")
