"""Models learned from the readings: likely flags, the next hour's ozone, and sites that behave alike."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.text import is_decimal
from airtrail.functions.time import hour_ordinal
from airtrail.plans.monitoring import SERIES
from airtrail.sources.store import checkpoint_base, saved

PAST = 0.75  # share of the rows, earliest first, that models learn from
HOURS = range(24)


def split_time(rows: DataFrame, ts: str, past: float = PAST) -> datetime | None:
    """The time up to which the share `past` of the rows lies; null without rows."""
    return rows.agg(F.percentile_approx(ts, past)).first()[0]


def _clock(time: datetime) -> Column:
    """A clock time without a zone, whatever the session's zone is."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _vector(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


# ------------------------------------------------------------------ flags

def _is_flagged() -> Column:
    """Whether a flag says anything beside quotes and white space."""
    return F.regexp_replace(F.coalesce("flag", F.lit("")), r'["\s]', "") != ""


def flag_features(current: DataFrame, until: datetime) -> tuple[DataFrame, list[str]]:
    """Readings with what may tell that review will flag them, and the names of those columns.

    What is usual for an analyzer comes from its readings up to `until` alone.  A reading
    is compared with the one before it on the same day, so no task holds a whole series.
    """
    value = F.when(is_decimal("value"), F.col("value").try_cast("double"))
    rows = current.select(*SERIES, "reading_ts", F.col("value").alias("value_text"), value.alias("value"), "flag",
                          _is_flagged().cast("double").alias("flagged"))
    good = F.when(F.col("flagged") == 0, F.col("value"))
    usual = rows.where(F.col("reading_ts") <= _clock(until)).groupBy(*SERIES).agg(
        F.avg(good).alias("usual"), F.stddev_pop(good).alias("spread"),
        (F.sum("flagged") / (F.count(F.lit(1)) + 20)).alias("flag_rate"))
    before = F.lag("value").over(Window.partitionBy(*SERIES, F.col("reading_ts").cast("date")).orderBy("reading_ts"))

    def distance(other: Column) -> Column:
        return F.coalesce(F.log1p(F.abs(F.col("value") - other) / F.greatest("spread", F.lit(0.01))), F.lit(0.0))

    known = rows.withColumn("before", before).join(usual, SERIES, "left").withColumns({
        "unreadable": F.col("value").isNull().cast("double"),
        "negative": F.coalesce((F.col("value") < 0).cast("double"), F.lit(0.0)),
        "unusual": distance(F.col("usual")),
        "jump": distance(F.col("before")),
        "repeated": F.coalesce((F.col("value") == F.col("before")).cast("double"), F.lit(0.0)),
        "flag_rate": F.coalesce("flag_rate", F.lit(0.0))})
    return known, ["unreadable", "negative", "unusual", "jump", "repeated", "flag_rate"]


def flag_likelihoods(current: DataFrame, past: float = PAST) -> DataFrame:
    """How likely quality review is to flag each of the newest readings.

    A logistic regression learns from the share `past` of the readings, earliest first;
    the later ones are scored and returned with the flag they have so far.  If the past
    holds no flag, or nothing but flags, the likelihood is its share of flags.

    The readings and their features are worked out once and kept in the shared folder.
    """
    current = saved(current.select(*SERIES, "reading_ts", "value", "flag"), "current-readings")
    until = split_time(current, "reading_ts", past)
    until = until or datetime.max
    known, features = flag_features(current, until)
    known = saved(known.select(*SERIES, "reading_ts", "value_text", "flag", "flagged", *features), "flag-features")
    rows = _vector(known, features)
    earlier = rows.where(F.col("reading_ts") <= _clock(until))
    share = earlier.agg(F.avg("flagged")).first()[0]
    later = rows.where(F.col("reading_ts") > _clock(until))
    if share in (None, 0, 1):
        scored = later.withColumn("likelihood", F.lit(share).cast("double"))
    else:
        model = LogisticRegression(labelCol="flagged", regParam=1e-4).fit(earlier.select("features", "flagged"))
        scored = model.transform(later).withColumn("likelihood", vector_to_array("probability")[1])
    return scored.select(*SERIES, "reading_ts", F.col("value_text").alias("value"), "flag", "likelihood")


# --------------------------------------------------------------- forecast

def next_hour_forecast(hourly: DataFrame, past: float = PAST) -> DataFrame:
    """Ozone forecast for each site and hour from the hours before it.

    `hourly` has a row for each `site` and `hour_ts` with the means `o3`, `no2` and `co`.
    The forecast for an hour needs the ozone mean of the hour before; it also uses that of
    two hours and of a day before, the site's usual ozone at that hour, and the other
    pollutants.  A linear regression over all sites learns from the share `past` of the
    hours, earliest first.  Returned are the later hours: `forecast`, and `mean` as it
    was measured, which is null where it is missing or still to come.
    """
    by_site = Window.partitionBy("site").orderBy("ordinal")

    def at(hours: int) -> Column:
        return F.first("o3").over(by_site.rangeBetween(hours, hours))

    checkpoint_base(hourly.sparkSession)
    hourly = hourly.checkpoint()  # every step below reads it again
    until = split_time(hourly, "hour_ts", past) or datetime.max
    rows = hourly.withColumn("ordinal", hour_ordinal("hour_ts")).withColumns(
        {"mean": at(1), "earlier": at(-1), "day_before": at(-23)}).withColumn(
        "hour_ts", F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).where("o3 IS NOT NULL")
    is_past = F.col("hour_ts") <= _clock(until)
    usual = rows.where(is_past).groupBy("site", F.hour("hour_ts").alias("hour")).agg(F.avg("mean").alias("usual"))
    known = rows.withColumn("hour", F.hour("hour_ts")).join(usual, ["site", "hour"], "left").withColumns({
        "change": F.coalesce(F.col("o3") - F.col("earlier"), F.lit(0.0)),
        "usual": F.coalesce("usual", "o3"),
        "day_before": F.coalesce("day_before", "usual", "o3"),
        **{f"no_{p}": F.col(p).isNull().cast("double") for p in ("no2", "co")},
        **{p: F.coalesce(p, F.lit(0.0)) for p in ("no2", "co")}})
    rows = _vector(known, ["o3", "change", "day_before", "usual", "no2", "no_no2", "co", "no_co"])
    learned = rows.where(is_past & F.col("mean").isNotNull()).select("features", "mean")
    later = rows.where(~is_past)
    if learned.isEmpty():
        forecast = later.withColumn("forecast", F.col("o3"))
    else:
        forecast = LinearRegression(labelCol="mean", predictionCol="forecast", solver="normal", regParam=1e-6).fit(
            learned).transform(later)
    return forecast.select("site", "hour_ts", "forecast", "mean")


# --------------------------------------------------------------- clusters

def profile_clusters(profile: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Clusters of sites by the shape of their daily cycle, not its level or height.

    `profile` has the `mean` of each `site` and `hour_of_day`.  Each site's curve is
    brought to mean zero and deviation one; a missing hour counts as the site's mean.
    Clusters are numbered from 0 by the hour in which their average curve peaks.
    Returns `site`, `cluster`, that `peak_hour`, and the site's `distance` from the curve.
    """
    level = Window.partitionBy("site")
    spread = F.stddev_pop("mean").over(level)
    shape = F.when(spread > 1e-9, (F.col("mean") - F.avg("mean").over(level)) / spread).otherwise(0.0)
    checkpoint_base(profile.sparkSession)
    curves = profile.select("site", "hour_of_day", shape.alias("shape")).groupBy("site").pivot(
        "hour_of_day", list(HOURS)).agg(F.first("shape")).na.fill(0.0)
    # one row for each site; in order, so that the same sites always start from the same centres
    rows = _vector(curves, [str(h) for h in HOURS]).select("site", "features").coalesce(1).sortWithinPartitions(
        "site").checkpoint()
    if rows.isEmpty():
        return rows.select("site", F.lit(0).alias("cluster"), F.lit(0).alias("peak_hour"), F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, predictionCol="found").fit(rows)
    centres = [(int(np.argmax(c)), c.tolist(), i) for i, c in enumerate(model.clusterCenters())]
    named = profile.sparkSession.createDataFrame(
        [(i, n, peak, curve) for n, (peak, curve, i) in enumerate(sorted(centres))],
        "found int, cluster int, peak_hour int, curve array<double>")
    gap = F.aggregate(F.zip_with(vector_to_array("features"), "curve", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                      lambda total, d: total + d)
    return model.transform(rows).join(named, "found").select("site", "cluster", "peak_hour", F.sqrt(gap).alias("distance"))
