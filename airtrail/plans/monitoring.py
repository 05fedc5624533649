"""What single analyzers send: frozen sensors, odd readings, and analyzers that drift apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.text import decimal_value, is_decimal
from airtrail.operators.series import hourly_mean
from airtrail.schema import UNFLAGGED

SERIES = ["site", "cams", "param_id"]
MAX_PAUSE_MINUTES = 60
NORMAL_IQR = 1.349  # interquartile range of a normal distribution in standard deviations


def _follows(value: str, ts: str, before_value: Column, before_ts: Column) -> Column:
    """Whether a sound row repeats the value of a sound row at most an hour before it."""
    soon = F.timestamp_diff("MICROSECOND", before_ts, F.col(ts)) <= MAX_PAUSE_MINUTES * 60_000_000
    return F.coalesce((F.col(value) == before_value) & soon, F.lit(False))


def stuck_value_runs(current: DataFrame, min_hours: float = 2) -> DataFrame:
    """Stretches of at least `min_hours` in which an analyzer repeats one unflagged value.

    A flagged or unreadable reading, another value or a pause of over an hour ends a
    stretch.  Series are cut by day, so no task holds a whole series.  Stretches that
    touch neither end of their day are final at once.  Only the others, at most two for
    each day, meet again by series and are joined across midnight.
    """
    sound = (F.col("flag") == UNFLAGGED) & is_decimal("value")
    rows = current.select(*SERIES, "reading_ts", F.col("reading_ts").cast("date").alias("day"),
                          F.when(sound, F.col("value").try_cast("double")).alias("value"))
    in_day = Window.partitionBy(*SERIES, "day").orderBy("reading_ts")
    opens = ~_follows("value", "reading_ts", F.lag("value").over(in_day), F.lag("reading_ts").over(in_day))
    marked = rows.withColumns({"opens": opens.cast("int"), "first": F.lag("reading_ts").over(in_day).isNull(),
                               "last": F.lead("reading_ts").over(in_day).isNull()})
    pieces = marked.withColumn("piece", F.sum("opens").over(in_day)).groupBy(*SERIES, "day", "piece").agg(
        F.min("reading_ts").alias("start_ts"), F.max("reading_ts").alias("end_ts"), F.first("value").alias("value"),
        F.count(F.lit(1)).alias("n_readings"), F.max("first").alias("first"), F.max("last").alias("last"),
    ).where(F.col("value").isNotNull())
    lasts = F.timestamp_diff("MICROSECOND", "start_ts", "end_ts") >= int(min_hours * 3_600_000_000)
    pieces = pieces.where(lasts | F.col("first") | F.col("last"))
    edge = F.when(F.col("first") | F.col("last"), F.lit(None).cast("date")).otherwise(F.col("day"))
    by_series = Window.partitionBy(*SERIES, "edge").orderBy("start_ts")
    goes_on = F.col("first") & F.lag("last").over(by_series) & _follows(
        "value", "start_ts", F.lag("value").over(by_series), F.lag("end_ts").over(by_series))
    runs = pieces.withColumn("edge", edge).withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("opens").over(by_series))
    return runs.groupBy(*SERIES, "edge", "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.first("value").alias("value"),
        F.sum("n_readings").alias("n_readings")).where(lasts).select(
        *SERIES, "start_ts", "end_ts", "value", "n_readings")


def monitor_agreement(current: DataFrame, monitors: DataFrame) -> DataFrame:
    """Monthly differences between analyzers of one parameter at one site, over their common hours.

    Hours meet by site, parameter and hour, where only the few analyzers of one site
    stand, and each pair's hours are reduced to sums at once.
    """
    known = monitors.select("monitor_id", "cams", "param_id", F.col("site").alias("monitor_site"))
    own = current.where(F.col("flag") == UNFLAGGED).drop("site").join(known, ["cams", "param_id"]).select(
        "monitor_id", F.col("monitor_site").alias("site"), "param_id", F.date_trunc("HOUR", "reading_ts").alias("hour_ts"),
        decimal_value("value").alias("value"))
    hourly = hourly_mean(own, ("site", "param_id", "monitor_id"))
    here = hourly.groupBy("site", "param_id", "hour_ts").agg(
        F.array_sort(F.collect_list(F.struct("monitor_id", "mean"))).alias("means")).where(F.size("means") > 1)
    pairs = here.select("site", "param_id", "hour_ts", F.posexplode("means").alias("at", "a"), "means").select(
        "site", "param_id", "hour_ts", "a", F.explode(F.slice("means", F.col("at") + 2, F.size("means"))).alias("b"))
    gap = F.col("a.mean") - F.col("b.mean")
    return pairs.groupBy(
        "site", "param_id", F.col("a.monitor_id").alias("monitor_a"), F.col("b.monitor_id").alias("monitor_b"),
        F.year("hour_ts").alias("year"), F.month("hour_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(gap).alias("mean_diff"), F.sqrt(F.avg(gap * gap)).alias("rms_diff"))


def anomaly_scores(current: DataFrame, min_readings: int = 20, accuracy: int = 10_000) -> DataFrame:
    """How far each reading lies from what its analyzer usually sends at that hour of the day.

    `expected` is the median of the analyzer's unflagged values at that hour, and `score`
    the distance from it in robust standard deviations, taken from the quartiles so that
    faults don't widen their own yardstick.  Hours with fewer than `min_readings` values
    use the analyzer's whole record.  One that hardly varies is taken to vary by a
    hundredth of its median.  Both are null where the analyzer has no unflagged value.
    Rows whose value is no number are left out.

    Quantile sketches are merged, so no task holds an analyzer's record, and at most 25
    baselines for each analyzer are joined back.
    """
    rows = current.where(is_decimal("value")).select(
        *SERIES, "reading_ts", F.hour("reading_ts").alias("hour"), F.col("value").try_cast("double").alias("value"), "flag")
    series = [F.col(c) for c in SERIES]
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("quartiles")
    usual = rows.where(F.col("flag") == UNFLAGGED).groupingSets([[*series, F.col("hour")], series], *series, F.col("hour")).agg(
        quartiles, F.count(F.lit(1)).alias("n")).where(F.col("hour").isNull() | (F.col("n") >= min_readings))
    whole_day = F.lit(-1)
    baselines = usual.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(
        F.struct(F.coalesce("hour", whole_day), "quartiles"))).alias("by_hour"))
    scored = rows.join(baselines, SERIES, "left").withColumn("usual", F.coalesce(
        F.try_element_at("by_hour", F.col("hour")), F.try_element_at("by_hour", whole_day)))
    low, expected, high = (F.get("usual", F.lit(i)) for i in range(3))
    spread = F.greatest((high - low) / NORMAL_IQR, F.abs(expected) / 100, F.lit(1e-6))
    return scored.select(*SERIES, "reading_ts", "value", "flag", expected.alias("expected"),
                         (F.abs(F.col("value") - expected) / spread).alias("score"))
