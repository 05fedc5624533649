"""Audits of the key-value cell store and of its wide readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.time import clock_minute, hours_between
from airtrail.plans.revisions import DATE_PARTS, time_of
from airtrail.schema import FAMILY_OF, READING_FIELDS

# The twelve cells a complete reading has, written family:qualifier.
EXPECTED_CELLS = tuple(sorted(f"{FAMILY_OF[q]}:{q}" for q in READING_FIELDS))


def cell_version_history(cells: DataFrame) -> DataFrame:
    """Cells written more than once, with their oldest and newest values.

    Copies of a cell row share a version and count once.  Cells with a single version
    drop out where their rows meet, so only rewritten ones are counted and compared.
    """
    cell = Window.partitionBy("row_key", "family", "qualifier")
    rewritten = cells.withColumn("rewritten", F.min("version").over(cell) < F.max("version").over(cell)).where("rewritten")
    oldest = F.min(F.struct("version", "value"))
    newest = F.max(F.struct("version", "value"))
    hist = rewritten.groupBy("row_key", "family", "qualifier").agg(
        F.count_distinct("version").alias("n_versions"), oldest.alias("o"), newest.alias("l"))
    return hist.where(F.col("n_versions") >= 2).select(
        "row_key", "family", "qualifier", "n_versions",
        F.col("o.value").alias("first_value"), F.col("l.value").alias("latest_value"),
        (F.col("o.value") != F.col("l.value")).alias("changed"))


def sparse_rows(cells: DataFrame) -> DataFrame:
    """Row keys lacking any of the twelve expected cells (any version counts).

    `missing` and `unexpected` are sorted lists of family:qualifier pairs.
    The set collected per row key is bounded by its distinct cell names.
    """
    expected = F.array(*[F.lit(c) for c in EXPECTED_CELLS])
    present = cells.groupBy("row_key").agg(
        F.collect_set(F.concat_ws(":", "family", "qualifier")).alias("present"))
    return present.select(
        "row_key",
        F.array_sort(F.array_except(expected, F.col("present"))).alias("missing"),
        F.array_sort(F.array_except(F.col("present"), expected)).alias("unexpected"),
    ).where(F.size("missing") > 0)


def duplicate_imports(wide: DataFrame) -> DataFrame:
    """Contents (the twelve fields, null distinct from empty) held by two or
    more row keys, with the sorted list of those keys."""
    content = ["year", "month", "day", "hour", "minute", "region", "site", "cams",
               "param_id", "param_name", "value", "flag"]
    return wide.groupBy(*content).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_list("row_key")).alias("row_keys"),
    ).where(F.col("n_copies") >= 2)


def stratified_sample(wide: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each reading independently with probability `fraction`.

    The draw is a hash of the row key and the seed, so the same seed gives
    the same sample whatever the partitioning or retries, and every site
    stratum (null site included) is sampled at the same rate.
    """
    u = (F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    return wide.where(u < F.lit(fraction)).select(
        "row_key", "site", "param_id", "param_name", "year", "month", "day", "hour", "minute",
        "value", "flag")


def store_by_natural_key(wide: DataFrame) -> DataFrame:
    """One store reading per (site, cams, param_id, reading_ts): the one with
    the greatest version_ms, ties to the greatest row_key."""
    ts = clock_minute("year", "month", "day", "hour", "minute")
    keyed = wide.where(F.col("site").isNotNull() & F.col("cams").isNotNull()
                       & F.col("param_id").isNotNull()).withColumn("reading_ts", ts).where(
        F.col("reading_ts").isNotNull())
    best = F.max(F.struct("version_ms", "row_key", "value", "flag"))
    return keyed.groupBy("site", "cams", "param_id", "reading_ts").agg(best.alias("b")).select(
        "site", "cams", "param_id", "reading_ts",
        F.col("b.value").alias("value"), F.col("b.flag").alias("flag"))


def import_lag(cells: DataFrame) -> DataFrame:
    """Hours from a reading's clock time to its first storing, for each day's import batch.

    The oldest cell of a row key tells when it was stored, so corrections don't count.
    Readings without a real minute have no lag and are counted as `n_undated`.
    """
    def newest(name: str) -> F.Column:
        match = (F.col("family") == FAMILY_OF[name]) & (F.col("qualifier") == name)
        return F.max(F.when(match, F.struct("version", "value"))).getField("value").alias(name)

    stored = cells.groupBy("row_key").agg(F.min("version").alias("version"), *[newest(n) for n in DATE_PARTS])
    timed = stored.select(time_of(F.col("version")).alias("stored_at"), clock_minute(*DATE_PARTS).alias("reading_ts"))
    lags = timed.select(F.concat(F.lit("b"), F.date_format("stored_at", "yyyyMMdd")).alias("batch_id"),
                        hours_between("reading_ts", "stored_at").alias("lag"))
    return lags.groupBy("batch_id").agg(
        F.count("lag").alias("n_readings"), F.count_if(F.col("lag").isNull()).alias("n_undated"),
        F.min("lag").alias("min_lag_hours"), F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours"))
