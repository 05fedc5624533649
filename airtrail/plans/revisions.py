"""Corrections that arrive after readings were stored and reports were printed.

Landed files may carry newer values or flags for readings already in the cell store.
`apply_corrections` brings them in as new cell versions, `retire_store` replaces the
store by one history of all readings, and `report_revisions` shows which published
figures have changed since.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.functions.text import field, fields_of, strip_trailing_cr
from airtrail.functions.time import clock_minute
from airtrail.operators.reshape import from_cells
from airtrail.plans.hourly import accepted_readings
from airtrail.plans.imports import current_readings
from airtrail.schema import FAMILY_OF, N_FIELDS
from airtrail.sources.lines import read_lines_table, usable_readings
from airtrail.sources.store import read_cells, write_sorted

NATURAL_KEY = ["site", "cams", "param_id", "reading_ts"]
DATE_PARTS = ["year", "month", "day", "hour", "minute"]
REPORT_FIELDS = ("year", "month", "day", "hour", "site", "param_name", "value", "flag")
EPOCH = "1970-01-01"
TOLERANCE = 1e-9


def version_of(ts: Column) -> Column:
    """Whole milliseconds since 1970 on the readings' own clock, as cell versions count."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts) / 1000)


def time_of(version: Column) -> Column:
    """The clock time of a cell version."""
    return F.timestamp_add("MILLISECOND", version, F.lit(EPOCH).cast("timestamp_ntz"))


def keyed_store_readings(cells: DataFrame) -> DataFrame:
    """Wide store readings with the minute their date parts form, null if they form none."""
    return from_cells(cells).withColumn("reading_ts", clock_minute(*DATE_PARTS))


# ------------------------------------------------------------- corrections

def corrected_cells(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """New cell versions for stored values and flags that a later file corrects.

    A stored reading is compared with the current line of the same monitor, parameter
    and minute, if that line landed after the reading's newest cell.  Each text that
    differs gives one cell, versioned by the landing time, with the text it replaces.
    Once these cells are in the store, the same lines correct nothing any more.
    """
    current = current_readings(lines).select(
        *NATURAL_KEY, version_of(F.col("landed_at")).alias("version"), F.col("value").alias("new_value"),
        strip_trailing_cr("flag").alias("new_flag"))
    later = keyed_store_readings(cells).join(current, NATURAL_KEY).where(F.col("version") > F.col("version_ms"))
    texts = F.array(*[F.struct(F.lit(FAMILY_OF[name]).alias("family"), F.lit(name).alias("qualifier"),
                               F.col(f"new_{name}").alias("value"), F.col(name).alias("old_value"))
                      for name in ("value", "flag")])
    return later.select("row_key", "version", F.inline(texts)).where(
        ~F.col("value").eqNullSafe(F.col("old_value"))).select(
        "row_key", "family", "qualifier", "version", "value", "old_value")


def apply_corrections(spark: SparkSession, lines_path: str, store_path: str) -> None:
    """Append the corrections of landed lines to the cell store, keeping all earlier cells.

    A rerun after a stop adds only what is still missing.
    """
    fresh = corrected_cells(read_cells(spark, store_path), read_lines_table(spark, lines_path))
    fresh.drop("old_value").write.mode("append").parquet(store_path)


# ----------------------------------------------------------------- history

def unified_history(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored readings and landed lines as one history: each monitor minute once, as known last.

    Both sources meet in one aggregation.  A line is known since it landed, a stored
    reading since its newest cell was written; of equals, a line beats a stored reading.
    `n_received` counts everything that was received for the minute.
    """
    texts = ["param_name", "value", "flag"]
    absent = F.lit(None).cast("string")
    landed = usable_readings(lines).select(
        *NATURAL_KEY, F.col("landed_at").alias("known_at"), F.lit("line").alias("origin"), "source_file", "line_no",
        absent.alias("row_key"), *texts)
    stored = usable_store_readings(keyed_store_readings(cells)).select(
        *NATURAL_KEY, time_of(F.col("version_ms")).alias("known_at"), F.lit("store").alias("origin"),
        absent.alias("source_file"), F.lit(None).cast("long").alias("line_no"), "row_key", *texts)
    is_line = (F.col("origin") == "line").alias("is_line")
    last = F.max(F.struct("known_at", is_line, "source_file", "line_no", "row_key", *texts, "origin"))
    return landed.unionByName(stored).groupBy(*NATURAL_KEY).agg(
        last.alias("last"), F.count(F.lit(1)).alias("n_received")).select(
        *NATURAL_KEY, *[f"last.{c}" for c in (*texts, "known_at", "origin")], "n_received")


def usable_store_readings(keyed: DataFrame, usable: bool = True) -> DataFrame:
    """Store readings that name a monitor, a parameter and a real minute, or all the others."""
    whole = F.lit(True)
    for name in NATURAL_KEY:
        whole = whole & F.col(name).isNotNull()
    return keyed.where(whole if usable else ~whole)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that hold no reading of a real minute, unchanged."""
    fields = fields_of("line")
    minute = clock_minute(*[field(fields, i) for i in range(len(DATE_PARTS))])
    return lines.where((F.size(fields) < N_FIELDS) | minute.isNull())


def retire_store(spark: SparkSession, lines_path: str, store_path: str, history_path: str, quarantine_path: str,
                 num_files: int) -> None:
    """Write the unified history, sorted by its key within `num_files` files.

    What can't enter it goes to `quarantine_path`: lines to `lines`, store readings to `store`.
    """
    cells, lines = read_cells(spark, store_path), read_lines_table(spark, lines_path)
    write_sorted(unified_history(cells, lines), history_path, NATURAL_KEY, num_files, "overwrite")
    unusable_lines(lines).write.mode("overwrite").parquet(f"{quarantine_path}/lines")
    usable_store_readings(keyed_store_readings(cells), usable=False).drop("reading_ts").write.mode(
        "overwrite").parquet(f"{quarantine_path}/store")


# ----------------------------------------------------------------- reports

def _as_seen(until: int | None = None) -> Column:
    """The fields of a row key from its newest cells, or from those written by a version."""
    seen = F.lit(True) if until is None else F.col("version") <= until
    return F.struct(*[
        F.max(F.when((F.col("family") == FAMILY_OF[name]) & (F.col("qualifier") == name) & seen,
                     F.struct("version", "value"))).getField("value").alias(name)
        for name in REPORT_FIELDS])


def report_revisions(cells: DataFrame, as_of: datetime, width: int = 9, offset: int = 1) -> DataFrame:
    """Figures of the rolling ozone report of `as_of` that read differently today.

    One pass over the cells gives each reading as it was seen then and as it is seen
    now; a reading that hasn't changed goes on as one row that counts for both reports.
    """
    until = round((as_of - datetime(1970, 1, 1)).total_seconds() * 1000)
    wanted = F.concat_ws(":", "family", "qualifier").isin([f"{FAMILY_OF[n]}:{n}" for n in REPORT_FIELDS])
    seen = cells.where(wanted).groupBy("row_key").agg(_as_seen(until).alias("then"), _as_seen().alias("now"))
    both = [F.struct(F.lit(True).alias("in_old"), F.lit(True).alias("in_new"), "now.*")]
    apart = [F.struct(F.lit(old).alias("in_old"), F.lit(not old).alias("in_new"), f"{name}.*")
             for old, name in ((True, "then"), (False, "now"))]
    readings = seen.select(F.inline(F.when(F.col("then") == F.col("now"), F.array(*both)).otherwise(F.array(*apart))))
    hourly = accepted_readings(readings).groupBy("site", "hour_ts").agg(
        *[F.avg(F.when(F.col(f"in_{r}"), F.col("value"))).alias(r) for r in ("old", "new")])
    labels = hourly.select("site", "old", "new", F.explode(F.sequence(F.lit(offset), F.lit(offset + width - 1))).alias("k"),
                           "hour_ts").withColumn("label_ts", F.timestamp_add("HOUR", -F.col("k"), F.col("hour_ts")))
    sums = labels.groupBy("site", "label_ts").agg(
        *[f(r).alias(f"{r}_{name}") for name, f in (("n_hours", F.count), ("total", F.sum)) for r in ("old", "new")])
    rolled = sums.select("site", "label_ts", "old_n_hours", "new_n_hours", *[
        F.when(F.col(f"{r}_n_hours") == width, F.col(f"{r}_total") / width).alias(f"{r}_mean") for r in ("old", "new")])
    old, new = F.col("old_mean"), F.col("new_mean")
    differs = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return rolled.where((F.col("old_n_hours") > 0) & F.coalesce(differs, old.isNotNull() | new.isNotNull()))
