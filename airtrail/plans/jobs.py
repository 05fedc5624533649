"""Batch entry points that read and write files.

Each job takes its input and output paths as arguments and raises on any
failure, so a scheduler sees a failed stage and the next stage never runs on
missing input.  Outputs are written with the stage's final file commit, so a
retried task or a rerun never leaves partial or doubled output behind.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.reshape import from_cells
from airtrail.operators.series import hourly_mean, rolling_mean
from airtrail.operators.timeaxis import with_report_label
from airtrail.plans import hourly as H
from airtrail.plans import imports as I
from airtrail.schema import IMPORT_LOG_SCHEMA, STORED_SCHEMA
from airtrail.sources.lines import quarantined_lines, read_lines_table
from airtrail.sources.store import (
    read_cells,
    read_or_empty,
    read_table,
    replace_batch,
    scratch_path,
    write_sorted,
)
from airtrail.sources.text_io import read_hourly, write_hourly, write_report

# Fields of a store reading the ozone hourly job reads.
HOURLY_FIELDS = ("year", "month", "day", "hour", "site", "param_name", "value", "flag")


def rolling_stage(spark: SparkSession, hourly_dir: str, report_dir: str,
                  width: int = 9, offset: int = 1) -> None:
    """Second stage: rolling report text from the kept hourly text alone."""
    report = H.rolling_from_hourly(read_hourly(spark, hourly_dir), width, offset)
    write_report(report, report_dir)


def rolling_report_job(spark: SparkSession, store_path: str, hourly_dir: str, report_dir: str,
                       width: int = 9, offset: int = 1) -> None:
    """Cell store -> kept hourly text -> rolling report text.

    The first stage writes the hourly means and keeps them; the second stage
    reads only that hourly output, so it can be rerun on its own.
    """
    readings = from_cells(read_cells(spark, store_path), HOURLY_FIELDS, with_version=False)
    write_hourly(H.hourly_report(readings), hourly_dir)
    rolling_stage(spark, hourly_dir, report_dir, width, offset)


def export_wide_table(spark: SparkSession, store_path: str, out_path: str, num_files: int) -> None:
    """Write the cell store as one wide reading per row key (newest cell
    versions), `num_files` Parquet files sorted by row_key within each."""
    wide = from_cells(read_cells(spark, store_path))
    write_sorted(wide, out_path, ["row_key"], num_files, mode="overwrite")


def hourly_job(spark: SparkSession, store_path: str, hourly_dir: str) -> None:
    """First stage alone: hourly ozone means of the cell store as kept text."""
    readings = from_cells(read_cells(spark, store_path), HOURLY_FIELDS, with_version=False)
    write_hourly(H.hourly_report(readings), hourly_dir)


def stored_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored readings table with each file seen in its latest batch only.

    A file imported again (a resumed or repeated import) is read from the
    batch loaded last, so rows left by an unfinished earlier run never count
    twice and nothing has to be deleted.  Superseded (file, batch) pairs are
    found from cheap columns and saved; usually there are none and the table
    is returned as is.  Otherwise the planner knows their size and broadcasts
    them if they are small.
    """
    table = read_table(spark, table_path, STORED_SCHEMA)
    pairs = table.groupBy("source_file", "batch_id").agg(F.max("loaded_at").alias("written"))
    newest = pairs.groupBy("source_file").agg(F.max(F.struct("written", "batch_id")).alias("newest"))
    path = scratch_path(spark, "superseded-imports")
    pairs.join(newest, "source_file").where(F.col("batch_id") != F.col("newest.batch_id")).select(
        "source_file", "batch_id").write.parquet(path)
    stale = spark.read.parquet(path)
    if stale.isEmpty():
        return table
    return table.join(stale, ["source_file", "batch_id"], "left_anti")


def lines_report_job(spark: SparkSession, lines_path: str, table_path: str, batch_id: str,
                     num_files: int, hourly_dir: str, report_dir: str,
                     quarantine_path: str | None = None) -> None:
    """Import landed lines as a batch, then write hourly and report text from
    the stored readings table."""
    I.import_reading_files(spark, lines_path, table_path, batch_id, num_files, quarantine_path)
    readings = stored_readings(spark, table_path)
    write_hourly(H.hourly_report(readings), hourly_dir)
    rolling_stage(spark, hourly_dir, report_dir)


def resume_import(spark: SparkSession, lines_path: str, import_log_path: str, table_path: str,
                  run_log_path: str, batch_id: str, num_files: int,
                  quarantine_path: str | None = None) -> None:
    """Import every landed file without a finished run, and log the runs.

    Files with a `done` run are skipped; files whose run failed or never
    finished are imported again in full under `batch_id` (readers see each
    file in its newest batch only, see `stored_readings`).  Runs that earlier
    resumes logged at `run_log_path` count too.  One run row per
    imported file is written to `run_log_path` with status, times and lines
    read, partitioned by batch, so rerunning the same batch replaces its run
    records instead of adding them again.
    """
    lines = read_lines_table(spark, lines_path)
    own = read_or_empty(spark, run_log_path, IMPORT_LOG_SCHEMA).where(F.col("batch_id") != batch_id)
    log = read_table(spark, import_log_path, IMPORT_LOG_SCHEMA).unionByName(own)
    pending = I.pending_lines(lines, log)
    started = datetime.now()
    replace_batch(I.stored_rows(pending, batch_id), table_path, batch_id, ["row_key"], num_files)
    if quarantine_path:
        q = quarantined_lines(pending).select("source_file", "line_no", "line")
        replace_batch(q, quarantine_path, batch_id, ["source_file", "line_no"], num_files)
    finished = datetime.now()
    first_id = log.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
    runs = pending.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines_loaded")).select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("run_id"),
        F.lit(batch_id).alias("batch_id"), "source_file",
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(finished).cast("timestamp_ntz").alias("finished_at"),
        F.lit("done").alias("status"), "lines_loaded")
    (runs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(run_log_path))


def hourly_text_round_trip(spark: SparkSession, hourly: DataFrame) -> DataFrame:
    """Write hourly means as text under the shared checkpoint folder and read
    them back as typed rows, as a restarted rolling stage would."""
    path = scratch_path(spark, "hourly-text")
    write_hourly(hourly, path)
    return read_hourly(spark, path)


# ----------------------------------------------------------- incremental

def refresh_report(hourly_before: DataFrame, report_before: DataFrame,
                   accepted_all: DataFrame, accepted_new: DataFrame,
                   width: int = 9, offset: int = 1) -> tuple[DataFrame, DataFrame]:
    """Refresh hourly means and the rolling report after a new batch.

    Only (site, hour) pairs with an accepted reading in the new batch are
    recomputed, from all accepted readings of those pairs; only labels whose
    window holds such an hour are recomputed; every other row is kept as it
    was.  Returns the refreshed (hourly, report).
    """
    keys = ["site", "hour_ts"]
    touched = accepted_new.select(*keys).distinct()
    recomputed = hourly_mean(accepted_all.join(touched, keys, "left_semi"))
    hourly = hourly_before.join(touched, keys, "left_anti").unionByName(recomputed)
    shifts = F.explode(F.sequence(F.lit(offset), F.lit(offset + width - 1))).alias("k")
    labels = touched.select("site", "hour_ts", shifts).select(
        "site", F.timestamp_add("HOUR", -F.col("k"), F.col("hour_ts")).alias("label_ts")).distinct()
    near = hourly.select("site", "hour_ts", shifts).select(
        "site", F.timestamp_add("HOUR", -F.col("k"), F.col("hour_ts")).alias("label_ts"),
        "hour_ts").join(labels, ["site", "label_ts"], "left_semi").select("site", "hour_ts").distinct()
    window_rows = hourly.join(near, keys, "left_semi")
    fresh = rolling_mean(window_rows, ("site",), width, offset).join(
        labels, ["site", "label_ts"], "left_semi")
    fresh = with_report_label(fresh).select("site", "label_ts", "label", "n_hours", "mean")
    kept = report_before.join(labels, ["site", "label_ts"], "left_anti")
    return hourly, kept.unionByName(fresh)


def keep_report_state(spark: SparkSession, table_path: str, hourly_out: str, report_out: str) -> None:
    """Compute and keep the hourly and report tables (Parquet, with counts) of
    the stored readings, as the starting state for later refreshes."""
    hourly = H.hourly_report(stored_readings(spark, table_path))
    hourly.write.mode("overwrite").parquet(hourly_out)
    H.rolling_from_hourly(spark.read.parquet(hourly_out)).write.mode("overwrite").parquet(report_out)


def refresh_outputs(spark: SparkSession, table_path: str, new_batch_id: str, hourly_in: str,
                    report_in: str, hourly_out: str, report_out: str,
                    report_text: str | None = None) -> None:
    """Merge a newly imported batch into kept hourly and report tables.

    Only hours with an accepted reading in `new_batch_id` and the labels
    whose window holds them are recomputed; every other kept row is copied
    unchanged into the new outputs.  The batch must hold files not imported
    before (a re-imported file also changes hours of its earlier batch).
    """
    readings = stored_readings(spark, table_path)
    acc_all = H.accepted_readings(readings)
    acc_new = H.accepted_readings(readings.where(F.col("batch_id") == new_batch_id))
    hourly, report = refresh_report(spark.read.parquet(hourly_in), spark.read.parquet(report_in),
                                    acc_all, acc_new)
    hourly.write.mode("overwrite").parquet(hourly_out)
    report.write.mode("overwrite").parquet(report_out)
    if report_text:
        write_report(spark.read.parquet(report_out), report_text)
