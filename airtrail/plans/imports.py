"""Importing landed lines: stored readings, cells, current readings, resumes.

Every import is a batch job that can be rerun: stored readings are written
under their `batch_id`, whose folder a rerun replaces; the current-readings merge is a pure function of its inputs, so
merging the same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.reshape import row_key_of, salt_of, to_cells
from airtrail.schema import READING_FIELDS
from airtrail.sources.lines import (
    quarantined_lines,
    read_lines_table,
    read_text_lines,
    split_readings,
    usable_readings,
)
from airtrail.sources.store import checkpoint_base, read_or_empty, replace_batch, write_sorted

IMPORT_COLUMNS = ["source_file", "line_no", *READING_FIELDS, "batch_id", "salt", "row_key"]


def keyed_readings(lines: DataFrame, batch_id: str | F.Column) -> DataFrame:
    """Split lines into the twelve raw fields, add batch_id, salt and row key.

    Lines with fewer than twelve fields are left out (see `quarantined_lines`);
    nothing is trimmed, case-folded or deduplicated.  The salt hashes the
    line's file and number, so a rerun gives the same keys while repeated
    lines still get their own.
    """
    b = batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id)
    r = split_readings(lines.withColumn("batch_id", b), keep=("source_file", "line_no", "batch_id"))
    return r.withColumn(
        "salt", salt_of(["source_file", "line_no"])).withColumn("row_key", row_key_of("salt")).select(
        *IMPORT_COLUMNS)


def stored_rows(lines: DataFrame, batch_id: str | F.Column) -> DataFrame:
    """Keyed readings with the time of their import, as the stored table keeps them."""
    return keyed_readings(lines, batch_id).withColumn("loaded_at", F.current_timestamp())


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed lines from a Parquet lines table or from raw text files."""
    if fmt == "parquet":
        return read_lines_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown landed format {fmt!r}")


def import_reading_files(spark: SparkSession, input_path: str, table_path: str, batch_id: str,
                         num_files: int, quarantine_path: str | None = None,
                         input_format: str = "parquet") -> None:
    """Import landed lines as one batch of the stored readings table.

    Writes `num_files` Parquet files sorted by row key under
    `table_path/batch_id=<batch_id>`, replacing that batch if it exists and
    keeping all others; lines with fewer than twelve fields go to
    `quarantine_path` (source_file, line_no, line) under the same batch.
    Any failure raises.
    """
    lines = read_landed(spark, input_path, input_format)
    replace_batch(stored_rows(lines, batch_id), table_path, batch_id, ["row_key"], num_files)
    if quarantine_path:
        q = quarantined_lines(lines).select("source_file", "line_no", "line")
        replace_batch(q, quarantine_path, batch_id, ["source_file", "line_no"], num_files)


def cells_of_lines(lines: DataFrame, version: int) -> DataFrame:
    """Twelve versioned cells per accepted line, keyed as the importer keys them."""
    return to_cells(keyed_readings(lines, F.lit(None).cast("string")), version)


def bulk_load_cells(spark: SparkSession, input_path: str, store_path: str, version: int,
                    num_files: int, quarantine_path: str | None = None) -> None:
    """Append the cells of landed lines to the cell store, keeping earlier cells.

    Rows are sorted by row_key, family and qualifier within each file, and all cells
    of a row key share a file.
    """
    lines = read_lines_table(spark, input_path)
    write_sorted(cells_of_lines(lines, version), store_path, ["row_key", "family", "qualifier"],
                 num_files, mode="append", deal_by=["row_key"])
    if quarantine_path:
        quarantined_lines(lines).write.mode("append").parquet(quarantine_path)


# ---------------------------------------------------------- current readings

CURRENT_COLUMNS = ["site", "cams", "param_id", "reading_ts", "param_name", "value", "flag",
                   "source_file", "line_no", "landed_at"]


LINES_PER_TASK = 1_000_000  # sorted at once, on average


def newest_readings(rows: DataFrame, n_lines: int) -> DataFrame:
    """The row of each natural key whose line landed last, ties to the greater file, then line number.

    Finding the newest row sorts by key.  Few keys have several rows, so the rows are dealt
    out by key first and sorted once, in shuffle partitions instead of whole scan splits.
    `n_lines` is the number of rows at most.  Large tables are dealt to more partitions,
    so that the memory of a task doesn't grow with them.
    """
    parts = -(-n_lines // LINES_PER_TASK)
    many = [parts] if parts > rows.sparkSession.sparkContext.defaultParallelism else []
    return _newest(rows.repartition(*many, "site", "cams", "param_id", "reading_ts"))


def _newest(rows: DataFrame) -> DataFrame:
    win = F.max(F.struct("landed_at", "source_file", "line_no", "param_name", "value", "flag"))
    return rows.groupBy("site", "cams", "param_id", "reading_ts").agg(win.alias("w")).select(
        "site", "cams", "param_id", "reading_ts", "w.param_name", "w.value", "w.flag",
        "w.source_file", "w.line_no", "w.landed_at")


def current_readings(lines: DataFrame) -> DataFrame:
    """One row per natural key (site, cams, param_id, reading minute): the line
    of the file that landed last, ties to the greater file, then line number."""
    return newest_readings(usable_readings(lines).select(*CURRENT_COLUMNS), lines.count())


def merge_current(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge landed lines into a current-readings table.

    New keys are inserted and a key's row is replaced when the new winning
    line landed later.  The merge is associative and idempotent, so the
    result does not depend on input order or on repeated merges.
    """
    return newest_readings(current.select(*CURRENT_COLUMNS).unionByName(
        usable_readings(lines).select(*CURRENT_COLUMNS)), current.count() + lines.count())


def upsert_readings(spark: SparkSession, input_path: str, table_path: str, num_files: int = 8) -> None:
    """Merge landed lines into the current-readings table at `table_path`.

    The table is partitioned by the reading's month, and only months with new lines
    are read and replaced, each by at most `num_files` files sorted by natural key.
    The merged months are kept in the shared checkpoint folder before any is replaced.
    """
    checkpoint_base(spark)
    month = F.date_format("reading_ts", "yyyy-MM")
    fresh = current_readings(read_lines_table(spark, input_path)).withColumn("month", month).checkpoint()
    months = [r["month"] for r in fresh.select("month").distinct().collect()]  # at most twelve a year
    table = read_or_empty(spark, table_path, fresh.schema).where(F.col("month").isin(months))
    merged = newest_readings(table.unionByName(fresh), table.count() + fresh.count()).withColumn("month", month).checkpoint()
    keys = ["site", "cams", "param_id", "reading_ts"]
    (merged.repartition(num_files, *keys).sortWithinPartitions("month", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_path))


def latest_per_monitor(current_lines: DataFrame, monitors: DataFrame) -> DataFrame:
    """Last reading of each analyzer: greatest minute among lines with its cams,
    value and flag of the winning line of that minute, and its line count.

    The last minutes are found first, in a table as small as that of the analyzers, so only
    the lines of those minutes are sorted for the winner.
    """
    u = usable_readings(current_lines)
    per_cams = u.groupBy("cams").agg(F.max("reading_ts").alias("last_ts"), F.count(F.lit(1)).alias("n_lines")).join(
        F.broadcast(monitors.select("cams")), "cams", "left_semi")
    win = F.max(F.struct("landed_at", "source_file", "line_no", "value", "flag"))
    last = F.broadcast(per_cams.select("cams", F.col("last_ts").alias("reading_ts")))
    winners = u.join(last, ["cams", "reading_ts"]).groupBy("cams").agg(win.alias("l"))
    return monitors.select("monitor_id", "site", "cams").join(per_cams, "cams", "left").join(winners, "cams", "left").select(
        "monitor_id", "site", "last_ts", F.col("l.value").alias("value"), F.col("l.flag").alias("flag"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def current_for_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Current readings restricted to the natural keys in `keys`.

    Lines are semi-joined to the keys before the winner aggregation, so only
    matching lines are aggregated, on the partitioning the join produced.
    """
    natural = ["site", "cams", "param_id", "reading_ts"]
    u = usable_readings(lines).select(*CURRENT_COLUMNS)
    return _newest(u.join(keys.select(*natural).distinct(), natural, "left_semi"))


def reconcile_store(store_keyed: DataFrame, current: DataFrame) -> DataFrame:
    """Store readings against current landed readings of the same monitor minute."""
    s = store_keyed.select("site", "cams", "param_id", "reading_ts",
                           F.col("value").alias("store_value"), F.col("flag").alias("store_flag"))
    c = current.select("site", "cams", "param_id", "reading_ts",
                       F.col("value").alias("line_value"), F.col("flag").alias("line_flag"))
    j = s.join(c, ["site", "cams", "param_id", "reading_ts"])
    same = F.coalesce((F.col("store_value") == F.col("line_value"))
                      & (F.col("store_flag") == F.col("line_flag")), F.lit(False))
    return j.select("site", "cams", "param_id", "reading_ts", "store_value", "line_value",
                    "store_flag", "line_flag", same.alias("same"))


# ------------------------------------------------------------------ resumes

def done_files(import_log: DataFrame) -> DataFrame:
    """Files with at least one finished (`done`) import run."""
    return import_log.where(F.col("status") == "done").select("source_file").distinct()


def pending_lines(lines: DataFrame, import_log: DataFrame) -> DataFrame:
    """Lines of files without a finished run (never run, failed or running)."""
    return lines.join(done_files(import_log), "source_file", "left_anti")


def resumed_readings(lines: DataFrame, import_log: DataFrame) -> DataFrame:
    """Readings a resumed import loads: every line of every pending file."""
    return split_readings(pending_lines(lines, import_log))
