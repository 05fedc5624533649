"""Landed reading lines: reading them and splitting them into raw fields.

A landed line is split on every comma with no quoting rules.  A line with
fewer than twelve fields (an empty line has one) cannot be a reading and goes
to quarantine; fields after the twelfth are dropped.  A header line is an
ordinary reading at this stage; the acceptance filters drop it later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.functions.text import field, fields_of, is_header, n_fields
from airtrail.functions.time import clock_minute
from airtrail.schema import LINES_SCHEMA, N_FIELDS, READING_FIELDS


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines stored as Parquet: source_file, line_no, line, landed_at."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


# Largest per-split table (about 100 bytes a row) broadcast to attach line numbers.
MAX_BROADCAST_SPLITS = 500_000


def _max_splits(raw: DataFrame) -> int:
    """Upper bound on distinct (file, split) pairs of a file scan: each input
    partition holds whole small files plus at most one piece of a large one."""
    return len(raw.inputFiles()) + raw.rdd.getNumPartitions()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as lines with their file path and 1-based line number.

    Files are read as plain text (no quoting, no inference) and may be split
    across tasks.  Line numbers are exact without a pass over whole files in
    one task: each split counts its lines, a small aggregate gives every split
    the number of lines before it in its file, and each line adds its position
    within its split.  `landed_at` is the file's modification time.  Only a
    newline ends a line, so a Windows carriage return stays in the text.

    The per-split table has at most one row per file plus one per input
    partition, a bound known before any data is read; under
    `MAX_BROADCAST_SPLITS` it is broadcast so the lines themselves are never
    shuffled, and above it the join shuffles instead.
    """
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    blocks = raw.groupBy("source_file", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id"))
    before = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    blocks = blocks.select("source_file", "block_start", "first_row_id", "lines_before")
    if _max_splits(raw) <= MAX_BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    return (
        raw.join(blocks, ["source_file", "block_start"])
        .select(
            "source_file",
            (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1)
            .cast("bigint").alias("line_no"),
            "line",
            "landed_at",
        )
    )


def with_computed(df: DataFrame, keep: list[str], exprs: dict[str, Column]) -> DataFrame:
    """Select `keep` plus computed columns, evaluating each expression once.

    The computed columns come out of a one-row `inline` generator.  A later
    filter on them stays above the generator instead of being pushed below
    with the expression copied into it, so an expensive expression (a line
    split, a date parse) is never evaluated twice for one row.
    """
    one_row = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(one_row))


def line_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add `fields` (the comma split) and `n_fields` to landed lines."""
    keep = list(lines.columns) if keep is None else list(keep)
    split = lines.select(*keep, fields_of("line").alias("_fields"))
    return with_computed(split, keep, {
        "fields": F.col("_fields"), "n_fields": n_fields("_fields").cast("int")})


def split_readings(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Lines with at least twelve fields, as the twelve raw text fields.

    `keep` lists the line columns carried along (for example landed_at).
    The line is split once; the fields are read from the split array.
    """
    keep = list(keep)
    split = lines.select(*keep, fields_of("line").alias("_fields"))
    parsed = with_computed(split, keep, {
        "_n": n_fields("_fields"),
        **{name: field("_fields", i) for i, name in enumerate(READING_FIELDS)}})
    return parsed.where(F.col("_n") >= N_FIELDS).drop("_n")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be a reading: fewer than twelve fields, unchanged."""
    return (
        line_fields(lines)
        .where(F.col("n_fields") < N_FIELDS)
        .select("source_file", "line_no", "line", "n_fields")
    )


def non_header_readings(lines: DataFrame, keep=("source_file", "line_no")) -> DataFrame:
    """Split readings without header lines (first field exactly `year`)."""
    return split_readings(lines, keep).where(~is_header("year"))


def usable_readings(lines: DataFrame, keep=("source_file", "line_no", "landed_at")) -> DataFrame:
    """Readings whose five date parts form a real clock minute, with `reading_ts`.

    Header lines and impossible dates (hour 24, 31 November, non-digits) drop out.
    """
    readings = split_readings(lines, keep)
    ts = clock_minute("year", "month", "day", "hour", "minute")
    typed = with_computed(readings, readings.columns, {"reading_ts": ts})
    return typed.where(F.col("reading_ts").isNotNull())


def read_readings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Landed text files as readings: file, line number and twelve raw fields.

    Lines are split on every comma with no quoting rules; quotes, blanks and
    trailing empty fields stay, and fields after the twelfth are dropped.  A
    header line is an ordinary reading.  By default a line with fewer than
    twelve fields is left out (see `quarantined_lines`); with `strict` it
    fails the job instead.
    """
    lines = read_text_lines(spark, path)
    if strict:
        short = F.size(fields_of("line")) < N_FIELDS
        lines = lines.withColumn("line", F.when(short, F.raise_error(
            F.concat(F.lit("short reading line: "), F.col("source_file"), F.lit(":"),
                     F.col("line_no").cast("string")))).otherwise(F.col("line")))
    return split_readings(lines, keep=("source_file", "line_no", "landed_at"))
