"""Tables that analysts and auditors start from.

`analysis_ready` types and tidies landed readings, `validity_history` keeps every
version of a reading with the time it was current, and `rekeyed_cells` rebuilds the
cell store so that readings imported twice become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.functions.text import is_decimal, strip_trailing_cr
from airtrail.operators.reshape import salt_of
from airtrail.plans.imports import CURRENT_COLUMNS, newest_readings
from airtrail.plans.revisions import NATURAL_KEY, unusable_lines
from airtrail.schema import UNFLAGGED
from airtrail.sources.lines import read_lines_table, usable_readings
from airtrail.sources.store import checkpoint_base, read_cells, read_or_empty, write_sorted

TEXTS = ["param_name", "value", "flag"]
YEAR_CHARS = 4


def tidy_site(site: Column | str) -> Column:
    """A site code without blanks around it and without leading zeros, so 08 and 8 are one."""
    return F.regexp_replace(F.regexp_replace(site, r"^[ \t]+|[ \t]+$", ""), r"^0+(?=[0-9])", "")


# ---------------------------------------------------------- analysis-ready

def analysis_ready(lines: DataFrame, parameters: DataFrame) -> DataFrame:
    """Landed readings with typed values, units and one spelling of sites and flags.

    Each analyzer minute stands once, from the line that landed last.  `value` is null
    if its text is no number, `flag_code` is null for an unflagged reading, and `valid`
    tells rows that have a value and no flag.
    """
    rows = usable_readings(lines).select(*CURRENT_COLUMNS).withColumn("site", tidy_site("site"))
    flag = strip_trailing_cr("flag")
    typed = newest_readings(rows, lines.count()).select(
        *NATURAL_KEY, F.when(is_decimal("value"), F.col("value").try_cast("double")).alias("value"),
        F.when(flag != UNFLAGGED, F.replace(flag, F.lit('"'), F.lit(""))).alias("flag_code"))
    units = parameters.select("param_id", "description", "units")
    return typed.join(units, "param_id", "left").select(
        *NATURAL_KEY, "description", "units", "value", "flag_code",
        (F.col("value").isNotNull() & F.col("flag_code").isNull()).alias("valid"))


def write_analysis_ready(spark: SparkSession, lines_path: str, parameters_path: str, table_path: str,
                         quarantine_path: str, num_files: int) -> None:
    """Write the analysis-ready readings, sorted by their key, and the unusable lines beside them."""
    lines = read_lines_table(spark, lines_path)
    write_sorted(analysis_ready(lines, spark.read.parquet(parameters_path)), table_path, NATURAL_KEY, num_files, "overwrite")
    unusable_lines(lines).write.mode("overwrite").parquet(quarantine_path)


# -------------------------------------------------------- validity history

def _landings(readings: DataFrame) -> DataFrame:
    """What each landing made of a reading: its last line of that moment."""
    last = F.max(F.struct("source_file", "line_no", *TEXTS)).alias("last")
    return readings.groupBy(*NATURAL_KEY, "landed_at").agg(last).select(
        *NATURAL_KEY, F.col("landed_at").alias("valid_from"), F.col("landed_at").alias("confirmed_at"),
        *[f"last.{c}" for c in TEXTS])


def _versions(landings: DataFrame) -> DataFrame:
    """Join landings that agree with the one before into versions, each ended by the next.

    A version is told by the landing that opens it, so the landings stay in the order in which
    they were sorted.  A landing without a time comes first and takes that of the next in its version.
    """
    by_key = Window.partitionBy(*NATURAL_KEY).orderBy("valid_from")
    texts = F.struct(*TEXTS)
    same = F.coalesce(texts == F.lag(texts).over(by_key), F.lit(False))
    goes_on = F.coalesce(texts == F.lead(texts).over(by_key), F.lit(False))
    opening = landings.select(
        *NATURAL_KEY, *TEXTS, "valid_from", same.alias("same"),
        F.when(goes_on, F.lead("valid_from").over(by_key)).alias("again_from"),
        F.lag("confirmed_at").over(by_key).alias("confirmed_before"),
        F.max("confirmed_at").over(Window.partitionBy(*NATURAL_KEY)).alias("confirmed_last")).where(~F.col("same"))
    following = F.lead(F.struct("valid_from", "confirmed_before")).over(by_key)
    return opening.withColumn("following", following).select(
        *NATURAL_KEY, F.coalesce("valid_from", "again_from").alias("valid_from"),
        F.col("following.valid_from").alias("valid_to"), *TEXTS,
        F.when(F.col("following").isNull(), F.col("confirmed_last")).otherwise(F.col("following.confirmed_before")).alias("confirmed_at"))


def validity_history(lines: DataFrame) -> DataFrame:
    """Every version of each landed reading with the period in which it was current.

    An exact resend starts no version; a value that returns after a correction does.
    `confirmed_at` is the landing of the last line that said the same.

    Finding the versions sorts by key.  Few readings have several lines, so the lines are dealt
    out by reading first and sorted once, in shuffle partitions instead of whole scan splits.
    """
    return _versions(_landings(usable_readings(lines).repartition(*NATURAL_KEY)))


def merged_history(history: DataFrame, lines: DataFrame) -> DataFrame:
    """`history` after lines that landed later: replaced versions are closed, new ones added.

    Lines no newer than what a reading's history has seen change nothing, so merging
    the same lines again has no effect.  Files are merged in the order they landed, and
    those of one moment together.
    """
    now = F.col("valid_to").isNull()
    known = history.where(now).select(*NATURAL_KEY, "valid_from", "confirmed_at", *TEXTS, F.col("confirmed_at").alias("seen"))
    landings = _landings(usable_readings(lines))
    rows = known.unionByName(landings.withColumn("seen", F.lit(None).cast("timestamp_ntz")))
    seen = F.max("seen").over(Window.partitionBy(*NATURAL_KEY))
    news = rows.withColumn("until", seen).where(
        F.col("seen").isNotNull() | F.col("until").isNull() | (F.col("valid_from") > F.col("until")))
    return history.where(~now).unionByName(_versions(news.drop("seen", "until")))


def update_history(spark: SparkSession, lines_path: str, table_path: str, num_files: int) -> None:
    """Merge landed lines into the history at `table_path`, replacing only the months they touch.

    The new months are kept in the shared checkpoint folder before any is replaced.
    """
    checkpoint_base(spark)
    month = F.date_format("reading_ts", "yyyy-MM")
    lines = read_lines_table(spark, lines_path)
    months = [r["month"] for r in usable_readings(lines).select(month.alias("month")).distinct().collect()]  # twelve a year
    empty = validity_history(lines.limit(0)).withColumn("month", month)
    table = read_or_empty(spark, table_path, empty.schema).where(F.col("month").isin(months)).drop("month")
    merged = merged_history(table, lines).withColumn("month", month).checkpoint()
    (merged.repartition(num_files, *NATURAL_KEY).sortWithinPartitions("month", *NATURAL_KEY, "valid_from")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_path))


# -------------------------------------------------------------- cell store

def reading_key(row_key: Column | str) -> Column:
    """A row key without its salt: all before the year is dropped.

    A key that has no four characters before its first slash has no salt and stays whole.
    """
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    slash = F.instr(key, "/")
    return F.when(slash > YEAR_CHARS, F.substring(key, slash - YEAR_CHARS, F.length(key))).otherwise(key)


def rekeyed_cells(cells: DataFrame) -> DataFrame:
    """All cell versions under keys without salt, so copies of a reading become one.

    Of different values written at one version the greatest stays.
    """
    return cells.groupBy(reading_key("row_key").alias("reading_key"), "family", "qualifier", "version").agg(
        F.max("value").alias("value"))


def rekey_store(spark: SparkSession, store_path: str, new_store_path: str, num_files: int) -> None:
    """Write the store anew under row keys whose salt depends on the reading alone."""
    key = F.col("reading_key")
    salted = F.when(F.instr(key, "/") > YEAR_CHARS, F.concat(salt_of([key]), key)).otherwise(key)
    cells = rekeyed_cells(read_cells(spark, store_path)).select(
        salted.alias("row_key"), "family", "qualifier", "version", "value")
    write_sorted(cells, new_store_path, ["row_key", "family", "qualifier"], num_files, "overwrite", deal_by=["row_key"])
