"""Reshaping readings: salt and row key, wide readings to cells and back.

A stored reading is keyed by a salt followed by its identifying fields, so
rows close in time spread over the key space.  The cell store holds one row
per (row key, family, qualifier, version); a scan sees only the newest
version of each cell, and a wide reading gathers a row key's cells back into
named fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.functions.text import decimal_value
from airtrail.schema import FAMILY_OF, READING_FIELDS, WIDE_FIELDS

SALT_BUCKETS = 10_000


def salt_of(cols: list[str | Column], buckets: int = SALT_BUCKETS) -> Column:
    """A salt 1..buckets, zero-padded to at least four digits.

    The salt is a hash of `cols`, not a random draw, so a retried task or a
    rerun of the same input produces the same keys.
    """
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.format_string("%04d", F.pmod(h, F.lit(buckets)) + 1)


def with_salt(df: DataFrame, cols: list[str | Column], buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add a `salt` column hashed from `cols`."""
    return df.withColumn("salt", salt_of(cols, buckets))


def row_key_of(salt: Column | str = "salt") -> Column:
    """`{salt}{year}/{month}/{day}-{hour}:{minute}-{region}-{param_id}-{site}-{cams}`."""
    s = F.col(salt) if isinstance(salt, str) else salt
    return F.concat(
        s, F.col("year"), F.lit("/"), F.col("month"), F.lit("/"), F.col("day"), F.lit("-"),
        F.col("hour"), F.lit(":"), F.col("minute"), F.lit("-"), F.col("region"), F.lit("-"),
        F.col("param_id"), F.lit("-"), F.col("site"), F.lit("-"), F.col("cams"))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add `row_key` built from the salt and the raw field texts."""
    return df.withColumn("row_key", row_key_of("salt"))


def to_cells(df: DataFrame, version: int | Column) -> DataFrame:
    """One cell per field of each reading: row_key, family, qualifier, version, value.

    Every field yields a cell, an empty text included; only a null field
    (absent in sparse input) yields none.
    """
    v = version if isinstance(version, Column) else F.lit(version).cast("bigint")
    cells = F.array(*[
        F.struct(F.lit(FAMILY_OF[name]).alias("family"), F.lit(name).alias("qualifier"),
                 F.col(name).alias("value"))
        for name in READING_FIELDS
    ])
    return (
        df.select("row_key", v.alias("version"), F.inline(cells))
        .where(F.col("value").isNotNull())
        .select("row_key", "family", "qualifier", "version", "value")
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """Keep the newest version of each (row_key, family, qualifier)."""
    newest = F.max(F.struct("version", "value")).alias("c")
    return cells.groupBy("row_key", "family", "qualifier").agg(newest).select(
        "row_key", "family", "qualifier", "c.version", "c.value")


def from_cells(cells: DataFrame, fields: tuple[str, ...] = WIDE_FIELDS,
               with_version: bool = True) -> DataFrame:
    """Gather cells into one wide reading per row key, newest versions only.

    One aggregation per row key does both the latest-version pick and the
    pivot: for each expected (family, qualifier) it keeps the greatest
    (version, value) among matching cells.  Copies of a cell row change
    nothing, a field whose cell is absent stays null, and a cell under an
    unexpected family (a site cell under `data`) is not seen.
    `version_ms` is the greatest version among the row's cells.

    Without `with_version`, only the cells of the requested fields are read
    (the family and qualifier test reaches the Parquet scan) and row keys
    with none of them give no row.
    """
    if not with_version:
        wanted = F.lit(False)
        for name in fields:
            wanted = wanted | ((F.col("family") == FAMILY_OF[name]) & (F.col("qualifier") == name))
        cells = cells.where(wanted)
    aggs = []
    for name in fields:
        match = (F.col("family") == FAMILY_OF[name]) & (F.col("qualifier") == name)
        aggs.append(F.max(F.when(match, F.struct("version", "value"))).alias(name))
    if with_version:
        aggs.append(F.max("version").alias("version_ms"))
    wide = cells.groupBy("row_key").agg(*aggs)
    out = ["row_key", *[F.col(f"{n}.value").alias(n) for n in fields]]
    return wide.select(*out, *(["version_ms"] if with_version else []))


def with_measure(df: DataFrame, col: str = "value") -> DataFrame:
    """Read the value text as a double; an unreadable accepted value fails the job."""
    return df.withColumn(col, decimal_value(col))
