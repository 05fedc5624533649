"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table, without_white_space

PREFIX_CHARS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict | None = None) -> DataFrame:
    """Group texts that are equal once white space is removed.

    Returns one row per input row: the id, `keep_id` (the row of its group that
    stays: most characters in the original text, then smallest id), `group_size`,
    `kept`, and the columns of `carry` (name to expression over `docs`).

    Rows are first grouped by normalised length and prefix hash, which one scan
    yields together.  Only texts in groups of two or more are hashed in full.
    Groups are aggregated before the shuffle, and their result is joined back, so
    a group that holds a third of all rows is never gathered in one task.

    A null text counts as empty.  Rows that repeat an id are separate members of
    their group, each kept if it has the id that stays.  A null id sorts first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"),
                       without_white_space(text).alias("body"),
                       *[c.alias(f"carry_{n}") for n, c in (carry or {}).items()])
    size, prefix = F.octet_length("body"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS))
    shared = saved(rows.groupBy(size.alias("size"), prefix.alias("prefix")).agg(F.count("*").alias("n"))
                   .where("n > 1").select("size", "prefix", F.lit(True).alias("open")), "shared-prefixes")
    hashed = saved(rows.withColumns({"size": size, "prefix": prefix})
                   .join(shared, ["size", "prefix"], "left")
                   .withColumn("full", F.when(F.col("open"), F.sha2("body", 256)))
                   .drop("body", "prefix", "open"), "content-hashes")
    groups = hashed.where("full IS NOT NULL").groupBy("size", "full").agg(
        F.count("*").alias("n"), F.min(F.struct((-F.col("chars")).alias("fewest"), "id")).alias("first"))
    keep = F.when(F.col("n").isNotNull(), F.col("first.id")).otherwise(F.col("id"))
    return hashed.join(groups.where("n > 1"), ["size", "full"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        *[F.col(f"carry_{n}").alias(n) for n in carry or {}])


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and a digest of its text."""
    body = without_white_space(F.coalesce("text", F.lit("")))
    return exact_duplicates(table(spark, data_dir, "documents"), carry={"text_sha256": F.sha2(body, 256)})
