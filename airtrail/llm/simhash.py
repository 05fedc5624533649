"""Near duplicates by SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table
from airtrail.llm.components import components

SHINGLE_WORDS, MAX_BITS = 3, 3
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash: a bit is set when more than half of the shingle
    hashes set it.  Texts shorter than a shingle count as one; no words give 0."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles, total = iter([b" ".join(tokens)]), 1
    else:
        shingles = map(b" ".join, zip(*[islice(tokens, i, None) for i in range(words)]))
        total = len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    while digests := b"".join(map(xxhash.xxh64_digest, islice(shingles, BLOCK), repeat(SEED))):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))
    return of(text)


def _popcounts(half: Column) -> Column:
    """The 32 bits of `half` as 16 fields of two bits, each the number of ones in its segment."""
    return half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs `a` < `b` of distinct fingerprints (column `fp`) that differ in at most `max_bits` bits.

    A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
    Manhattan distance of two embeddings never exceeds their bit distance.  Two
    fingerprints within three bits are within one bit in one of their halves, so
    its 16 counts are equal or differ by one in one place.  Each half is a cell of a
    grid; a fingerprint looks in its own cell and in those one step up.  The pair is
    then held to the Manhattan bound over both halves and to the exact bit distance.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    cells = prints.select("fp", F.posexplode(F.array(_popcounts(low), _popcounts(high))).alias("half", "cell"))
    field = lambda i: F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3))
    steps = F.array(F.lit(0).cast("long"), *[F.when(field(i) < 2, F.lit(1 << 2 * i).cast("long")) for i in range(16)])
    probes = cells.select(F.col("fp").alias("x"), "half", "cell", F.explode(steps).alias("step")).where(
        "step IS NOT NULL").select("x", "half", (F.col("cell") + F.col("step")).alias("cell"), "step")
    x, y = F.col("x"), F.col("y")
    bits = F.bit_count(x.bitwiseXOR(y))
    return probes.alias("p").join(
        cells.select(F.col("fp").alias("y"), "half", "cell").alias("c"),
        (F.col("p.half") == F.col("c.half")) & (F.col("p.cell") == F.col("c.cell"))
        & ((F.col("step") > 0) | (x < y)) & (bits <= max_bits)).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to.

    Returns the id, `fingerprint` (16 hexadecimal digits) and `component_id`, the
    smallest id that links of at most `max_bits` differing bits reach.  Documents
    with equal fingerprints are linked once, through the fingerprint.  Null texts
    have no words and fingerprint zero; null ids never name a group that has others.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words).alias("fp")),
                 "fingerprints")
    prints = saved(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(prints.select("fp"), max_bits), "fingerprint-links")
    placed = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(firsts, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copy documents within three bits of each other."""
    return simhash_groups(table(spark, data_dir, "documents"))
