"""Benchmark passages inside documents, by a prefix-filtered containment join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import LOWER, UPPER, saved, table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
LEAK_SHARE = 20  # a document leaks when one in this many of its words is hit
BLOCK_BYTES = 8 << 20

MARKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case, and non-ASCII characters."""
    spaced = F.translate(text, UPPER + MARKS, LOWER + " " * len(MARKS))
    return F.array_remove(F.split(spaced, " "), "")


def _positions(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each position of each document, with the hash of the shingle there.

    Position -1 stands for the document itself, so a document without hits stays.
    The word array is only referred to; it isn't copied for each position.
    """
    at = docs.select("*", F.explode(F.sequence(F.lit(-1), F.col("n_words") - 1)).alias("i"))
    hashes = [F.when((F.col("i") >= 0) & (F.col("i") + n <= F.col("n_words")),
                     F.xxhash64(*[F.get("words", F.col("i") + k) for k in range(n)])) for n in lengths]
    if len(hashes) == 1:
        return at.withColumn("shingle", hashes[0])
    return at.withColumn("shingle", F.explode(F.array(*hashes)))


def _blocks(df: DataFrame, size: Column) -> list[DataFrame]:
    """`df` in parts of about BLOCK_BYTES each, small enough to broadcast."""
    total = df.agg(F.sum(size)).first()[0] or 0
    n = 1 + int(total) // BLOCK_BYTES
    part = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [F.broadcast(df.where(part == i) if n > 1 else df) for i in range(n)]


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats benchmark items.

    Every `window` consecutive words of an item are a window; a shorter item is one
    window.  Returns for each document the id, `n_words`, `n_hit` (its words inside an
    occurrence of a window) and `items` (sorted ids, as strings, of items with windows
    that occur).

    The shingles of a window are ordered by how often all documents hold them.  A
    document that contains the window must contain its rarest shingle, so only that
    one is joined.  Its place then gives the only possible start, which has to leave
    room for the window, and the words there are compared one by one.  The windows
    are broadcast in blocks of bounded size, each with its own pass over the documents.

    A null or empty text has no words.  Items without words or with a null id aren't
    reported, though words of the latter are hit.  Equal rows count as one document;
    rows that share an id but not their text are reported each.
    """
    text = F.col(text_col)
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("content"),
                       words_of(F.coalesce(text, F.lit(""))).alias("words"))
    docs = docs.withColumn("n_words", F.size("words"))
    start = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    windows = saved(
        items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
        .where(F.size("words") > 0).select("item", "words", F.explode(start).alias("at"))
        .groupBy(F.expr(f"slice(words, at + 1, {int(window)})").alias("window"))
        .agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-windows")

    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    lengths = [r[0] for r in windows.select(length).distinct().collect()] or [SHINGLE_WORDS]
    places = windows.select("window", "items", length.alias("n"), F.explode(
        F.sequence(F.lit(0), F.size("window") - length)).alias("offset"))
    shingle = reduce(lambda rest, n: F.when(F.col("n") == n, F.xxhash64(
        *[F.get("window", F.col("offset") + k) for k in range(n)])).otherwise(rest), lengths, F.lit(None))
    places = places.withColumn("shingle", shingle)

    known = saved(places.select("shingle").distinct(), "benchmark-shingles")
    counts = [_positions(docs, lengths).select("shingle").join(block, "shingle").groupBy("shingle").count()
              for block in _blocks(known, F.lit(16))]
    rarity = saved(reduce(DataFrame.unionByName, counts), "shingle-counts")
    anchors = saved(places.join(rarity, "shingle").groupBy("window", "items").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")).select(
        "window", "items", "rarest.shingle", "rarest.offset"), "rarest-shingles")

    begin, size = F.col("i") - F.col("offset"), F.size("window")
    fits = (begin >= 0) & (begin + size <= F.col("n_words"))
    found = F.when(fits, F.slice("words", begin + 1, size) == F.col("window")).otherwise(False)
    weight = F.octet_length(F.concat_ws(" ", "window")) + F.octet_length(F.concat_ws(" ", "items")) + 300
    hits = [_positions(docs, lengths).join(block, "shingle", "left").withColumn("found", found)
            .where(F.col("found") | (F.col("i") == -1))
            .select("id", "content", "n_words", F.when(F.col("found"), F.struct(
                begin.alias("start"), (begin + size).alias("end"))).alias("span"),
                F.when(F.col("found"), F.col("items")).alias("items"))
            for block in _blocks(anchors, weight)]
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    return reduce(DataFrame.unionByName, hits).groupBy("id", "content").agg(
        F.first("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"),
        F.collect_set("items").alias("lists")).select(
        F.col("id").alias(id_col), "n_words", covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("lists"))).alias("items"))


def leaks(hits: DataFrame) -> Column:
    """Whether enough of the document's words are hit to count as contaminated."""
    return (hits["n_hit"] > 0) & (LEAK_SHARE * hits["n_hit"] >= hits["n_words"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's benchmark hits, with a digest of the items and the verdict."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                       leaks(hits).alias("contaminated"))
