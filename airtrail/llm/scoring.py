"""Cross-entropy difference between a target and a background language model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table

PRIOR = 20.0  # weight of the next shorter context, in counts of the background
BLOCK_CHARS = 8 << 20  # of text that is counted and scored together
PART_CHARS = 16 << 20  # of text whose words and pairs are added up together
BOUND = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for what comes before it
PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
HASH_BITS = 56


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text and its end, and of each with the word before it; ASCII letters in lower case.

    Those of words are odd, those of pairs even.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.append(np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64), BOUND)
    shift, one = np.uint64(64 - HASH_BITS), np.uint64(1)
    return hashes >> shift | one, (np.roll(hashes, 1) * PAIR + hashes) >> shift & ~one


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    """64-bit integers from their compressed byte planes."""
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _split(rows: pd.DataFrame) -> tuple[pd.DataFrame, set]:
    """The documents of a block, and its target ids, which stand in rows without a text."""
    return rows[rows["text"].notna()], set(rows["id"][rows["text"].isna()])


def _block_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and pairs of a block in order, with their counts in its target documents and in all."""
    docs, targets = _split(rows)
    found: dict[bool, list] = {True: [np.zeros(0, np.uint64)], False: [np.zeros(0, np.uint64)]}
    for key, text in zip(docs["id"], docs["text"]):
        found[key in targets].extend(grams(text))
    target = np.concatenate(found[True])
    keys, background = np.unique(np.concatenate([target, *found[False]]), return_counts=True)
    return keys, np.bincount(np.searchsorted(keys, target), minlength=len(keys)), background


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one part of all words and pairs; each block gets back the sums of its own, in its order."""
    held = [np.cumsum(_unpacked(k)) for k in rows["keys"]]
    keys, place = np.unique(np.concatenate(held), return_inverse=True)
    sums = []
    for model in ("target", "background"):
        counts = np.concatenate([_unpacked(c) for c in rows[model]])
        sums.append(np.bincount(place, counts, len(keys)).astype(np.int64))  # exact below 2 ** 53
    ends = np.cumsum([len(k) for k in held])[:-1]
    words = keys % 2 == 1
    once = np.arange(len(rows)) == 0
    return pd.DataFrame({
        "block": rows["block"], "part": rows["part"],
        "target": [_packed(s) for s in np.split(sums[0][place], ends)],
        "background": [_packed(s) for s in np.split(sums[1][place], ends)],
        "vocabulary": once * words.sum(), "target_words": once * sums[0][words].sum(), "all_words": once * sums[1][words].sum()})


def _placed(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the distinct words or pairs of a text stand in `keys`, which of them comes at each place, and how often each."""
    distinct, order, own = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.searchsorted(keys, distinct), order, own


def _loss(n: np.ndarray, words: tuple, pairs: tuple, total: int, vocabulary: int, prior: float, learned: bool) -> float:
    """Mean loss in nats of each word after the one before it, smoothed with the word alone and that with even odds.

    `words` and `pairs` are those of a text as `_placed` gives them.  If the model learned
    from this text, the text's own counts are taken off first.
    """
    of_word, of_pair = ((n[at] - own if learned else n[at])[order] for at, order, own in (words, pairs))
    if learned:
        total -= len(of_word)
    alone = (of_word + prior / vocabulary) / (total + prior)
    return float(-np.log((of_pair + prior * alone) / (np.roll(of_word, 1) + prior)).mean())


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Score documents by how much better a target model predicts them.

    `target` holds the ids of the documents that the target model learns from; the
    background model learns from all of them.  Both are smoothed models of words and
    word pairs over the one vocabulary of all documents, which grows with them.  A
    document is scored by what the models learned from the others.  The smoothing of the
    target follows its size, so that being smaller alone costs it nothing.
    Returns the id, `n_symbols` (the words and the end of the text), `target_loss`,
    `background_loss` (per symbol) and `difference`: below zero is closer to the target.

    Documents are dealt into blocks.  A block sends the counts of its distinct words and
    pairs, packed by ranges of their hashes, and gets back their sums over all blocks.  So
    no word, however frequent, costs more than one count for each block.

    Null and empty texts have no symbols and null losses.  Repeated rows are counted
    and scored each; a null id is never a target.  Without target documents the target
    model gives even odds.
    """
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marks = target.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.lit(None).cast("string").alias("text")).distinct()
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    block = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")),
                   F.lit(chars // BLOCK_CHARS + 1)).alias("block")
    blocks = source.unionByName(marks).select(block, "id", "text").groupBy("block")
    n_parts = chars // PART_CHARS + 1
    bounds = np.array([(i << HASH_BITS) // n_parts for i in range(1, n_parts)], np.uint64)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys, *counts = _block_counts(rows)
        ends = np.searchsorted(keys, bounds)
        parts = [np.split(a.astype(np.int64), ends) for a in (keys, *counts)]
        return pd.DataFrame([
            (rows["block"].iloc[0], i, _packed(np.diff(k, prepend=0)), _packed(t), _packed(b))
            for i, (k, t, b) in enumerate(zip(*parts)) if len(k)], columns=["block", "part", "keys", "target", "background"])

    counted = blocks.applyInPandas(count, "block long, part long, keys binary, target binary, background binary")
    sums = saved(counted.groupBy("part").applyInPandas(
        _add_up, "block long, part long, target binary, background binary, vocabulary long, target_words long, "
                 "all_words long"), "word-counts")
    vocabulary, *totals = [n or 0 for n in sums.agg(F.sum("vocabulary"), F.sum("target_words"), F.sum("all_words")).first()]
    priors = [PRIOR * total / totals[1] if total else PRIOR for total in totals]

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        docs, targets = _split(rows)
        hashes = [grams(text) for text in docs["text"]]
        every = np.concatenate([np.zeros(0, np.uint64), *(g for both in hashes for g in both)])
        keys, _ = np.unique(every, return_counts=True)  # without counts numpy hashes first, which takes longer here
        del every
        known = known.sort_values("part")
        models = [np.concatenate([np.zeros(0, np.int64), *map(_unpacked, known[m])]) for m in ("target", "background")]
        scored = []
        for key, (words, pairs) in zip(docs["id"], hashes):
            placed = _placed(keys, words), _placed(keys, pairs)
            losses = [_loss(n, *placed, total, vocabulary, prior, learned) if len(words) else None
                      for n, total, prior, learned in zip(models, totals, priors, (key in targets, True))]
            scored.append((key, len(words), *losses))
        return pd.DataFrame(scored, columns=["id", "n_symbols", "target_loss", "background_loss"]).astype(
            {"target_loss": "float64", "background_loss": "float64"})

    scored = blocks.cogroup(sums.select("block", "part", "target", "background").groupBy("block")).applyInPandas(
        score, "id string, n_symbols long, target_loss double, background_loss double")
    return scored.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_symbols", "target_loss",
                         "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("difference"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored against those labelled as good and not toxic."""
    good = table(spark, data_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return cross_entropy_difference(table(spark, data_dir, "documents"), good)
