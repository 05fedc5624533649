"""Periodic runs: stretches of words that repeat with a fixed period.

A run of period q is a pair of equal stretches q words apart that can be extended
neither to the left nor to the right: a maximal pair.  Suffixes are sorted and the tree
of their common starts is climbed from its leaves.  Each node lists the places of its
suffixes together with the word to their left.  Two places from different branches agree
for exactly the node's depth; if the words to their left differ too, the pair is maximal.
Where the distance is short against the depth, the pair is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
RUN = "struct<start:long,length:long,period:long>"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and how many words each shares with the next.

    Ranks by the first 1, 2, 4, ... words; the same ranks then measure the common starts.
    """
    n = len(codes)
    rank = np.append(codes + 1, 0)
    levels, step = [rank], 1
    while step < n and rank.max() < n:
        following = np.append(rank[step:-1], np.zeros(step, np.int64))
        _, found = np.unique(rank[:-1] * (n + 1) + following, return_inverse=True)
        rank, step = np.append(found + 1, 0), 2 * step
        levels.append(rank)
    order = np.argsort(rank[:-1])
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(n - 1, 0), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        same = (ranks[a] == ranks[b]) * (1 << level)
        a, b, common = a + same, b + same, common + same
    return order, common


def _join(one: list[int], other: list[int], depth: int, left: list[int], least: int,
          runs: dict[tuple[int, int], int]) -> list[int]:
    """Join two branches of a node `depth` words deep and note the runs between them.

    Within a third of the depth, equal stretches stand a period apart, and all but the
    first follow the same word.  So the nearest place on each side is enough.
    """
    many, few = (one, other) if len(one) >= len(other) else (other, one)
    reach = depth // (least - 1)
    for place in few:
        at = bisect_left(many, place)
        for near in many[max(at - 1, 0):at + 1]:
            period = abs(place - near)
            if period <= reach and left[place] != left[near]:
                stretch = (min(place, near), depth + period)
                runs[stretch] = min(period, runs.get(stretch, period))
    if 8 * len(few) < len(many):
        for place in few:
            many.insert(bisect_left(many, place), place)
    else:
        many += few
        many.sort()
    return many


def periodic_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of at least `min_words` words and `min_repeats` periods."""
    shallowest = min_words - max(1, min_words // min_repeats)  # what the shortest run's two stretches share
    if len(set(zip(*(words[i:] for i in range(shallowest))))) > len(words) - shallowest:
        return []  # no stretch that long occurs twice
    numbers: dict = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    order, common = suffix_order(np.array(codes, np.int64))
    left = [-1, *codes]
    runs: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, list[int]]] = []  # branches and what they share with the next, ever deeper
    for place, shared in zip(order.tolist(), [*common.tolist(), 0]):
        branch = [place]
        while waiting and waiting[-1][0] >= shared:
            depth, before = waiting.pop()
            branch = _join(before, branch, depth, left, min_repeats, runs)
        if shared >= shallowest:
            waiting.append((shared, branch))
    return sorted((start, length, period) for (start, length), period in runs.items() if length >= min_words)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words less those that a run repeats: all of it after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(change)) if not covered]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: the id, `n_words`, `runs` and `collapsed`, the text with each run cut to one period.

    Words are parted by ASCII white space, and the words kept are joined by single
    spaces.  `runs` is ordered by start, then length.  Null and empty texts have no
    words and no runs.  Each text is searched whole, in memory that grows with its
    length.  Repeated rows and null ids are treated one by one.
    """
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                words = text.split()
                runs = periodic_runs(words, min_words, min_repeats)
                rows.append((key, len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                             b" ".join(without_repeats(words, runs))))
            yield pd.DataFrame(rows, columns=["id", "n_words", "runs", "collapsed"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInPandas(search, f"id {kind}, n_words long, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string")).withColumnRenamed("id", id_col)
