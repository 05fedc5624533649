"""Token counts under a unigram vocabulary, shared between words through a trie."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_COST = 10.0
ROUNDS = 3
CACHED_WORDS = 200_000
CACHED_CHARS = 64


def ranked_scores(model_path: str) -> dict[str, float]:
    """Log probabilities of the model's ordinary pieces by Zipf's law over their order: where learning starts."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


class TrieCounter:
    """Splits words under a unigram vocabulary and counts their tokens.

    New words are taken in sorted order, which walks their trie depth first: the
    forward scores of a prefix are computed once and serve every word below it.
    Each word's count is stored at its end.  A character that no piece covers counts
    as its UTF-8 bytes, at a cost below every piece.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        #: every suffix of every piece; those that aren't pieces themselves have no score
        self.scores = {p[i:]: None for p in scores for i in range(len(p))} | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_COST
        self.ends: dict[str, int] = {}

    def _walk(self, words: Iterable[str]) -> Iterator[tuple[str, str, list[int], list[int]]]:
        """Each word with its path in the trie and, for each place on it, the tokens so far and where the last one starts."""
        best, tokens, starts, last = [0.0], [0], [0], ""
        scores = self.scores
        for word in sorted(words):
            path = WORD_START + word
            depth = len(os.path.commonprefix((last, path)))
            del best[depth + 1:], tokens[depth + 1:], starts[depth + 1:]
            for end in range(depth + 1, len(path) + 1):
                top, begin = best[end - 1] + self.unknown, end - 1
                count = tokens[end - 1] + len(path[end - 1].encode("utf-8", "replace"))
                for start in range(end - 1, -1, -1):
                    suffix = path[start:end]
                    if suffix not in scores:
                        break
                    score = scores[suffix]
                    if score is not None and best[start] + score > top:
                        top, count, begin = best[start] + score, tokens[start] + 1, start
                best.append(top)
                tokens.append(count)
                starts.append(begin)
            yield word, path, tokens, starts
            last = path

    def add(self, words: Iterable[str]) -> dict[str, int]:
        """Token counts of distinct words."""
        return {word: tokens[-1] for word, _, tokens, _ in self._walk(words)}

    def used(self, counts: dict[str, int]) -> Counter:
        """How often each piece is used by words that occur that often."""
        found: Counter = Counter()
        for word, path, _, starts in self._walk(counts):
            end = len(path)
            while end:
                found[path[starts[end]:end]] += counts[word]
                end = starts[end]
        return found

    def count(self, texts: list[list[str]]) -> list[int]:
        """Token counts of texts given as lists of words."""
        ends = self.ends
        new = self.add(set().union(*texts).difference(ends))
        if len(ends) < CACHED_WORDS:  # the words met first are the frequent ones
            ends.update((w, n) for w, n in new.items() if len(w) <= CACHED_CHARS)
        return [sum([ends[w] if w in ends else new[w] for w in words]) for words in texts]


@lru_cache(maxsize=1)
def trie_counter(scores: tuple[tuple[str, float], ...]) -> TrieCounter:
    """One counter for all tasks of a Python worker."""
    return TrieCounter(dict(scores))


def learned_scores(docs: DataFrame, start: dict[str, float], text_col: str = "text", rounds: int = ROUNDS) -> dict[str, float]:
    """Log probabilities of the pieces in `start`, learned from all words of the documents.

    Each round splits every distinct word by the scores so far and takes the pieces'
    shares of all tokens, with one added to each count, as the next scores.  Only the
    counts of the pieces reach the driver.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter(w for text in batch["text"] for w in text.split())
            yield pd.DataFrame({"word": list(words), "n": list(words.values())}).astype({"word": "object", "n": "int64"})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    words = saved(texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    scores = start
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))

        def use(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counter, found = trie_counter(shared.value), Counter()
            for batch in batches:
                found.update(counter.used(dict(zip(batch["word"], batch["n"]))))
            known = {p: n for p, n in found.items() if p in start}
            yield pd.DataFrame({"piece": list(known), "n": list(known.values())}).astype({"piece": "object", "n": "int64"})

        used = dict(words.mapInPandas(use, "piece string, n long").groupBy("piece").agg(F.sum("n")).collect())
        total = math.log(sum(used.values()) + len(start))
        scores = {p: math.log(used.get(p, 0) + 1) - total for p in start}
    return scores


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's id, `n_words` and `n_tokens`.

    Words are runs of non-space characters.  Null and empty texts have none.
    Repeated rows are counted one by one, and ids may be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = trie_counter(shared.value)
        for batch in batches:
            words = [t.split() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_words": list(map(len, words)), "n_tokens": counter.count(words)})

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in the folder TOKENIZER_DIR
    and scores learned from the documents."""
    docs = table(spark, data_dir, "documents")
    start = ranked_scores(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return token_counts(docs, learned_scores(docs, start))
