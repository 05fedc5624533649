"""Packing token sequences by best fit over a histogram of lengths."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airtrail.llm.common import saved, table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000  # some 60 MB; a larger memory saves no time
CACHED_CHARS = 64
PART_ROWS = 100_000


def splits_at_words(tokenizer_json: str) -> bool:
    """Whether a tokenizer lower-cases, drops white space and keeps each run of letters in one piece."""
    spec = json.loads(tokenizer_json)
    normal = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    pattern = split.get("pattern", {}).get("Regex", "")
    return (normal == ["NFC", "Replace", "Lowercase"] and split["type"] == "Split" and split["invert"]
            and r"|[\p{L}]+|" in pattern and r"[^\s\p{L}\p{N}]+" in pattern and [s["type"] for s in rest] == ["ByteLevel"])


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    Where a tokenizer drops white space and keeps runs of letters whole, words of letters,
    with or without one ASCII mark at the end, go straight to its model and all others
    through the whole tokenizer.  Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.by_word = splits_at_words(tokenizer_json)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        """Ids of a lower-case run of letters or of one mark."""
        if ids := self.letters.get(run):
            return ids
        mapped = run if run.isascii() else self.to_bytes.pre_tokenize_str(run)[0][0]
        ids = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
        if len(self.letters) < CACHED_WORDS and len(run) <= CACHED_CHARS:
            self.letters[run] = ids
        return ids

    def _word(self, word: str) -> bytes:
        low = word.lower()
        if "\u03a3" not in word and is_normalized("NFC", word):  # the capital sigma's lower case depends on its place
            if low.isalpha():
                return self._run(low)
            if low[:-1].isalpha() and "!" <= low[-1] <= "~":
                return self._run(low[:-1]) + self._run(low[-1])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if not self.by_word:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        found = {w: self._word(w) for w in set(words).difference(known)}
        if len(known) < CACHED_WORDS:  # the words met first are the frequent ones
            known.update((w, ids) for w, ids in found.items() if len(w) <= CACHED_CHARS)
        return b"".join([known[w] if w in known else found[w] for w in words])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Columns `id`, `piece`, `start`, `length` and `ids_crc32` of every document's pieces.

    A document is its ids and one end id; only longer ones than `capacity` are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(model.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((key, piece, start, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Best fit, longest first, over numbers of pieces of each length.

    Returns runs (length, first rank, first sequence, offset): the pieces of that
    length from that rank on go to consecutive sequences from the first one on, all
    at the same offset, until the next run.  Sequences with equal room are handled as
    one block, so the work depends on the lengths and not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int]] = []
    blocks: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    opened = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in blocks:
                blocks[room] = []
                insort(rooms, room)
            blocks[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                many = capacity // length
                for each, n in ((many, left // many), (left % many, 1)):
                    if each and n:
                        for i in range(each):
                            runs.append((length, rank, opened, i * length))
                            rank += n
                        leave(capacity - each * length, opened, n)
                        opened += n
                break
            room = rooms[at]
            first, n = blocks[room].pop()
            if not blocks[room]:
                del blocks[room], rooms[at]
            used = min(n, left)
            runs.append((length, rank, first, capacity - room))
            leave(room, first + used, n - used)
            leave(room - length, first, used)
            rank, left = rank + used, left - used
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with columns `id`, `piece` and `length`.

    Only the histogram, of at most `capacity` rows, reaches the driver.  Pieces are
    ranked within their length in parts of bounded size, whose counts are summed up
    to give the rank in the whole, so a very common length is spread over many tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(plan_best_fit(counts, capacity)), np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast(((runs[:, 0] << 40) + runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, ranks, firsts, offsets = plan.value
        run = np.searchsorted(keys, (length.to_numpy() << 40) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": firsts[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    parts = 1 + sum(counts.values()) // PART_ROWS
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    return rows.withColumn("rank", rank).join(starts, ["length", "part"]).withColumn(
        "place", place("length", F.col("before") + F.col("rank") - 1)).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: the id, `piece`, `start` in its document, `length`,
    `ids_crc32`, `sequence_id` and `offset`.  Null and empty texts hold only the end
    id.  Repeated rows and rows with a null id are packed one by one.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, id_col, text_col, capacity), "token-pieces")
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the word-level tokenizer in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(table(spark, data_dir, "documents"), path)
