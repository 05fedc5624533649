"""Fill-in-the-middle texts, periodic runs and token files."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtrail.llm.infill import document_infill, fill_in_middle, restored_text
from airtrail.llm.packing import TOKENIZER_FILE, WordEncoder
from airtrail.llm.repetition import collapse_runs, periodic_runs, without_repeats
from airtrail.llm.token_files import (
    document_token_files, from_planes, read_token_files, to_planes, write_token_files)
from tests.llm.conftest import words


def _slow_runs(text: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(text) // min_repeats + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_a_plain_search():
    draw = random.Random(7)
    found = 0
    for i in range(4000):
        text = [draw.randrange(1 + i % 3) for _ in range(draw.randrange(50))]
        if text and i % 2:
            start, period = draw.randrange(len(text)), draw.randrange(1, 7)
            text = text[:start] + (text[start:start + period] * len(text))[:len(text) - start]
        for limits in ((6, 4), (4, 2), (9, 3)):
            expected = _slow_runs(text, *limits)
            assert periodic_runs(text, *limits) == expected
            found += len(expected)
    assert found > 1000


def test_very_long_runs():
    assert periodic_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert periodic_runs([str(i % 3000) for i in range(60_000)]) == [(0, 60_000, 3000)]


def test_collapsed_texts(spark, odd_docs, no_docs):
    rows = [(1, "so  a b a b\ta b a b end"), (2, "x x x x x"), (3, "x x " * 6), (3, "x x " * 6), (4, None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got) == [
        (1, 10, [(1, 8, 2)], "so a b end"), (2, 5, [], "x x x x x"), (3, 6, [(0, 6, 1)], "x x"),
        (3, 6, [(0, 6, 1)], "x x"), (4, 0, [], "")]
    assert without_repeats(list("abcabcabcabcx"), [(0, 12, 3)]) == list("abcx")
    assert collapse_runs(odd_docs).count() == odd_docs.count() and collapse_runs(no_docs).count() == 0


def test_infill_moves_whole_units(spark, odd_docs, no_docs):
    draws = {r["doc_id"]: r for r in fill_in_middle(odd_docs, moved_percent=100, suffix_first_percent=50).withColumn(
        "back", restored_text(F.col("output"), F.col("form"))).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    assert {r["form"] for r in draws.values()} == {"plain", "psm", "spm"}
    for key, text in texts.items():
        row = draws[key]
        units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
        assert (row["n_units"], row["back"], row["form"] == "plain") == (len(units), text, text == "")
        if text:
            digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
            cuts = sorted(int(digest[i:i + 8], 16) % (len(units) + 1) for i in (0, 8))
            prefix, middle = "".join(units[:cuts[0]]), "".join(units[cuts[0]:cuts[1]])
            suffix = "".join(units[cuts[1]:])
            assert row["output"] == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[row["form"]]
            assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))
    marked = spark.createDataFrame([(1, "a <M> b"), (2, "a <m> b")], "doc_id long, text string")
    assert {r["doc_id"]: r["form"] == "plain" for r in fill_in_middle(marked, moved_percent=100).collect()} == {1: True, 2: False}
    assert fill_in_middle(odd_docs).count() == odd_docs.count() and fill_in_middle(no_docs).count() == 0


def test_infill_digests(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("d"))
    got = document_infill(spark, sf0001)
    assert got.join(docs, "doc_id").where("restored_sha256 = d AND (form = 'plain') = (output_sha256 = d)").count() == docs.count()


def test_planes_round_trip():
    ids = np.random.default_rng(3).integers(0, 1 << 32, 1000, dtype=np.uint32)
    planes, sizes = to_planes(ids.tobytes(), 300)
    assert len(sizes) == 16 and sum(sizes) == len(planes)
    assert from_planes(planes, sizes) == ids.tobytes() and from_planes(planes, sizes, 1) == ids[300:600].tobytes()
    assert from_planes(*to_planes(b"")) == b""


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizers_dir, scratch, monkeypatch):
    monkeypatch.setattr("airtrail.llm.token_files.SEGMENT_IDS", 500)  # several segments in each part
    path = f"{tokenizers_dir}/{TOKENIZER_FILE}"
    tokenizer = Tokenizer.from_file(path)
    write_token_files(odd_docs, f"{scratch}/odd-tokens", path)
    rows = sorted(read_token_files(spark, f"{scratch}/odd-tokens").collect(), key=lambda r: r["start"])
    assert [r["id"] for r in rows] == sorted((r["doc_id"] for r in odd_docs.collect()), key=lambda i: -1 if i is None else i)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    start = 0
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert (r["start"], r["n_tokens"], ids[-1]) == (start, len(ids), 2)
        assert r["id"] is None or ids[:-1] == tokenizer.encode(texts[r["id"]], add_special_tokens=False).ids
        start += len(ids)
    write_token_files(no_docs, f"{scratch}/no-tokens", path)
    assert read_token_files(spark, f"{scratch}/no-tokens").count() == 0


def test_documents_lie_in_the_token_stream_without_gaps(spark, sf0001):
    rows = sorted(document_token_files(spark, sf0001).collect())
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows]).tolist()[:-1]]


def test_encoder_takes_other_tokenizers_whole(tokenizers_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    text = "Two  Words\n and ÉÀ, don't"
    assert np.frombuffer(WordEncoder(tokenizer.to_str()).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert WordEncoder(Tokenizer.from_file(f"{tokenizers_dir}/{TOKENIZER_FILE}").to_str()).by_word
