"""Benchmark leaks, language, scores, token counts, packing, shards and the pipeline."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from airtrail.llm.benchmark_leaks import benchmark_hits
from airtrail.llm.language import document_evidence, fit_documents, identify_languages, page_evidence
from airtrail.llm.packing import END_ID, TOKENIZER_FILE, WordEncoder, pack_documents, plan_best_fit
from airtrail.llm.scoring import _placed, cross_entropy_difference
from airtrail.llm.shards import SLOTS, balance, load_slot_map, save_slot_map, shard_rows
from airtrail.llm.token_counts import MODEL_FILE, TrieCounter, learned_scores, ranked_scores, token_counts
from tests.llm.conftest import words

CASES = ["aΣ ΑΣ, İx. é don't it's x<|endoftext|>y 12,3", "\x1c q\x85z ８ ﬁ ½. ª ǅ a1 é! ß, 日本 語。", "", " \n ", "A\tb\r\nC"]


def _slow_hits(docs: list[tuple], items: list[tuple]) -> dict:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for key, text in items:
        tokens = split(text)
        for i in range(max(1, len(tokens) - 12) if tokens else 0):
            windows[tuple(tokens[i:i + 13])].add(str(key))
    out = {}
    for key, text in docs:
        tokens, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(tokens) - n + 1):
                if names := windows.get(tuple(tokens[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[key] = (len(tokens), len(hit), sorted(found))
    return out


def test_benchmark_hits(spark, odd_docs, no_docs):
    item = words(70, 30)
    docs = [(1, words(71, 50) + " " + item.upper() + "!" + words(72, 9)), (2, " ".join(item.split()[:12])), (3, "say it, ok"),
            (4, "É tu"), (5, None), (6, " ".join(item.split()[3:17]) + ". " + " ".join(item.split()[10:]))]
    items = [(7, item), (10, item + " more"), (8, "Say-IT"), (9, "é tu"), (11, ""), (12, None)]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_hits(docs_df, items_df).collect()}
    assert got == _slow_hits(docs, items)
    assert benchmark_hits(no_docs, items_df).count() == 0
    assert benchmark_hits(odd_docs, items_df).count() == odd_docs.count() - 1  # the repeated row counts once
    assert benchmark_hits(docs_df, items_df.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_languages_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_documents(docs.where(~held))
    unlabelled = docs.where(held).withColumn("truth", F.col("lang")).withColumn("lang", F.lit(None).cast("string"))
    got = identify_languages(document_evidence(unlabelled, ["truth"]), *model)
    assert got.agg(F.avg((F.col("truth") == F.col("language")).cast("int"))).first()[0] > 0.97
    odd = {r["doc_id"]: r["accepted"] for r in identify_languages(document_evidence(odd_docs, ["doc_id"]), *model).collect()}
    assert len(odd) == 14 and not any(odd[k] for k in (4, 5, 6, 12))
    assert identify_languages(document_evidence(no_docs, ["doc_id"]), *model).count() == 0
    pages = spark.createDataFrame([(1, "http://a.example.de/x", "<html lang=de><p></p></html>"), (2, None, None)],
                                  "page_id long, url string, html string")
    evidence = page_evidence(pages, ["page_id"]).where("page_id = 1").first()
    assert (evidence["declared"], evidence["host"], evidence["suffix"]) == ("de", "a.example.de", "de")
    assert identify_languages(page_evidence(pages, ["page_id"]), *model).count() == 2


def test_scores_tell_target_from_background(spark, odd_docs, no_docs):
    rows = [(i, " ".join("good plain words here".split()[i % 3:]) * 9 if i % 2 else words(i, 30)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 40")).where("doc_id >= 40")
    means = {r["odd"]: r["d"] for r in got.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.avg("difference").alias("d")).collect()}
    assert means[1] < 0 < means[0]
    odd = cross_entropy_difference(odd_docs, odd_docs.where("doc_id = 1"))
    assert odd.count() == odd_docs.count() and odd.where("doc_id = 5").first()["difference"] is None
    assert cross_entropy_difference(no_docs, no_docs).count() == 0


def test_scores_look_up_a_repeated_word_once():
    keys = np.array([2, 4, 6, 8], np.uint64)
    at, order, own = _placed(keys, np.array([8, 4, 8, 8], np.uint64))
    assert (at.tolist(), order.tolist(), own.tolist()) == ([1, 3], [1, 0, 1, 1], [1, 3])
    assert [len(a) for a in _placed(keys, keys[:0])] == [0, 0, 0]


def test_scores_learn_words_and_phrases(spark, monkeypatch):
    monkeypatch.setattr("airtrail.llm.scoring.BLOCK_CHARS", 1000)  # many blocks
    monkeypatch.setattr("airtrail.llm.scoring.PART_CHARS", 3000)
    # the same letters, digits and accents by class: only whole words and their order tell the texts apart
    kinds = ["call 1234 señor now", "call 9876 séñor now", "now call 1234 señor"]
    docs = spark.createDataFrame([(i, " ".join([kinds[i % 3]] * 9)) for i in range(60)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in cross_entropy_difference(docs, docs.where("doc_id % 3 = 0 AND doc_id < 30")).collect()}
    assert got[30]["difference"] < 0 < got[31]["difference"] and got[30]["difference"] < got[32]["difference"]

    def slow(texts, text, prior):
        symbols = [w for t in texts for w in [*t.split(), None]]
        pairs = [p for t in texts for p in zip([None, *t.split()], [*t.split(), None])]
        chances = [(pairs.count((a, b)) + prior * (symbols.count(b) + prior / 7) / (len(symbols) + prior)) / (symbols.count(a) + prior)
                   for a, b in zip([None, *text.split()], [*text.split(), None])]
        return -np.log(chances).mean()

    texts = [" ".join([kinds[i % 3]] * 9) for i in range(60)]
    for i in (0, 30, 31, 32):
        others = [t for k, t in enumerate(texts) if k != i]
        target = [texts[k] for k in range(0, 30, 3) if k != i]
        assert np.isclose(got[i]["background_loss"], slow(others, texts[i], 20))
        assert np.isclose(got[i]["target_loss"], slow(target, texts[i], 20 / 6))  # a sixth of all texts


def test_token_counts_match_a_plain_search(tokenizers_dir, odd_docs, no_docs):
    scores = ranked_scores(f"{tokenizers_dir}/{MODEL_FILE}")
    unknown = min(scores.values()) - 10

    def slow(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode()))]
            options += [(best[i][0] + scores[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    sample = {w for t in [*CASES, "the then there internationalization", words(1, 50)] for w in t.split()}
    assert TrieCounter(scores).add(sample) == {w: slow("▁" + w) for w in sample}
    assert isinstance(sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers_dir}/{MODEL_FILE}").get_piece_size(), int)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts(odd_docs, scores).collect()}
    assert got[4] == got[5] == got[6] == 0 and got[7] == slow("▁one")
    assert token_counts(no_docs, scores).count() == 0


def test_piece_scores_are_learned_from_all_words(spark, no_docs):
    start = {p: math.log(1 / 7) for p in ("▁", "a", "b", "ab", "▁a", "▁ab", "aba")}
    texts = ["ab ab abab", "ba\tabaab", None, "", "x ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def split(word, scores):
        ways = [((), 0.0)] if not word else []
        for n in range(1, len(word) + 1):
            cost = scores.get(word[:n], min(scores.values()) - 10 if n == 1 else None)
            if cost is not None:
                ways += [((word[:n], *rest), cost + more) for rest, more in [split(word[n:], scores)]]
        return max(ways, key=lambda w: w[1])

    scores = start
    for _ in range(3):
        used = Counter(p for t in texts for w in (t or "").split() for p in split("▁" + w, scores)[0])
        total = sum(used[p] for p in start) + len(start)
        scores = {p: math.log((used[p] + 1) / total) for p in start}
    got = learned_scores(docs, start)
    assert got.keys() == scores.keys() and all(math.isclose(got[p], scores[p]) for p in scores)
    assert len(set(learned_scores(no_docs, start).values())) == 1


def test_packing_round_trip(tokenizers_dir, odd_docs, no_docs):
    path = f"{tokenizers_dir}/{TOKENIZER_FILE}"
    tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(tokenizer.to_str())
    for text in CASES:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    rows = pack_documents(odd_docs, path).collect()
    for r in rows:
        if r["doc_id"] is not None:
            ids = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, END_ID]
            part = ids[r["start"]:r["start"] + 4096]
            assert (len(part), zlib.crc32(np.array(part, "<u4").tobytes())) == (r["length"], r["ids_crc32"])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 4096)
    assert pack_documents(no_docs, path).count() == 0


def test_best_fit_plan_places_every_rank():
    counts = {4096: 3, 3000: 5, 1096: 2, 700: 40, 1: 10}
    runs = sorted(plan_best_fit(counts))
    assert {r[0] for r in runs} == set(counts) and all(r[3] + r[0] <= 4096 for r in runs)


def test_shards(spark, odd_docs, no_docs, scratch):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("text"))
    placed, slots = shard_rows(docs, 8)
    held = placed.groupBy("shard").agg(F.sum("size").alias("b"), F.max("position").alias("last"), F.count("*").alias("n"),
                                       F.countDistinct("position").alias("places")).collect()
    assert len(held) == 8 and all(r["last"] + 1 == r["n"] == r["places"] for r in held)
    assert max(r["b"] for r in held) <= 1.01 * min(r["b"] for r in held)
    sizes = [0] * SLOTS
    for r in placed.groupBy("virtual_slot").agg(F.sum("size").alias("b")).collect():
        sizes[r["virtual_slot"]] = r["b"]
    grown = balance(sizes, 9, slots)
    moved = [(a, b) for a, b in zip(slots.shards, grown.shards) if a != b]
    assert grown.version == 2 and {b for _, b in moved} == {8} and len(moved) < SLOTS / 7
    path = f"{scratch}/slot-map"
    save_slot_map(spark, slots, path)
    save_slot_map(spark, grown, path)
    assert load_slot_map(spark, path) == grown and load_slot_map(spark, path, 1) == slots
    assert shard_rows(odd_docs, 3)[0].count() == odd_docs.count() and shard_rows(no_docs, 3)[0].count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, no_docs, data_root):
    data_dir = str(data_root / "sf0.001")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, data_dir)
            assert out.columns == docs.columns and out.count() <= docs.count(), name
    taken = [F.lit(9).alias(c) for c in ("gone", "gone_id", "gone_lines", "lines", "no", "line", "content", corpus_pipeline.ROW)]
    crowded = odd_docs.select("*", *taken)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, crowded, data_dir)
        assert out.columns == crowded.columns and out.count() == stage(spark, odd_docs, data_dir).count(), name
    kept = corpus_pipeline.drop_near_copies(spark, odd_docs, data_dir)
    assert [r["doc_id"] for r in kept.where("doc_id < 3").collect()] == [0]
    assert corpus_pipeline.run(spark, data_dir).count() > 0
