"""Exact copies, fingerprints, components, lines and passages against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from airtrail.llm.components import components
from airtrail.llm.exact import exact_duplicates
from airtrail.llm.simhash import fingerprint, fingerprint_links, simhash_groups


def _documents(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))


def test_exact_copies(spark, odd_docs, no_docs, data_root):
    for docs in (odd_docs, _documents(spark, data_root)):
        rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
        groups = defaultdict(list)
        for key, text in rows:
            groups[re.sub(r"[ \t-\r]", "", text)].append((-len(text), key is not None, key or 0, key))
        want = sorted((str(k), str(min(g)[-1]), len(g)) for k, t in rows for g in [groups[re.sub(r"[ \t-\r]", "", t)]])
        got = exact_duplicates(docs).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in got) == want
    assert exact_duplicates(no_docs).count() == 0


def _slow_fingerprint(text: str | None) -> int:
    tokens = [w for w in re.split(rb"[ \t-\r]+", (text or "").encode().lower()) if w]
    runs = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    want = {r["doc_id"]: _slow_fingerprint(r["text"]) for r in rows if r["doc_id"] is not None and r["doc_id"] != 8}
    got = {r["doc_id"]: r for r in simhash_groups(odd_docs).collect()}
    assert {k: int(got[k]["fingerprint"], 16) for k in want} == want
    assert all(got[k]["component_id"] == 4 for k in (4, 5, 6))
    assert got[0]["component_id"] == got[1]["component_id"] == got[2]["component_id"] == 0
    assert simhash_groups(no_docs).count() == 0
    assert fingerprint("word " * 100_000) == fingerprint("word word word")


def test_every_close_fingerprint_pair_is_linked_once(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for n in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), n)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = sorted((min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i]
                  if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    got = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long")).distinct().collect()
    assert sorted(map(tuple, got)) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}


def _slow_lines(rows: list[tuple]) -> set[tuple]:
    seen, out = [], set()
    for key, text in sorted(rows):
        for no, line in enumerate(text.split("\n")):
            if line.strip(" "):
                tokens = line.split(" ")
                runs = {tuple(tokens[i:i + 5]) for i in range(max(1, len(tokens) - 4))}
                if any(len(runs & s) >= 0.8 * len(runs | s) for s in seen):
                    out.add((key, no))
                seen.append(runs)
    return out


def _spans(shifts: list[int], end: int) -> list[dict]:
    return [{"hash": k, "shift": s, "start": 0, "end": end} for s in shifts for k in (0, 1)]


def _slow_stretches(mine: np.ndarray, theirs: np.ndarray, least: int, their_least: int) -> set[int]:
    """Places of `mine` whose token is common to two stretches, one in each text, similar by 0.8 or more."""
    same = mine[:, None] == theirs
    upto = np.zeros((len(mine) + 1, len(theirs) + 1), int)
    upto[1:, 1:] = same.cumsum(0).cumsum(1)
    c, d = (x.ravel() for x in np.meshgrid(range(len(theirs) + 1), range(len(theirs) + 1)))
    c, d = c[d - c >= their_least], d[d - c >= their_least]
    covered: set[int] = set()
    for a in range(len(mine)):
        for b in range(a + least, len(mine) + 1):
            common = upto[b, d] - upto[a, d] - upto[b, c] + upto[a, c]
            for k in np.flatnonzero(common >= 0.8 * (b - a + d - c - common)):
                covered.update(np.flatnonzero(same[a:b, c[k]:d[k]].any(axis=1)) + a)
    return covered
