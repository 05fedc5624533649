"""Language identification by Bayesian fusion of text, markup and address evidence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table

BINS = 1 << 16
CHUNK = 1 << 20
OVERLAP = 3  # each character is part of three trigrams
HOST_WEIGHT, SUFFIX_WEIGHT = 20.0, 50.0  # rows that the wider prior counts for
MIN_CHANCE = 0.5
MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
#: ASCII bytes that aren't letters become spaces
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Bins of the byte trigrams of a text's letters, in chunks."""
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b" "
    for start in range(0, len(data) - 2, CHUNK):
        b = np.frombuffer(data[start:start + CHUNK + 2], np.uint8).astype(np.int32)
        yield ((b[:-2] * 5003) ^ (b[1:-1] * 257) ^ b[2:]) % BINS


def fit_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log chances of each bin in them, from all rows of `text` and `language`."""
    names = sorted(r[0] for r in labelled.select("language").where("language <> ''").distinct().collect()) or ["und"]
    place = {n: i for i, n in enumerate(names)}

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(place), BINS), np.int64)
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                bins = (b for t in texts for b in trigrams(t))
                for numbers in bins:
                    np.add.at(totals[place[language]], numbers, 1)
        for i, row in enumerate(totals):
            seen = np.flatnonzero(row)
            yield pd.DataFrame({"language": i, "bin": seen, "n": row[seen]})

    found = labelled.where("language <> '' AND text IS NOT NULL").select("text", "language").mapInPandas(
        count, "language int, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(names), BINS), 0.5)
    counts[found["language"], found["bin"]] += found["n"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _likelihoods(docs: DataFrame, chances: np.ndarray) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(chances.T))

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series, markup: pd.Series) -> pd.Series:
        out = []
        for text, marked in zip(texts, markup):
            text = unescape(MARKUP.sub(" ", text or "")) if marked else text or ""
            sums = [model.value[numbers].sum(axis=0, dtype=np.float64) for numbers in trigrams(text)]
            out.append(np.sum(sums, axis=0) / OVERLAP if sums else None)
        return pd.Series(out)

    return score("text", "markup")


def identify_languages(rows: DataFrame, names: list[str], chances: np.ndarray) -> DataFrame:
    """Fuse the evidence for each row's language.

    `rows` has `text`, `markup` (whether the text holds HTML), `declared` (the language
    that the row claims), `host`, `suffix`, and any columns to keep.  These get
    `language`, `chance` (its posterior) and `accepted`.

    The text gives each language a likelihood.  How often each language is declared as
    what, and how common it is on each host, is aggregated over all rows by the
    language their text suggests.  A host's prior is smoothed with that of its address
    suffix, and that one with the whole.  Only the table of declared languages, of
    bounded size, reaches the driver; host priors are joined.

    A row whose text has no letters is judged by the other evidence and isn't
    accepted.  Null declarations, hosts and suffixes are values like any other.
    """
    keep = [c for c in rows.columns if c not in ("text", "markup", "declared", "host", "suffix")]
    code = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[A-Za-z]+", 0))
    known = F.when(code.isin(names), code).otherwise("")
    scored = saved(rows.select(*[F.col(c).alias(f"keep_{c}") for c in keep], F.coalesce("host", F.lit("")).alias("host"),
                               F.coalesce("suffix", F.lit("")).alias("suffix"), known.alias("declared"),
                               _likelihoods(rows, chances).alias("text_score")), "language-evidence")
    guess = F.array_position("text_score", F.array_max("text_score"))
    hosts = scored.where("text_score IS NOT NULL").groupBy("suffix", "host").agg(
        *[F.count_if(guess == i + 1).alias(f"n{i}") for i in range(len(names))])
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(len(names))])
    tallies = scored.where("text_score IS NOT NULL").groupBy("declared", guess.cast("int").alias("guess")).count().collect()
    told = {(r["declared"], r["guess"] - 1): r["count"] for r in tallies}
    of_language = [sum(n for (_, g), n in told.items() if g == i) for i in range(len(names))]
    total = sum(of_language) + len(names)
    overall = [(n + 1) / total for n in of_language]

    sum_of = lambda letter: reduce(lambda a, b: a + b, [F.coalesce(f"{letter}{i}", F.lit(0)) for i in range(len(names))])
    scores = []
    for i, name in enumerate(names):
        suffix = (F.coalesce(f"s{i}", F.lit(0)) + SUFFIX_WEIGHT * overall[i]) / (sum_of("s") + SUFFIX_WEIGHT)
        host = (F.coalesce(f"n{i}", F.lit(0)) + HOST_WEIGHT * suffix) / (sum_of("n") + HOST_WEIGHT)
        declared = reduce(lambda rest, d: F.when(F.col("declared") == d, F.lit(float(np.log(
            (told.get((d, i), 0) + 1) / (of_language[i] + len(names) + 1))))).otherwise(rest), ["", *names], F.lit(0.0))
        scores.append(F.struct((F.coalesce(F.get("text_score", F.lit(i)), F.lit(0.0)) + F.log(host) + declared).alias("score"),
                               F.lit(name).alias("language")))
    fused = scored.join(hosts, ["suffix", "host"], "left").join(suffixes, "suffix", "left").withColumn(
        "scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    chance = 1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    return fused.withColumn("chance", chance).select(
        *[F.col(f"keep_{c}").alias(c) for c in keep], "best.language", "chance",
        (F.col("text_score").isNotNull() & (F.col("chance") >= MIN_CHANCE)).alias("accepted"))


def document_evidence(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Documents as rows for `identify_languages`: the declared language and the source as host."""
    return docs.select(*keep, "text", F.lit(False).alias("markup"), F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit("").alias("suffix"))


def page_evidence(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Web pages as rows for `identify_languages`: the markup's language, the host and its last label."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://([^/:?#]+)", 1))
    return pages.select(*keep, F.col("html").alias("text"), F.lit(True).alias("markup"),
                        F.regexp_extract(F.coalesce("html", F.lit("")), "<html[^>]*? lang=[\"']?([A-Za-z]+)", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, "[^.]+$", 0).alias("suffix"))


def fit_documents(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The text model, from all documents that declare a language."""
    return fit_trigrams(docs.select("text", F.lower("lang").alias("language")))


def document_and_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and web page; one of `doc_id` and `page_id` is null."""
    docs = table(spark, data_dir, "documents")
    pages = table(spark, data_dir, "pages").withColumn("doc_id", F.lit(None).cast("long"))
    keep = ["doc_id", "page_id"]
    rows = document_evidence(docs.withColumn("page_id", F.lit(None).cast("long")), keep).unionByName(
        page_evidence(pages, keep))
    return identify_languages(rows, *fit_documents(docs))
