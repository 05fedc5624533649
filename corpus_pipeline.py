"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  `run` writes every stage's result to the
shared folder and reads it again.

Stages tell rows apart by their id and a hash of their text, so null and repeated ids
are allowed.  An empty table gives an empty result.  Columns besides `doc_id`, `text`,
`lang`, `source` and `n_chars` are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.benchmark_leaks import benchmark_hits, leaks
from airtrail.llm.common import saved, table
from airtrail.llm.language import document_evidence, fit_documents, identify_languages
from airtrail.llm.lines import repeated_lines, without_lines
from airtrail.llm.packing import TOKENIZER_FILE, pack_documents
from airtrail.llm.simhash import simhash_groups

ROW = "corpus_row"


def _row_key(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("content"))


def _marked(docs: DataFrame) -> DataFrame:
    """The key of each row and the columns that the stages look at."""
    return docs.select(_row_key(docs).alias(ROW), "text", "lang", "source")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """`docs` less the marked rows."""
    gone = saved(rows.select(ROW).distinct(), "dropped-rows")
    return docs.join(gone, _row_key(docs) == gone[ROW], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language stays in doubt."""
    languages = identify_languages(document_evidence(_marked(docs), [ROW]), *fit_documents(docs))
    return _without(docs, languages.where(~F.col("accepted")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier line already says; documents left without text go."""
    unique = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty()
    if unique:  # the plain id takes less room
        cleaned = without_lines(docs, repeated_lines(docs, "doc_id"), docs["doc_id"])
    else:
        cleaned = without_lines(docs, repeated_lines(_marked(docs), ROW), _row_key(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    groups = saved(simhash_groups(_marked(docs), ROW), "near-copies")
    kept = _without(docs, groups.where(F.col(ROW) != F.col("component_id")))
    if groups.groupBy(ROW).count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    hits = benchmark_hits(_marked(docs), table(spark, data_dir, "benchmark"), ROW)
    return _without(docs, hits.where(leaks(hits)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
