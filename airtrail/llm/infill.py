"""Fill-in-the-middle training texts.

A text is cut into units, a word with the white space before it, and two cuts drawn
from its id divide the units into prefix, middle and suffix.  The parts are put back
in an order that shows a model both sides before it writes the middle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.common import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "|".join((PREFIX, SUFFIX, MIDDLE))
SEED = 42
MOVED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
UNIT_END = b"\xff"  # a byte that UTF-8 never uses
SLICE_ROWS = 1000


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def _units(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of units; an empty text has one empty unit."""
    marked = pc.replace_substring_regex(texts, pattern=r"([^ \t-\r])([ \t-\r])", replacement=rb"\1" + UNIT_END + rb"\2")
    return pc.split_pattern(marked, UNIT_END)


def _part(values: pa.Array, places: np.ndarray, first: np.ndarray, last: np.ndarray, parents: np.ndarray) -> pa.Array:
    """The units from `first` up to `last` of each text, joined."""
    chosen = values.filter(pa.array((places >= first[parents]) & (places < last[parents])))
    ends = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), chosen), b"")


def _move(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Units, forms and outputs of the rows of one batch."""
    text = batch["text"].cast(pa.binary())
    lists = _units(text)
    filled = pc.greater(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    n = np.where(filled, pc.list_value_length(lists).to_numpy(), 0).astype(np.int64)
    values, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    places = np.arange(len(values)) - lists.offsets.to_numpy()[:-1][parents]
    cuts = np.sort([batch[f"draw{i}"].to_numpy() % (n + 1) for i in (0, 1)], axis=0)
    prefix, middle, suffix = (_part(values, places, a, b, parents) for a, b in (
        (np.zeros_like(n), cuts[0]), (cuts[0], cuts[1]), (cuts[1], np.maximum(n, 1))))
    marks = [pa.scalar(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)]
    moved, suffix_first = batch["moved"], batch["suffix_first"]
    order = pc.if_else(suffix_first, pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, b""),
                       pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, b""))
    none = pa.scalar(None, pa.int64())
    chars = [pc.if_else(moved, pc.utf8_length(p.cast(pa.string())).cast(pa.int64()), none) for p in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [batch["id"], pa.array(n), pc.if_else(moved, pc.if_else(suffix_first, "spm", "psm"), "plain"), *chars,
         pc.if_else(moved, order, text).cast(pa.string())],
        ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: the id, `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`
    for a text left as it is: those not drawn, empty or null texts and texts that hold
    one of the marks.  The draw depends only on the seed and the id, so reruns agree,
    repeated rows give repeated outputs and all null ids share one draw.  Texts of any
    length are moved whole.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *_draws(F.col(id_col), seed)).withColumns({
        "moved": (F.col("text") != "") & ~F.col("text").rlike(ANY_MARK) & (F.col("draw2") % 100 < moved_percent),
        "suffix_first": F.col("draw3") % 100 < suffix_first_percent})

    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield _move(batch.slice(start, SLICE_ROWS))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(move, f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, "
                                 "output string").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the output and its form alone."""
    parts = F.split(output, ANY_MARK, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, with digests of the output and of
    the text restored from it."""
    moved = fill_in_middle(table(spark, data_dir, "documents"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
