"""Token ids of a corpus in compressed binary files.

Documents are written in ascending order of their ids as one long stream of token ids.
The stream is cut into segments of whole documents, and a segment into blocks of equal
size.  The four bytes of a block's ids are stored as four planes, first bytes first: the
high bytes hardly vary and take next to no room.  Every plane is compressed with zstandard
on its own, and an index of their sizes leads a reader to any block of a segment.

A written folder holds two Parquet tables: `segments`, with the planes, their index and the
documents of each segment, and `parts`, with the place in the stream where each part of
`segments` begins.  Spark commits finished tasks only, so lost executors leave no half
segments.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.llm.common import table
from airtrail.llm.packing import TOKENIZER_FILE, word_encoder
from airtrail.sources.store import scratch_path

END_ID = 2
ID_BYTES = 4
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compress little-endian 32-bit ids; returns the planes of all blocks and the size of each."""
    packer = zstandard.ZstdCompressor()
    rows = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    planes = [packer.compress(rows[i:i + block_ids, byte].tobytes())
              for i in range(0, len(rows), block_ids) for byte in range(ID_BYTES)]
    return b"".join(planes), [len(p) for p in planes]


def from_planes(planes: bytes, sizes: Iterable[int], block: int | None = None) -> bytes:
    """The ids of all blocks of a segment, or of one block alone."""
    unpacker = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *sizes])
    blocks = range(len(ends) // ID_BYTES) if block is None else [block]
    return b"".join(
        np.stack([np.frombuffer(unpacker.decompress(planes[ends[i]:ends[i + 1]]), np.uint8)
                  for i in range(ID_BYTES * b, ID_BYTES * (b + 1))], axis=1).tobytes()
        for b in blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every text, end it with `end_id`, and write all ids under the new folder `path`.

    Null and empty texts hold only the end id.  Null ids come first, and rows with the
    same id follow each other in any order.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(model.value)
        part, start, names, encoded, held = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pd.DataFrame:
            planes, sizes = to_planes(b"".join(encoded))
            lengths = [len(e) // ID_BYTES for e in encoded]
            return pd.DataFrame({"part": [part], "start": [start], "n_ids": [held], "ids": [names], "lengths": [lengths],
                                 "plane_sizes": [sizes], "planes": [planes]})

        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                names.append(name)
                encoded.append(encoder.encode(text) + end)
                held += len(encoded[-1]) // ID_BYTES
                if held >= SEGMENT_IDS:
                    yield segment()
                    start, names, encoded, held = start + held, [], [], 0
        if names:
            yield segment()

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    segments = source.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(
        encode, f"part int, start long, n_ids long, ids array<{kind}>, lengths array<int>, plane_sizes array<int>, planes binary")
    segments.write.option("compression", "none").parquet(f"{path}/segments")  # the planes are compressed already
    # one row for each writing task, so the running sum stays small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's `id`, `start` in the stream, `n_tokens` and `token_ids` (little-endian 32-bit integers)."""
    segments = spark.read.parquet(f"{path}/segments").join(spark.read.parquet(f"{path}/parts"), "part")

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = from_planes(row.planes, row.plane_sizes)
                ends = np.cumsum(row.lengths, dtype=np.int64)
                starts = ends - row.lengths
                yield pd.DataFrame({"id": row.ids, "start": row.first + starts, "n_tokens": row.lengths,
                                    "token_ids": [ids[ID_BYTES * a:ID_BYTES * b] for a, b in zip(starts, ends)]})

    kind = segments.schema["ids"].dataType.elementType.simpleString()
    return segments.select((F.col("part_start") + F.col("start")).alias("first"), "ids", "lengths", "plane_sizes", "planes").mapInPandas(
        decode, f"id {kind}, start long, n_tokens long, token_ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                                F.crc32("token_ids").alias("ids_crc32"))
