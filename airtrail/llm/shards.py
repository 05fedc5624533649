"""Sharding through fixed virtual slots."""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.llm.common import saved, table

SLOTS = 1 << 14
SHARDS = 40
ROW_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot.  Each edit makes a new version."""
    version: int
    shards: tuple[int, ...]


def balance(sizes: list[int], n_shards: int, current: SlotMap | None = None, slack: float = 0.02) -> SlotMap:
    """Spread slots of the given byte sizes evenly over the shards.

    Without a current map every slot is placed, largest first, on the lightest
    shard.  With one, slots move only out of shards that no longer exist or that
    exceed the mean by more than `slack`.
    """
    shards = list(current.shards) if current else [-1] * len(sizes)
    mean = sum(sizes) / n_shards
    held = defaultdict(list)
    for slot, shard in enumerate(shards):
        held[shard if shard < n_shards else -1].append(slot)
    homeless = held.pop(-1, [])
    load = [sum(sizes[s] for s in held[i]) for i in range(n_shards)]
    for i in range(n_shards):
        if load[i] > mean * (1 + slack):
            for slot in sorted(held[i], key=lambda s: -sizes[s]):
                if 0 < sizes[slot] <= load[i] - mean:
                    load[i] -= sizes[slot]
                    held[i].remove(slot)
                    homeless.append(slot)
    heap = [(load[i], len(held[i]), i) for i in range(n_shards)]
    heapq.heapify(heap)
    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        size, n, i = heap[0]
        heapq.heapreplace(heap, (size + sizes[slot], n + 1, i))
        shards[slot] = i
    return SlotMap(current.version + 1 if current else 1, tuple(shards))


def save_slot_map(spark: SparkSession, slots: SlotMap, path: str) -> None:
    """Append one version of the map to the table at `path`."""
    rows = [(slots.version, slot, shard) for slot, shard in enumerate(slots.shards)]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """One version of the stored map, the newest by default."""
    rows = spark.read.parquet(path)
    version = version or rows.agg(F.max("version")).first()[0]
    return SlotMap(version, tuple(r["shard"] for r in rows.where(F.col("version") == version).orderBy("slot").collect()))


def shard_rows(docs: DataFrame, n_shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
               current: SlotMap | None = None) -> tuple[DataFrame, SlotMap]:
    """Place every row in a shard so that the shards hold nearly equal bytes.

    Returns the rows (id, `size`, `text_crc32`, `virtual_slot`, `shard`, and
    `position`, gapless from 0 in each shard) and the map that placed them.

    Ids are hashed into a fixed number of slots.  Only the bytes and rows of each
    slot reach the driver.  Rows are numbered inside their slot, which the slot's
    place in its shard then shifts, so no task orders a whole shard.

    A null text has no bytes.  Rows with a null id are hashed by their text.
    Repeated rows are placed one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(crc)).otherwise(F.xxhash64(F.col(id_col)))
    rows = saved(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                             crc.alias("crc"), F.pmod(key, F.lit(SLOTS)).cast("int").alias("virtual_slot")), "sized-rows")
    held = {r["virtual_slot"]: r for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}  # at most one row a slot
    slots = balance([held[s]["bytes"] if s in held else 0 for s in range(SLOTS)], n_shards, current)
    places, filled = [], [0] * n_shards
    for slot, shard in enumerate(slots.shards):
        places.append((slot, shard, filled[shard]))
        filled[shard] += held[slot]["n"] if slot in held else 0
    places = docs.sparkSession.createDataFrame(places, "virtual_slot int, shard int, start long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "crc"))
    placed = rows.withColumn("rank", rank).join(F.broadcast(places), "virtual_slot").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "virtual_slot", "shard",
        (F.col("start") + F.col("rank") - 1).alias("position"))
    return placed, slots


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal bytes."""
    placed, _ = shard_rows(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
