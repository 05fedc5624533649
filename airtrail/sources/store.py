"""Stored tables: the Parquet readings table and the key-value cell store.

Tables are plain Parquet folders.  Writers cluster rows by key so that the
Parquet row-group statistics let later scans skip data, and batch writers
replace only their own `batch_id` partition so reruns never duplicate rows.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from airtrail.schema import CELLS_SCHEMA


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cell store: row_key, family, qualifier, version, value."""
    return spark.read.schema(CELLS_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a whole stored table in parallel (all columns, no key range)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at `path`, or no rows if nothing was written there yet.

    With a fixed schema, partition values keep their text (`01`, `2011-2-3`).
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_sorted(df: DataFrame, path: str, keys: list[str], num_files: int, mode: str = "append",
                 partition_by: list[str] | None = None, deal_by: list[str] | None = None) -> None:
    """Write `num_files` key-sorted Parquet files per partition value.

    Rows are dealt to the files by a hash of `deal_by`, all keys by default, and
    sorted by `keys` within each file.  Unlike range partitioning, which samples
    the keys first, that works out the rows once.
    """
    order = [*(partition_by or []), *keys]
    writer = df.repartition(num_files, *(deal_by or keys)).sortWithinPartitions(*order).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_batch(df: DataFrame, table_path: str, batch_id: str, keys: list[str], num_files: int) -> None:
    """Make `df` the whole content of one batch of a table partitioned by `batch_id`.

    Other batches stay.  The batch's folder is replaced even if `df` has no rows, so
    a rerun leaves nothing of the run before.
    """
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError(f"batch id {batch_id!r} may hold only letters, digits, '_', '.' and '-'")
    write_sorted(df.drop("batch_id"), f"{table_path.rstrip('/')}/batch_id={batch_id}", keys, num_files, "overwrite")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and kept intermediate outputs.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory),
    which a cluster points at shared storage; the context is given it so
    `DataFrame.checkpoint()` writes there.  Only a local-mode session, where
    this machine is the whole cluster, gets a fresh local folder when
    nothing is configured; anywhere else a missing setting is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="airtrail-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder for job outputs")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for jobs that
    keep intermediate outputs or streaming state."""
    return f"{checkpoint_base(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    The plan starts anew from files that outlive any executor, and the planner
    knows how large they are when it chooses between broadcast and shuffle.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
