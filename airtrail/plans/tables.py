"""Loading the named input tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.schema import CELLS_SCHEMA, IMPORT_LOG_SCHEMA, LINES_SCHEMA

_SCHEMAS = {
    "reading_lines": LINES_SCHEMA,
    "store_cells": CELLS_SCHEMA,
    "import_log": IMPORT_LOG_SCHEMA,
}

# Tables whose rows carry the parsing work; a scan of them that yields fewer
# splits than the cluster has cores is spread before parsing.  Cells are
# spread by row key, the key of the pivot that follows, so that pivot needs
# no further shuffle.
_BULK = {"reading_lines": None, "store_cells": "row_key"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than cores.

    Large inputs have many files and row groups and are left alone; a table
    stored in a few big row groups would otherwise parse in a few tasks.
    With `key`, rows are hash-partitioned by it instead of round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key) if key else df.repartition(cores)
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` of `data_dir`; core tables get their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return spread(df, _BULK[name]) if name in _BULK else df
