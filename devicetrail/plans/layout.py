"""Helpers for tuning how Spark partitions and evaluates per-row work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

MEBIBYTE = 1 << 20

_MIN_REPARTITION_BYTES = MEBIBYTE // 4
_TARGET_BYTES_PER_CORE = 8 * MEBIBYTE


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    A few megabytes of Parquet can take a minute to parse but are scanned by a single task. Inputs
    with enough files or bytes to keep the cluster busy are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = core_count(df)
    is_small = (
        _MIN_REPARTITION_BYTES < estimated_bytes(df) < cores * _TARGET_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    During predicate pushdown, Catalyst inlines a regular column's expression into each filter.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(value)))
