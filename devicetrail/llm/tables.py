"""Materialized intermediate tables with early disk cleanup, and a salted join for skewed keys."""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from devicetrail.plans.layout import MEBIBYTE, core_count, shuffle_partitions
from devicetrail.plans.scratch import new_scratch_folder, scratch_scope

_MATERIALIZE_CONF = {
    # A materialized table's upstream shuffles are never reread, so Spark can delete their files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each text batch are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 * MEBIBYTE),
}
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
_INPUT_BYTES_PER_FILE = 4 * MEBIBYTE
_ROWS_PER_SALT = 1_000
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 100_000
_BLOOM_FILTER_WORDS = 1 << 18


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory so it survives executor loss."""
    return _store_at(rows, new_scratch_folder(rows.sparkSession, "table").path)


def stored[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        input_dfs = (
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        spark = next(input_dfs).sparkSession
        path = new_scratch_folder(spark, "table").path
        with scratch_scope(spark):
            return _store_at(step(*args, **kwargs), path)

    return wrapper


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the block exits. Tables stored inside the block are kept."""
    folder = new_scratch_folder(rows.sparkSession, "table")
    try:
        yield _store_at(rows, folder.path)
    finally:
        folder.remove()


def _store_at(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    original_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for setting in _MATERIALIZE_CONF.items():
            spark.conf.set(*setting)
        _compact_small_output(rows).write.parquet(path)
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
    return spark.read.schema(rows.schema).parquet(path)


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition into fewer files when the input is small and AQE coalescing is disabled.

    A file costs far more than a task. Upstream stages keep their full parallelism.
    """
    if rows.sparkSession.conf.get(_COALESCE_PARTITIONS_KEY) == "true":
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = max(core_count(rows), input_bytes // _INPUT_BYTES_PER_FILE)
    return (
        rows.repartition(num_files)
        if 4 * num_files < shuffle_partitions(rows)
        else rows
    )


def join_shuffled(
    rows: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow with the corpus, using the same plan at any scale.

    Without the hint, Spark would broadcast a materialized table based on its compressed size.
    """
    return rows.join(other.hint("merge"), key, how)


def with_bloom_filter_flag(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Add ``possible``, false only if the row's 64-bit hash ``key`` is not in ``lookup_keys``.

    Uses a fixed-size Bloom filter, broadcast as a table to avoid shuffling ``rows``. The false
    positive rate grows with the number of keys.
    """
    word_index = expr(f"{key} >>> 18 & {_BLOOM_FILTER_WORDS - 1}")
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, int({key} >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.select(*rows.columns, might_contain.alias("possible"))


def salted_join(
    rows: DataFrame, counted: DataFrame, key: str, salt: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``counted``, salting hot keys to reduce skew.

    ``counted`` is a materialized table with one row per key, where ``uses`` is the key's row count.
    Rows with the hottest keys are split into buckets by the hash ``salt``, and the matching
    ``counted`` row is replicated to each bucket. A key beyond the hot-key limit cannot account for
    more than 1/10,000 of the rows.
    """
    required_salts = least(ceil(col("uses") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys = broadcast(
        counted.filter(col("uses") > _ROWS_PER_SALT)
        .orderBy(desc("uses"), key)
        .limit(_MAX_HOT_KEYS)
        .select(key, required_salts.cast("int").alias("_pieces"))
    )
    num_salts = coalesce("_pieces", lit(1))
    row_salt = pmod(salt, num_salts).cast("int")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted, replicated = (
        side.join(hot_keys, key, "left").withColumn("_piece", salt_expr).drop("_pieces")
        for side, salt_expr in ((rows, row_salt), (counted, all_salts))
    )
    return join_shuffled(salted, replicated, [key, "_piece"], how).drop("_piece")
