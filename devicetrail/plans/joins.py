"""Join traffic data to a lookup table of any size, handling skewed join keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from devicetrail.plans.layout import MEBIBYTE, estimated_bytes, shuffle_partitions
from devicetrail.plans.scratch import materialize, materialize_with_metrics

# Maximum uncompressed broadcast size, and the config key that overrides it.
BROADCAST_BYTES = 128 * MEBIBYTE
BROADCAST_BYTES_KEY = "spark.devicetrail.broadcastBytes"

_USUAL_COMPRESSION = 16
_GREATEST_COMPRESSION = 256
_BYTES_PER_FIELD = 16
_SALTS_PER_PARTITION = 8
_BUCKETS_PER_DOUBLING = 8
_MAX_CACHED_SIZES = 1_000

_size_cache: dict[tuple[int, int, int], int] = {}


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table, or a selection from it, is small enough to broadcast.

    User agents compress by 10x or more, so file size decides only the clear-cut cases. Otherwise,
    the uncompressed size is measured from the rows.
    """
    limit = _broadcast_limit(table.sparkSession)
    stored_bytes = estimated_bytes(table)
    if stored_bytes > limit:
        return False
    return (
        stored_bytes * _GREATEST_COMPRESSION <= limit
        or _measure_table_bytes(table) <= limit
    )


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if Spark's auto-broadcast is disabled.

    Lowering Spark's own threshold also lowers the default limit.
    """
    compressed_limit = spark._jconf.autoBroadcastJoinThreshold()
    if compressed_limit < 0:
        return -1
    default = min(BROADCAST_BYTES, compressed_limit * _USUAL_COMPRESSION)
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(default)))


def _measure_table_bytes(table: DataFrame) -> int:
    """Measure the uncompressed size, cached by plan and input files across lookups and batches."""
    files = table.inputFiles()
    cache_key = (table.semanticHash(), estimated_bytes(table), hash(frozenset(files)))
    if not files or (size := _size_cache.get(cache_key)) is None:
        size = table.agg(F.sum(_row_bytes(table))).first()[0] or 0
        if len(_size_cache) >= _MAX_CACHED_SIZES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def _row_bytes(table: DataFrame) -> Column:
    return octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        table.columns
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    skewed: bool = True,
    before_shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with few rows per ``key``; ``how`` is inner or a left join type.

    A lookup table within the broadcast limit is broadcast to avoid shuffling ``rows``. Otherwise,
    an extra pass counts the keys in ``rows``. If the matching subset of the table fits, as for a
    micro-batch, that subset is broadcast. If not, both sides are shuffled with hot keys salted.

    Pass ``skewed=False`` to skip the counting when no key can have many rows. ``before_shuffle``
    is applied to the rows only if the table is too large to broadcast. Pass ``materialize`` for
    rows that are too expensive to compute in both passes. They are then cheap to rescan, so the
    most frequent keys use a broadcast join and only the remaining rows are shuffled.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    if before_shuffle and not rows.isStreaming:
        rows = before_shuffle(rows)

    # User agents share a prefix, which makes them slow to sort, so lead the join key with a hash.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType.simpleString()))
    rows, lookup = (df.withColumn("_hash", key_hash) for df in (rows, lookup))
    if rows.isStreaming or not skewed:
        return rows.join(lookup.hint("merge"), ["_hash", key], how).drop("_hash")

    usage, metrics = materialize_with_metrics(
        rows.groupBy("_hash").count(), rows=F.sum("count")
    )
    if fits_broadcast(used_keys := usage.select("_hash")):
        lookup = materialize(lookup.join(broadcast(used_keys), "_hash", "left_semi"))
        if fits_broadcast(lookup):
            return rows.join(broadcast(lookup), key, how).drop("_hash")
    use_hybrid_join = before_shuffle and _broadcast_limit(rows.sparkSession) > 0
    join_fn = _hybrid_skew_join if use_hybrid_join else _salted_join
    return join_fn(rows, lookup, key, how, usage, metrics["rows"] or 0).drop("_hash")


def _hybrid_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    usage: DataFrame,
    row_count: int,
) -> DataFrame:
    """Use a broadcast join for the most frequent keys that fit, and a salted join for the rest."""
    frequency_bucket = floor(log2("count") * _BUCKETS_PER_DOUBLING)
    row_sizes = lookup.select("_hash", _row_bytes(lookup).alias("bytes")).hint("merge")
    total_bytes = F.sum(zeroifnull("bytes") + _BYTES_PER_FIELD)
    bucket_sizes = (
        usage.join(row_sizes, "_hash", "left")
        .groupBy(frequency_bucket)
        .agg(total_bytes)
        .collect()
    )
    remaining_bytes = _broadcast_limit(rows.sparkSession)
    min_bucket = None
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            min_bucket = bucket
    if min_bucket is None:
        return _salted_join(rows, lookup, key, how, usage, row_count)

    hot_keys = broadcast(usage.filter(frequency_bucket >= min_bucket).select("_hash"))
    hot_rows, hot_lookup = (
        df.join(hot_keys, "_hash", "left_semi") for df in (rows, lookup)
    )
    remaining_dfs = (df.join(hot_keys, "_hash", "left_anti") for df in (rows, lookup))
    shuffled = _salted_join(
        *remaining_dfs, key, how, usage.filter(frequency_bucket < min_bucket), row_count
    )
    return hot_rows.join(broadcast(hot_lookup), ["_hash", key], how).union(shuffled)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    usage: DataFrame,
    row_count: int,
) -> DataFrame:
    """Salt hot keys into buckets far smaller than a partition, replicating lookup rows per salt.

    The salt is derived from a row's partition ID and its first integer column, usually an ID. With
    a random salt, a retried task could send rows to different partitions than the failed attempt.
    """
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows)
    rows_per_salt = row_count // max_salts + 1
    # Fewer than max_salts keys can exceed rows_per_salt, regardless of input size.
    hot_keys = broadcast(
        usage.filter(col("count") > rows_per_salt).select(
            "_hash", ceil(col("count") / rows_per_salt).alias("_pieces")
        )
    )
    num_salts = coalesce("_pieces", lit(1))
    first_int_col = next(
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    )
    row_salt = pmod(xxhash64(spark_partition_id(), first_int_col), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(hot_keys, "_hash", "left").withColumn("_salt", row_salt)
    replicated = lookup.join(hot_keys, "_hash", "left").withColumn("_salt", all_salts)
    # Without the hint, Spark might still choose a broadcast join based on the compressed size.
    return salted.join(replicated.hint("merge"), ["_hash", "_salt", key], how).drop(
        "_salt", "_pieces"
    )
