"""Running totals and lag/lead values for groups that are too large for one task.

A window function sorts each group in a single task. These helpers range-partition the rows into
evenly sized chunks instead, run the window within each chunk, and use per-chunk aggregates to
carry values across chunk boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from devicetrail.plans.scratch import materialize

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_range_chunks(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into roughly equal chunks and add the partition ID as ``chunk``.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("chunk", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    chunk: Column | None = None,
    **values: Column,
) -> DataFrame:
    """Add a column per keyword with its running total in the group, including the current row.

    ``total_<keyword>`` holds the group total. ``order_by`` must have no ties within a group.
    If the sort order has natural ranges of bounded size, pass their ascending index as ``chunk``
    to avoid a shuffle.
    """
    rows = (
        with_range_chunks(rows, [*keys, *order_by])
        if chunk is None
        else rows.withColumn("chunk", chunk)
    )
    chunked = rows.withColumn("_stretch", struct(*keys, "chunk"))

    group_window = Window.partitionBy(*(col("_stretch")[key] for key in keys))
    preceding_chunks = group_window.orderBy("_stretch.chunk").rowsBetween(
        *PRECEDING_ROWS_FRAME
    )
    chunk_offsets = (
        chunked.groupBy("_stretch")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_stretch",
            *(
                F.sum(name).over(preceding_chunks).alias(f"_carried_{name}")
                for name in values
            ),
            *(F.sum(name).over(group_window).alias(f"total_{name}") for name in values),
        )
    )

    chunk_window = (
        Window.partitionBy("_stretch").orderBy(*order_by).rowsBetween(*CUMULATIVE_FRAME)
    )
    running_totals = {
        name: zeroifnull(f"_carried_{name}") + F.sum(value).over(chunk_window)
        for name, value in values.items()
    }
    return (
        chunked.join(chunk_offsets, "_stretch", "left")
        .withColumns(running_totals)
        .drop("chunk", "_stretch", *(f"_carried_{name}" for name in values))
    )


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Add the previous and next non-null ``value`` within each group.

    ``before`` and ``after`` name the lag and lead columns; omit either one to skip it.
    ``order_by`` is ascending, and a row with a non-null value must not tie with any other row.
    """
    # Keys are often long strings with common prefixes, so sorting by their hash is much faster.
    rows = rows.withColumn("_key_hash", xxhash64(lit(0), *keys))
    sort_keys = ["_key_hash", *keys, *order_by] if keys else list(order_by)
    chunked = with_range_chunks(rows, sort_keys)
    group_key = struct("_key_hash", *keys)
    candidate = when(
        value.isNotNull(), struct(group_key.alias("group"), value.alias("value"))
    )

    result = chunked.repartitionById(max(len(chunked.inputFiles()), 1), "chunk")
    for name, direction, agg_func in ((before, asc, max_by), (after, desc, min_by)):
        if name is None:
            continue
        preceding_rows = Window.rowsBetween(*PRECEDING_ROWS_FRAME)
        within_chunk = preceding_rows.partitionBy("chunk").orderBy(
            *map(direction, sort_keys)
        )
        # One row per chunk is small enough for an unpartitioned window and a broadcast join.
        across_chunks = preceding_rows.orderBy(direction("chunk"))
        boundary_values = (
            chunked.groupBy("chunk")
            .agg(
                agg_func(candidate, when(value.isNotNull(), struct(*sort_keys))).alias(
                    "edge"
                )
            )
            .select(
                "chunk",
                last("edge", ignorenulls=True).over(across_chunks).alias("_carried"),
            )
        )
        nearest = coalesce("_in_chunk", "_carried")
        result = (
            result.withColumn(
                "_in_chunk", last(candidate, ignorenulls=True).over(within_chunk)
            )
            .join(broadcast(boundary_values), "chunk", "left")
            .withColumn(name, when(nearest["group"] == group_key, nearest["value"]))
            .drop("_in_chunk", "_carried")
        )
    return result.drop("chunk", "_key_hash")
