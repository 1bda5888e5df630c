"""Sessionization by inactivity gap."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from devicetrail.functions.times import add_seconds, interval_start
from devicetrail.plans.ordering import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME


def merge_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's spans into sessions when they are at most ``gap`` seconds apart.

    A span runs from ``session_start`` to ``session_end``; it may be one event or an existing
    session. ``measures`` maps additional columns to their aggregate function: sum, min or max.

    Spans that start in the same ``gap``-second slot always share a session, so they are
    pre-aggregated before the shuffle. The window then sees one row per slot, even for hot keys.
    """
    # Keys are often long strings with common prefixes, so sorting by their hash is much faster.
    spans = spans.withColumn("_key_hash", xxhash64(*keys))
    keys = ["_key_hash", *keys]
    agg_funcs = {"session_start": F.min, "session_end": F.max, **measures}
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    slots = spans.groupBy(
        *keys, interval_start("session_start", gap).alias("_slot")
    ).agg(*aggs)

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    session_index = count_if("_break").over(key_window.rowsBetween(*CUMULATIVE_FRAME))
    return (
        slots.withColumn(
            "_break", col("session_start") > add_seconds(max_previous_end, gap)
        )
        .withColumn("_session", session_index)
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_key_hash", "_session")
    )
