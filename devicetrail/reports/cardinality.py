"""Reports on device and user agent cardinality, and on the most frequent user agents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    unix_date,
    xxhash64,
)

from devicetrail.functions.events import client_address, typed_device_agent
from devicetrail.functions.times import utc_date
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.plans.ordering import with_running_totals
from devicetrail.plans.scratch import materialize

CACHE_SIZES = (100, 1_000, 20_000, 100_000, 200_000)

# HyperLogLog sketches of 2**15 registers have a standard error of 0.6%.
_SKETCH_PRECISION_BITS = 15


def brand_reach(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct devices per brand, where a device is a (client, user agent) pair."""
    devices = events.select(
        client_address().alias("client"), typed_device_agent().alias("agent")
    ).dropna()
    hashed = devices.select("agent", xxhash64("client", "agent").alias("device"))
    estimate = hll_sketch_estimate(hll_sketch_agg("device", _SKETCH_PRECISION_BITS))
    return (
        lookup_user_agent(hashed, catalog, "agent", ["brand_name"])
        .groupBy("brand_name")
        .agg(count("*").alias("event_count"), estimate.alias("device_estimate"))
    )


def agents_over_time(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct user agents."""
    daily_sketches = (
        events.select(utc_date("received_at"), typed_device_agent())
        .toDF("received_day", "agent")
        .dropna()
        .groupBy("received_day")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(xxhash64("agent"), _SKETCH_PRECISION_BITS).alias("sketch"),
        )
    )

    def estimate_agents_since(day_offset: int) -> Column:
        # The window is unpartitioned, but it processes only one sketch per day.
        window = Window.orderBy(unix_date("received_day")).rangeBetween(day_offset, 0)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "received_day",
        "event_count",
        hll_sketch_estimate("sketch").alias("day_agents"),
        estimate_agents_since(-6).alias("week_agents"),
        estimate_agents_since(Window.unboundedPreceding).alias("total_agents"),
    )


def dominant_agents(
    events: DataFrame, catalog: DataFrame, one_in: int = 200
) -> DataFrame:
    """Return user agents with at least ``1 / one_in`` of the events, and their lookup outcome.

    Partial aggregation before the shuffle makes exact counts cheap.
    """
    counts = events.filter(col("user_agent") != "").groupBy("user_agent").count()
    heavy_hitters = (
        counts.withColumn("total_count", counts.agg(F.sum("count")).scalar())
        .filter(col("count") * one_in >= col("total_count"))
        .withColumnRenamed("count", "count_estimate")
    )
    enriched = lookup_user_agent(
        heavy_hitters, catalog, "user_agent", [], before_shuffle=materialize
    )
    return enriched.select(*heavy_hitters.columns, "outcome")


def cache_hit_rates(events: DataFrame, sizes: Sequence[int] = CACHE_SIZES) -> DataFrame:
    """Compute the hit rate for each cache size, assuming the most frequent agents are cached.

    Each cached agent misses once. Agents with the same frequency are interchangeable, so only the
    distinct event counts are ranked, not the agents.
    """
    histogram = (
        events.groupBy(typed_device_agent())
        .agg(count("*").alias("events_each"))
        .dropna()
        .groupBy("events_each")
        .agg(count("*").alias("agents"))
    )
    agent_count = col("agents")
    events_per_agent = col("events_each")
    remaining_capacity = col("cache_size") - (col("agents_so_far") - agent_count)
    cached_agents = greatest(least(agent_count, remaining_capacity), lit(0))
    return (
        with_running_totals(
            histogram, [], [events_per_agent.desc()], agents_so_far=agent_count
        )
        .withColumn("cache_size", explode(lit(list(sizes))))
        .groupBy("cache_size")
        .agg(
            F.sum(cached_agents).alias("cached_agents"),
            F.sum(agent_count * events_per_agent).alias("lookup_count"),
            F.sum(cached_agents * (events_per_agent - 1)).alias("hit_count"),
        )
        .withColumn("hit_rate", col("hit_count") / col("lookup_count"))
    )
