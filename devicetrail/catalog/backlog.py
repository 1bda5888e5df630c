"""Rank unidentified agents by traffic to prioritize them for the detection service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, row_number

from devicetrail.functions.events import typed_device_agent
from devicetrail.operators.logs import parse_access_log
from devicetrail.operators.lookup import MATCHED, lookup_user_agent

# Placeholders for a missing user agent in requests and log lines.
_EMPTY_AGENT_VALUES = ("", "-")


def get_top_unknown_agents(
    events: DataFrame, access_log: DataFrame, catalog: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` agents by traffic among those with a generic or failed lookup."""
    traffic = (
        events.select(
            typed_device_agent().alias("user_agent"), lit(True).alias("in_video")
        )
        .union(parse_access_log(access_log).select("useragent", lit(False)))
        .filter(~col("user_agent").isin(*_EMPTY_AGENT_VALUES))
    )
    counts = traffic.groupBy("user_agent").agg(
        count_if("in_video").alias("video_count"),
        count_if(~col("in_video")).alias("access_count"),
    )
    sort_keys = ((col("video_count") + col("access_count")).desc(), "user_agent")
    return (
        lookup_user_agent(counts, catalog, "user_agent", [], skewed=False)
        .filter(col("outcome") != MATCHED)
        .orderBy(*sort_keys)
        .limit(k)
        .withColumn("backlog_rank", row_number().over(Window.orderBy(*sort_keys)))
        .select("backlog_rank", "user_agent", "outcome", "video_count", "access_count")
    )
