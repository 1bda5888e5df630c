"""Suggest devices for unknown agents by longest-prefix match against known agents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, left, lit, struct, when

from devicetrail.catalog.agents import get_identified_agents
from devicetrail.functions.text import common_prefix_length
from devicetrail.plans.ordering import with_lag_lead
from devicetrail.plans.scratch import materialize

MIN_PREFIX_LENGTH = 20


def match_by_prefix(
    agents: DataFrame, catalog: DataFrame, min_length: int = MIN_PREFIX_LENGTH
) -> DataFrame:
    """Match each distinct agent to the identified agent with the longest common prefix.

    Ties go to the lexicographically first candidate. ``prefix_length``, ``matched_agent`` and
    ``device_id`` are null if the common prefix is shorter than ``min_length`` code points.

    Sorting avoids pairwise comparison: an agent shares its longest prefix with one of the two
    adjacent candidates, and the first candidate with that prefix sorts directly after the prefix.
    """
    candidates = get_identified_agents(catalog).select(
        col("user_agent").alias("text"), "device_id", lit(True).alias("is_candidate")
    )

    def with_adjacent_candidates(probe_df: DataFrame, **output_cols: str) -> DataFrame:
        probe_df = probe_df.withColumn("is_candidate", lit(False))
        candidate = when(col("is_candidate"), struct("text", "device_id"))
        combined_df = probe_df.unionByName(candidates, allowMissingColumns=True)
        sort_keys = ["text", "is_candidate", "user_agent"]
        return with_lag_lead(
            combined_df, [], sort_keys, candidate, **output_cols
        ).filter(~col("is_candidate"))

    agent_probes = agents.select("user_agent", col("user_agent").alias("text"))
    max_prefix_length = greatest(
        *(common_prefix_length("text", f"{side}.text") for side in ("low", "high"))
    )
    prefix_lengths = materialize(
        with_adjacent_candidates(agent_probes, before="low", after="high").select(
            "user_agent", max_prefix_length.alias("prefix_length")
        )
    )

    meets_min_length = (col("prefix_length") >= min_length).eqNullSafe(True)
    prefix_probes = prefix_lengths.filter(meets_min_length).withColumn(
        "text", left("user_agent", "prefix_length")
    )
    matched_df = with_adjacent_candidates(prefix_probes, after="first").select(
        "user_agent",
        "prefix_length",
        col("first.text").alias("matched_agent"),
        "first.device_id",
    )
    unmatched_df = prefix_lengths.filter(~meets_min_length).select("user_agent")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
