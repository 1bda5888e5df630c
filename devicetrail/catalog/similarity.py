"""Suggest devices for unknown user agents by token similarity to known agents.

User agents form large families that differ only by version number, so pairwise comparison within
a bucket is quadratic in traffic volume. This module finds each agent's best match as follows:

1. Drop tokens that occur on only one side, since they cannot contribute to an intersection. This
   reduces a family of agents to one *profile*: its remaining tokens and original token count.
2. Join on token subsets. Two profiles are similar only if dropping a few tokens from each yields
   the same subset. Enumerate those subsets and keep only the candidate with the fewest tokens for
   each, since it is the best one for every profile that generates that subset.
3. Use prefix filtering for very long agents, which would generate too many subsets. Any match
   contains one of their rarest tokens, so compare one candidate per rare token and eligible size.
   Compare the rest only if they could score higher, which cannot happen within a family.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    least,
    lit,
    negative,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from devicetrail.catalog.agents import get_identified_agents
from devicetrail.functions.text import tokenize_agent
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import repartition_small_input, with_column_evaluated_once
from devicetrail.plans.scratch import materialize, materialize_with_metrics

MIN_SIMILARITY = Fraction(4, 5)

# Enumerate a profile's token subsets only if there are at most this many.
MAX_SUBSETS_PER_PROFILE = 2_000

_MAX_DROPPED_TOKENS = 4
_CANDIDATES_PER_CHUNK = 1_000


def match_by_tokens(
    agents: DataFrame,
    catalog: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    max_subsets_per_profile: int = MAX_SUBSETS_PER_PROFILE,
) -> DataFrame:
    """Match distinct agents to the identified agent with the highest Jaccard ``similarity``.

    Agents with no match of at least ``min_similarity`` are omitted.
    """
    is_long = _count_token_subsets() > max_subsets_per_profile
    profiles, metrics = materialize_with_metrics(
        _build_token_profiles(agents, get_identified_agents(catalog), min_similarity),
        long_agents=count_if(is_long & ~col("is_candidate")),
        long_offers=count_if(is_long & col("is_candidate")),
    )
    profile_cols = ("tokens", "size", "spare")
    query_agents = profiles.filter(~col("is_candidate")).select(
        "user_agent", *profile_cols
    )
    queries = query_agents.select(*profile_cols).distinct()
    candidate = struct("size", col("user_agent").alias("agent"), "device_id", "tokens")
    candidates = (
        profiles.filter("is_candidate")
        .groupBy(*profile_cols)
        .agg(F.min(candidate).alias("offer"))
    )

    threshold = float(min_similarity)
    pairs = _join_on_token_subsets(
        queries.filter(~is_long), candidates.filter(~is_long)
    )
    if metrics["long_agents"]:
        pairs = pairs.union(
            _pair_by_rare_tokens(queries.filter(is_long), candidates, threshold)
        )
    if metrics["long_offers"]:
        long_candidates = candidates.filter(is_long)
        pairs = pairs.union(
            _pair_by_rare_tokens(queries.filter(~is_long), long_candidates, threshold)
        )

    sort_key = struct(
        negative("similarity").alias("rank"), "offer.agent", "offer.device_id"
    )
    best_matches = (
        with_column_evaluated_once(pairs, "similarity", _jaccard_similarity())
        .filter(col("similarity") >= threshold)
        .groupBy(struct("tokens", "size").alias("profile"))
        .agg(F.min(sort_key).alias("best"))
    )
    query_agents = query_agents.select(
        "user_agent", struct("tokens", "size").alias("profile")
    )
    return join_lookup(
        query_agents, materialize(best_matches), "profile", "inner"
    ).select(
        "user_agent",
        col("best.agent").alias("matched_agent"),
        negative("best.rank").alias("similarity"),
        "best.device_id",
    )


def _build_token_profiles(
    agents: DataFrame, candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Build token profiles for the agents on both sides, dropping those that cannot match.

    ``tokens`` holds the hashes of an agent's tokens that occur on both sides, rarest first.
    ``size`` is its total token count, and ``spare`` is how many more tokens a match may lack.
    """
    all_agents = materialize(
        agents.withColumn("is_candidate", lit(False)).unionByName(
            candidates.withColumn("is_candidate", lit(True)), allowMissingColumns=True
        )
    )
    occurrences = (
        repartition_small_input(all_agents)
        .withColumn("words", tokenize_agent("user_agent"))
        .select(
            *all_agents.columns, size("words").alias("size"), explode_outer("words")
        )
        .filter(isnotnull("col"))
        .withColumn("token", xxhash64("col"))
        .drop("col")
    )
    shared_tokens = materialize(
        occurrences.groupBy("token")
        .agg(count("*").alias("frequency"), count_if("is_candidate").alias("offered"))
        .filter(col("offered").between(1, col("frequency") - 1))
        .drop("offered")
    )
    min_overlap = ceil(
        col("size") * min_similarity.numerator / min_similarity.denominator
    )
    return (
        join_lookup(occurrences, shared_tokens, "token", "inner")
        .groupBy(*all_agents.columns, "size")
        .agg(
            sort_array(collect_list(struct("frequency", "token"))).token.alias("tokens")
        )
        .withColumn("spare", (size("tokens") - min_overlap).cast("int"))
        .filter(col("spare") >= 0)
    )


def _count_token_subsets() -> Column:
    """Count the subsets that omit up to ``spare`` tokens; infinity above the drop limit."""
    total = combinations = lit(1.0)
    for num_dropped in range(1, _MAX_DROPPED_TOKENS + 1):
        combinations = combinations * (size("tokens") - num_dropped + 1) / num_dropped
        total = total + when(col("spare") >= num_dropped, combinations).otherwise(0)
    return when(col("spare") <= _MAX_DROPPED_TOKENS, total).otherwise(float("inf"))


def _explode_token_subsets(profiles: DataFrame) -> DataFrame:
    """Emit a row per subset omitting up to ``spare`` tokens. ``kept`` is the XOR of its tokens."""
    full_set_hash = aggregate(
        "tokens", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subsets = profiles.withColumns(
        {"kept": full_set_hash, "dropped_place": size("tokens")}
    )
    pos = col("dropped_place")
    for num_dropped in range(_MAX_DROPPED_TOKENS):
        # Drop tokens from right to left. Position -1 drops nothing in this or any later iteration.
        max_pos = when((pos >= 0) & (col("spare") > num_dropped), pos - 1).otherwise(-1)
        subsets = subsets.withColumn(
            "dropped_place", explode(sequence(lit(-1), max_pos))
        )
        dropped_token = zeroifnull(get("tokens", pos))
        subsets = subsets.withColumn("kept", col("kept").bitwiseXOR(dropped_token))
    return subsets


def _join_on_token_subsets(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    best_candidates = (
        _explode_token_subsets(offered)
        .groupBy("kept")
        .agg(F.min("offer").alias("offer"))
    )
    return (
        _explode_token_subsets(wanted)
        .join(best_candidates, "kept")
        .select("tokens", "size", "offer")
    )


def _pair_by_rare_tokens(
    wanted: DataFrame, offered: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate candidate pairs by prefix filtering on the ``spare + 1`` rarest tokens.

    A match lacks at most ``spare`` tokens, so it must share one in that prefix. Each token's
    candidates are bucketed (``shelf``) by size and by token count from that token onward, which
    gives an upper bound on a bucket's similarity before its candidates are joined.
    """

    def explode_prefix(profiles: DataFrame) -> DataFrame:
        prefix = posexplode(F.slice("tokens", 1, col("spare") + 1)).alias(
            "place", "token"
        )
        return profiles.select("*", prefix).withColumn(
            "rest", size("tokens") - col("place")
        )

    bucket_key = struct("token", "size", "rest").alias("shelf")
    candidates = explode_prefix(offered).select(
        xxhash64("offer").alias("salt"), bucket_key, "offer"
    )
    num_chunks = ceil(count("*") / _CANDIDATES_PER_CHUNK).alias("pieces")
    buckets = materialize(
        candidates.groupBy("shelf").agg(F.min("offer").alias("offer"), num_chunks)
    )

    # If this is a pair's first shared token, no rarer token contributes to the overlap.
    max_overlap = least("rest", "shelf.rest")
    upper_bound = max_overlap / (col("size") + col("shelf.size") - max_overlap)
    initial_pairs = materialize(
        join_lookup(
            explode_prefix(wanted), buckets.select("*", "shelf.token"), "token", "inner"
        )
        .filter(upper_bound >= min_similarity)
        .withColumn(
            "best_yet",
            F.max(_jaccard_similarity()).over(Window.partitionBy("tokens", "size")),
        )
    )

    chunk_ids = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    pairs_to_expand = initial_pairs.filter(upper_bound > col("best_yet"))
    salted_candidates = join_lookup(candidates, buckets.drop("offer"), "shelf", "inner")
    expanded_pairs = pairs_to_expand.select("tokens", "size", "shelf", chunk_ids).join(
        salted_candidates.withColumn("piece", pmod("salt", "pieces")),
        ["shelf", "piece"],
    )
    columns = ("tokens", "size", "offer")
    return initial_pairs.select(*columns).union(expanded_pairs.select(*columns))


def _jaccard_similarity() -> Column:
    overlap = size(array_intersect("tokens", "offer.tokens"))
    return overlap / (col("size") + col("offer.size") - overlap)
