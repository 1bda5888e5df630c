"""Detect devices with prioritized regex rules, without an external service."""

import itertools
import logging
from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nvl2,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from devicetrail.catalog.agents import get_identified_agents
from devicetrail.functions.capabilities import generic_capabilities
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import (
    MEBIBYTE,
    core_count,
    estimated_bytes,
    shuffle_partitions,
    with_column_evaluated_once,
)
from devicetrail.plans.scratch import materialize

log = logging.getLogger(__name__)

RULES_PER_PASS = 500


class RuleSet:
    """Detection rules, each with a ``rule_priority``, an ``agent_pattern`` and ``capabilities``.

    A rule matches if its pattern, a Java regular expression, is found anywhere in the agent. The
    lowest priority value takes precedence. Null and invalid patterns match nothing; they are
    logged and recorded in ``invalid``.

    To avoid joining agents to rules, the patterns are inlined as literals in a single expression.
    Each is compiled once per task, and evaluation short-circuits on an agent's first match. Rule
    sets larger than ``rules_per_pass`` are applied in multiple passes.
    """

    def __init__(self, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS):
        self.rules = rules
        self.invalid: dict[int, str] = {}
        rule_rows = rules.select("rule_priority", "agent_pattern").toLocalIterator()
        self._passes = list(
            itertools.batched(sorted(self._valid(rule_rows)), rules_per_pass)
        ) or [()]

    def with_winner(self, agents: DataFrame) -> DataFrame:
        """Add the lowest ``rule_priority`` that matches ``user_agent``, or null if none does."""
        initial_df = agents.withColumn("rule_priority", lit(None).cast("bigint"))
        return self._apply(initial_df, "rule_priority", coalesce)

    def with_matches(self, agents: DataFrame) -> DataFrame:
        """Add ``matches``, the ascending priorities of all rules that match ``user_agent``."""

        def append_matches(acc: Column, *match_exprs: Column) -> Column:
            return concat(acc, array_compact(array(*match_exprs)).cast("array<bigint>"))

        initial_df = agents.withColumn("matches", array().cast("array<bigint>"))
        return self._apply(initial_df, "matches", append_matches)

    def _apply(
        self, agents: DataFrame, column: str, combine: Callable[..., Column]
    ) -> DataFrame:
        # Regex matching is CPU-heavy for its input size, so prevent size-based partition coalescing.
        partitions_by_size = min(
            estimated_bytes(agents) // MEBIBYTE, shuffle_partitions(agents)
        )
        num_partitions = max(core_count(agents), partitions_by_size)
        agents = agents.repartition(num_partitions, xxhash64("user_agent"))
        agent_col = col("user_agent")
        for pass_index, rules in enumerate(self._passes):
            match_exprs = (
                when(agent_col.rlike(pattern), priority) for priority, pattern in rules
            )
            input_df = materialize(agents) if pass_index else agents
            agents = with_column_evaluated_once(
                input_df, column, combine(col(column), *match_exprs)
            )
        return agents

    def _valid(self, rules: Iterable[Row]) -> Iterator[tuple[int, str]]:
        compile_pattern = self.rules.sparkSession._jvm.java.util.regex.Pattern.compile
        for priority, pattern in rules:
            try:
                if pattern is None:
                    raise ValueError("no pattern")
                compile_pattern(pattern)
            except (ValueError, IllegalArgumentException) as error:
                self.invalid[priority] = str(error).splitlines()[0]
                log.warning("Rule %d is ignored: %s", priority, self.invalid[priority])
            else:
                yield priority, pattern


def classify_agents(agents: DataFrame, rules: RuleSet) -> DataFrame:
    """Build a catalog for distinct agents, including the ``rule_priority`` applied to each.

    Agents that match no rule get the generic device.
    """
    rule_capabilities = rules.rules.select("rule_priority", "capabilities")
    classified_df = join_lookup(
        materialize(rules.with_winner(agents)), rule_capabilities, "rule_priority"
    )
    return classified_df.select(
        "user_agent",
        nvl2("rule_priority", "capabilities", generic_capabilities()).alias(
            "capabilities"
        ),
        lit(None).cast("string").alias("lookup_error"),
        "rule_priority",
    )


def audit_rules(rules: RuleSet, catalog: DataFrame) -> DataFrame:
    """Evaluate each rule against the catalog's identified agents.

    Counts the agents a rule matches, those for which it is the top match, and the top matches
    whose ``device_id`` differs from the catalog's. The ``verdict`` is ``invalid`` for a null or
    malformed pattern, ``unused`` if the rule matches no agents, ``shadowed`` if other rules take
    precedence on all its matches, and ``active`` otherwise.
    """
    match_counts = (
        rules.with_matches(get_identified_agents(catalog))
        .select("device_id", posexplode("matches").alias("place", "rule_priority"))
        .groupBy("rule_priority", "device_id")
        .agg(count("*").alias("matched"), count_if(col("place") == 0).alias("won"))
    )
    predictions = rules.rules.select(
        "rule_priority", col("capabilities")["device_id"].alias("claim")
    )
    is_mismatch = ~col("claim").eqNullSafe(col("device_id"))
    verdict = (
        when(col("rule_priority").isin(list(rules.invalid)), "invalid")
        .when(col("matched_agents") == 0, "unused")
        .when(col("won_agents") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        predictions.join(match_counts, "rule_priority", "left")
        .groupBy("rule_priority")
        .agg(
            zeroifnull(F.sum("matched")).alias("matched_agents"),
            zeroifnull(F.sum("won")).alias("won_agents"),
            zeroifnull(F.sum(when(is_mismatch, col("won")))).alias("wrong_agents"),
        )
        .withColumn("verdict", verdict)
    )
