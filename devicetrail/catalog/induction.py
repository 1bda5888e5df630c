"""Learn detection rules from the catalog by sequential covering.

A rule matches any of a few phrases (word n-grams). In each iteration, every uncovered agent votes
for the high-precision phrase it contains that covers the most agents of its device. The selected
phrases for a device form one rule, and the agents they cover are removed. As a result, "X1 Max" is
learned before "X1" and takes priority over it. Iteration continues, with longer phrases where they
could help, until no new rule is learned. OS-level fallback rules come last and cover models that
have no rule of their own.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    min_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from devicetrail.functions.text import ascii_lower, non_empty
from devicetrail.operators.lookup import has_lookup_error
from devicetrail.plans.aggregates import top_k_per_group
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.ordering import with_running_totals
from devicetrail.plans.scratch import materialize, materialize_with_metrics

_SEPARATOR_PATTERN = "[ ;()/]"
_WORD_PATTERN = "[^ ;()/]+"
_INITIAL_MAX_PHRASE_WORDS = 4
_HOLDOUT_MODULUS = 5
_PRIORITY_STEP = 10


def induce_rules(
    catalog: DataFrame, min_agents: int = 2, min_precision: float = 0.9
) -> DataFrame:
    """Learn a rules table for ``RuleSet`` from the full catalog.

    A phrase must cover at least ``min_agents`` agents with a precision of at least
    ``min_precision``. A rule includes the capabilities on which at least that fraction of its
    ``training_agents`` agree.

    Accuracy is estimated with a separate run on an 80/20 train/holdout split. ``held_out_accuracy``
    is the fraction of all holdout agents assigned their exact device; agents that match no rule or
    only an OS fallback rule count as incorrect.
    """
    labeled_agents = _get_labeled_agents(catalog)
    agents = materialize(labeled_agents.drop("capabilities"))
    is_holdout = pmod("agent", lit(_HOLDOUT_MODULUS)) == 0
    train_phrases = _select_covering_phrases(
        agents.filter(~is_holdout), min_agents, min_precision
    )
    accuracy = _compute_device_accuracy(
        agents.filter(is_holdout), _build_prioritized_rules(train_phrases)
    )

    occurrences = _extract_phrases(agents, _INITIAL_MAX_PHRASE_WORDS)
    os_phrases = _find_precise_phrases(
        occurrences, "device_os", min_agents, min_precision
    )
    phrases = _select_covering_phrases(agents, min_agents, min_precision).unionByName(
        top_k_per_group(os_phrases, ["label"], ["merit"], 1, "rank"),
        allowMissingColumns=True,
    )
    rules = _build_prioritized_rules(materialize(phrases))
    true_label = when(col("is_for_system"), col("device_os")).otherwise(
        col("device_id")
    )
    examples = _match_rules(agents, rules).filter(true_label == col("label"))
    consensus = _compute_consensus_capabilities(
        examples.select("agent", "rule_priority").distinct(),
        labeled_agents,
        min_precision,
    )
    return rules.join(consensus, "rule_priority").select(
        "rule_priority",
        _phrases_to_regex(col("phrases")).alias("agent_pattern"),
        _build_rule_capabilities().alias("capabilities"),
        "training_agents",
        lit(accuracy).cast("double").alias("held_out_accuracy"),
    )


def _get_labeled_agents(catalog: DataFrame) -> DataFrame:
    labels = (
        non_empty(col("capabilities")[name]).alias(name)
        for name in ("device_id", "device_os")
    )
    return (
        catalog.filter(~has_lookup_error())
        .select(
            xxhash64("user_agent").alias("agent"), *labels, "user_agent", "capabilities"
        )
        .filter(isnotnull("device_id"))
    )


def _extract_phrases(agents: DataFrame, max_words: int) -> DataFrame:
    """Explode each agent into its distinct n-grams of up to ``max_words`` single-spaced words."""
    ngram_patterns = (
        f"{_WORD_PATTERN}(?: {_WORD_PATTERN}){{{extra_words}}}"
        for extra_words in range(max_words)
    )
    lookaheads = (
        lit(f"(?<=^|{_SEPARATOR_PATTERN})(?=({pattern}))") for pattern in ngram_patterns
    )
    phrases = concat(
        *(regexp_extract_all("user_agent", lookahead) for lookahead in lookaheads)
    )
    exploded_phrase = explode(array_distinct(phrases))
    return (
        repartition_small_input(agents)
        .withColumn("phrase", exploded_phrase)
        .drop("user_agent")
    )


def _phrases_to_regex(phrases: Column) -> Column:
    """Build a regex that matches exactly the agents containing any of the phrases."""
    escaped = transform(
        phrases, lambda phrase: regexp_replace(phrase, r"[\\.\[\]{}*+?^$|]", r"\\$0")
    )
    return format_string(
        f"(^|{_SEPARATOR_PATTERN})(%s)({_SEPARATOR_PATTERN}|$)",
        array_join(escaped, "|"),
    )


def _select_covering_phrases(
    agents: DataFrame, min_agents: int, min_precision: float
) -> DataFrame:
    """Return the selected phrases with their device ``label``, ``agents`` count and ``stage``."""
    stages, max_words = [], _INITIAL_MAX_PHRASE_WORDS
    # Track global frequency: with few agents left, even a common browser name can look precise.
    global_counts = (
        _extract_phrases(agents, max_words)
        .groupBy("phrase")
        .agg(count("*").alias("overall"))
    )
    global_counts = materialize(global_counts.filter(col("overall") >= min_agents))
    while True:
        occurrences = materialize(_extract_phrases(agents, max_words))
        candidates = _find_precise_phrases(
            occurrences, "device_id", min_agents, min_precision
        )
        vote_counts = _count_phrase_votes(
            occurrences, materialize(candidates.join(global_counts, "phrase", "left"))
        )
        selected_phrases = materialize(vote_counts.filter(col("agents") >= min_agents))
        stages.append(selected_phrases.withColumn("stage", lit(len(stages))))
        if not selected_phrases.isEmpty():
            covered_agents = join_lookup(
                occurrences, selected_phrases.select("phrase"), "phrase", "left_semi"
            )
            agents = materialize(agents.join(covered_agents, "agent", "left_anti"))
        elif _should_extend_phrases(occurrences, max_words, min_agents):
            max_words *= 2
        else:
            return functools.reduce(DataFrame.union, stages)


def _find_precise_phrases(
    occurrences: DataFrame, label_col: str, min_agents: int, min_precision: float
) -> DataFrame:
    """Return the phrases that predict one value of ``label_col`` with enough support and precision.

    ``merit`` is an ascending sort key: highest coverage first, then shortest phrase.
    """
    top_label = F.max(
        struct(col("count").alias("agents"), col(label_col).alias("label"))
    )
    return (
        occurrences.groupBy("phrase", label_col)
        .count()
        .groupBy("phrase")
        .agg(top_label.alias("commonest"), F.sum("count").alias("all_agents"))
        .filter(col("commonest.agents") >= col("all_agents") * min_precision)
        .select("phrase", "commonest.*")
        .filter(isnotnull("label") & (col("agents") >= min_agents))
        .withColumn("merit", struct(-col("agents"), length("phrase"), "phrase"))
    )


def _count_phrase_votes(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the ``agents`` voting for each phrase. Ties go to the globally rarest phrase."""
    sort_key = struct(-col("agents"), coalesce("overall", "agents"), "merit")
    return (
        join_lookup(occurrences, candidates, "phrase", "inner")
        .filter("label = device_id")
        .groupBy("agent", "label")
        .agg(F.min(sort_key)["merit"]["phrase"].alias("phrase"))
        .groupBy("phrase", "label")
        .agg(count("*").alias("agents"))
    )


def _should_extend_phrases(
    occurrences: DataFrame, max_words: int, min_agents: int
) -> bool:
    """Check whether any maximum-length phrase covers at least ``min_agents`` agents of one device.

    A longer phrase can only reach that support if its prefix does.
    """
    prefix_counts = (
        occurrences.filter(_phrase_word_count() == max_words)
        .groupBy("phrase", "device_id")
        .count()
    )
    return not prefix_counts.filter(col("count") >= min_agents).isEmpty()


def _phrase_word_count() -> Column:
    return size(split("phrase", " "))


def _match_rules(agents: DataFrame, rules: DataFrame) -> DataFrame:
    phrases, metrics = materialize_with_metrics(
        rules.withColumn("phrase", explode("phrases")).drop("phrases"),
        words=F.max(_phrase_word_count()),
    )
    occurrences = _extract_phrases(agents, metrics["words"] or 1)
    return join_lookup(
        occurrences, phrases, "phrase", "inner", before_shuffle=materialize
    )


def _compute_device_accuracy(agents: DataFrame, rules: DataFrame) -> float | None:
    is_correct = min_by(expr("label = device_id"), "rule_priority").alias("is_right")
    correct_count = (
        _match_rules(agents, rules)
        .groupBy("agent")
        .agg(is_correct)
        .filter("is_right")
        .count()
    )
    return correct_count / total if (total := agents.count()) else None


def _build_prioritized_rules(phrases: DataFrame) -> DataFrame:
    """Build one rule per stage and label. OS phrases have a null stage and are ranked last."""
    rules = phrases.groupBy(
        isnull("stage").alias("is_for_system"), "stage", "label"
    ).agg(
        sort_array(collect_list("phrase")).alias("phrases"),
        F.sum("agents").alias("agents"),
    )
    sort_keys = ["is_for_system", "stage", desc("agents"), "label"]
    ranked_rules = with_running_totals(
        rules, [], sort_keys, rule_priority=lit(_PRIORITY_STEP)
    )
    return materialize(
        ranked_rules.select("rule_priority", "phrases", "label", "is_for_system")
    )


def _compute_consensus_capabilities(
    examples: DataFrame, labeled_agents: DataFrame, min_agreement: float
) -> DataFrame:
    top_value = F.max(struct("count", "value")).alias("commonest")
    capability_stats = (
        examples.join(labeled_agents.select("agent", "capabilities"), "agent")
        .select("rule_priority", explode("capabilities"))
        .groupBy("rule_priority", "key", "value")
        .count()
        .groupBy("rule_priority", "key")
        .agg(top_value, F.sum("count").alias("agents"))
    )
    # Every example has a device_id, so the highest per-key count equals the number of examples.
    rule_stats = capability_stats.groupBy("rule_priority").agg(
        F.max("agents").alias("training_agents"),
        sort_array(collect_list(struct("key", "commonest.*"))).alias("votes"),
    )
    consensus = F.filter(
        "votes", lambda vote: vote["count"] >= col("training_agents") * min_agreement
    )
    return rule_stats.withColumn(
        "agreed", map_from_arrays(consensus["key"], consensus["value"])
    )


def _build_rule_capabilities() -> Column:
    """Build a rule's map of consensus capabilities. OS rules get a generic ``device_id``."""
    generic_device_id = concat(
        lit("generic_"), translate(ascii_lower("label"), " ", "_")
    )
    device_id = when(col("is_for_system"), generic_device_id).otherwise(col("label"))
    other_capabilities = map_filter("agreed", lambda name, _: name != "device_id")
    return map_concat(create_map(lit("device_id"), device_id), other_capabilities)
