"""Tests for detection rules, the catalog store, similarity matching and rule induction."""

import itertools
import random
import re
from fractions import Fraction
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, crc32, raise_error, when

from devicetrail.catalog import similarity
from devicetrail.catalog.agents import (
    get_distinct_agents,
    get_identified_agents,
    find_unknown_agents,
)
from devicetrail.catalog.history import lookup_as_of
from devicetrail.catalog.induction import induce_rules
from devicetrail.catalog.maintenance import (
    refresh_catalog,
    get_unassigned_updates_table,
    upsert_catalog,
)
from devicetrail.catalog.queries import lookup_as_of_arrival, similar_agent_lookup
from devicetrail.catalog.rules import RuleSet, audit_rules, classify_agents
from devicetrail.catalog.similarity import match_by_tokens
from devicetrail.catalog.store import CatalogStore, read_catalog
from devicetrail.functions.events import typed_device_agent
from devicetrail.plans.scratch import materialize
from devicetrail.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql
from tests.samples import (
    BROKEN_AGENT,
    PHONE_AGENT,
    TABLET_AGENT,
    UNKNOWN_AGENT,
    timestamp_at,
    make_df,
    collect_tuples,
    write_table,
)


@pytest.fixture
def store(spark, catalog, tmp_path):
    return CatalogStore(spark, str(tmp_path / "catalog")).start_from(catalog)


def device_ids(catalog) -> list[tuple]:
    return collect_tuples(catalog, "user_agent", "capabilities.device_id")


def test_invalid_patterns_are_reported(table, caplog):
    rules = RuleSet(
        table("detection_rules", [(1, "(", {}), (2, None, {}), (3, "fine", {})])
    )
    assert sorted(rules.invalid) == [1, 2]
    assert "Rule 1 is ignored: Unclosed group" in caplog.text


def test_multi_pass_rules_match_single_pass(spark, awkward_dir):
    rules_df, catalog = read_tables(
        spark, awkward_dir, "detection_rules", "agent_catalog"
    )
    single_pass = RuleSet(rules_df)
    multi_pass = RuleSet(rules_df, rules_per_pass=3)
    classify = partial(classify_agents, get_distinct_agents(catalog))
    assert device_ids(classify(multi_pass)) == device_ids(classify(single_pass))
    assert collect_tuples(audit_rules(multi_pass, catalog)) == collect_tuples(
        audit_rules(single_pass, catalog)
    )


def test_second_refresh_skips_resolver(spark, table, store):
    rules = RuleSet(table("detection_rules", [(1, "Browso", {"device_id": "by_rule"})]))
    traffic = make_df(
        spark,
        "agent string",
        [(PHONE_AGENT,), (BROKEN_AGENT,), (UNKNOWN_AGENT,), (UNKNOWN_AGENT,), (None,)],
    )
    initial_ids = device_ids(store.read())
    refresh_catalog(store, traffic, "agent", partial(classify_agents, rules=rules))
    refresh_catalog(
        store, traffic, "agent", lambda _: pytest.fail("nothing is unknown")
    )
    assert device_ids(read_catalog(spark, store.location.path)) == [
        *initial_ids,
        (UNKNOWN_AGENT, "by_rule"),
    ]


def test_read_catalog_rejects_duplicate_agents(spark, tmp_path):
    path = write_table(
        tmp_path, "agent_catalog", [("twice", {}, None), ("twice", None, "Failed")]
    )
    with pytest.raises(ValueError, match="several rows for the agent 'twice'"):
        read_catalog(spark, path)


def test_upsert_is_idempotent(table, store):
    rows = [
        (1, TABLET_AGENT, {"device_id": "newest"}, None, timestamp_at(9)),
        (2, TABLET_AGENT, {"device_id": "older"}, None, timestamp_at(1)),
        (3, UNKNOWN_AGENT, None, "Timed out", timestamp_at(1)),
        (4, None, {}, None, timestamp_at(1)),
    ]
    updates = table("catalog_updates", rows * 2)
    changes = upsert_catalog(store, updates).filter("change_kind != 'unchanged'")
    assert collect_tuples(changes, "update_id", "change_kind") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert (
        collect_tuples(upsert_catalog(store, updates), "change_kind")
        == [("unchanged",)] * 4
    )
    assert (TABLET_AGENT, "newest") in device_ids(store.read())
    assert collect_tuples(get_unassigned_updates_table(store).read(), "update_id") == [
        (4,)
    ]


def test_failed_replace_preserves_existing_catalog(store, catalog):
    failing_col = when(col("user_agent") == TABLET_AGENT, raise_error("stopped")).cast(
        "string"
    )
    with pytest.raises(PySparkException):
        store.replace(lambda current: current.withColumn("lookup_error", failing_col))
    assert device_ids(store.read()) == device_ids(catalog)


def test_conflicting_concurrent_add_fails(table, store):
    new_agents = table("agent_catalog", [(UNKNOWN_AGENT, {}, None)])

    def simulate_concurrent_add(_):
        store.add(lambda _: new_agents)
        return new_agents

    with pytest.raises(FileExistsError):
        store.add(simulate_concurrent_add)
    assert store.read().count() == 4


@pytest.mark.parametrize("short_history", [0, 3])
def test_as_of_lookup_is_independent_of_history_threshold(
    spark, awkward_dir, short_history
):
    tables = read_tables(
        spark, awkward_dir, "video_events", "agent_catalog", "catalog_updates"
    )
    capabilities = ["device_id", "brand_name", "form_factor"]
    enriched = lookup_as_of(
        *tables, typed_device_agent(), "received_at", capabilities, short_history
    )
    assert enriched.count() == tables[0].count()
    deduplicated = enriched.select(
        "event_id", "update_id", "outcome", *capabilities
    ).distinct()
    assert_matches_sql(deduplicated, lookup_as_of_arrival, awkward_dir)


def assert_best_matches(
    matches, agents: list[str], candidates: list[str], min_similarity=Fraction(4, 5)
):
    """Check the matches against brute-force Jaccard similarity over all agent-candidate pairs."""
    tokens = {
        agent: set(re.split(rb"[ ;()]", agent.encode().lower())) - {b""}
        for agent in agents + candidates
    }

    def jaccard(left: str, right: str) -> Fraction:
        return Fraction(
            len(tokens[left] & tokens[right]), len(tokens[left] | tokens[right]) or 1
        )

    best_scores = {
        agent: max(jaccard(agent, candidate) for candidate in candidates)
        for agent in agents
    }
    actual = collect_tuples(matches, "user_agent", "matched_agent", "similarity")
    assert [agent for agent, *_ in actual] == sorted(
        agent for agent in best_scores if best_scores[agent] >= min_similarity
    )
    assert len(actual) > 5
    for agent, match, score in actual:
        assert jaccard(agent, match) == best_scores[agent] and score == float(
            best_scores[agent]
        )


def test_similarity_matches_brute_force_on_real_traffic(spark, data_dir):
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    agent_dfs = find_unknown_agents(
        events, catalog, typed_device_agent()
    ), get_identified_agents(catalog)
    agents, candidates = ([row.user_agent for row in df.collect()] for df in agent_dfs)
    assert_best_matches(similar_agent_lookup(spark, data_dir), agents, candidates)


@pytest.mark.parametrize("least", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_matches_brute_force_across_token_counts(spark, table, least):
    rng = random.Random(1)
    vocabulary = [f"w{number}" for number in range(90)]
    templates = [
        rng.sample(vocabulary, size)
        for size in (1, 4, 5, 9, 10, 14, 15, 20, 24, 26, 60)
    ]

    def make_agent() -> str:
        template = rng.choice(templates)
        base_tokens = rng.sample(template, max(len(template) - rng.randrange(4), 0))
        tokens = (
            base_tokens
            + rng.sample(vocabulary, rng.randrange(3))
            + [f"v{rng.randrange(300)}"]
        )
        return rng.choice([" ", "; ", ")("]).join(
            tokens[: len(tokens) - rng.randrange(2)]
        )

    candidates = list({make_agent() for _ in range(150)})
    agents = list({make_agent().upper() for _ in range(150)})
    catalog = table("agent_catalog", [(agent, {}, None) for agent in candidates])
    unknown_agents = make_df(spark, "user_agent string", [(agent,) for agent in agents])
    assert_best_matches(
        match_by_tokens(unknown_agents, catalog, least), agents, candidates, least
    )


def test_similarity_join_prunes_candidate_pairs_for_long_agents(
    spark, table, monkeypatch
):
    prefix = " ".join(f"w{number}" for number in range(40))
    builds = list(itertools.product(range(20), repeat=2))
    catalog = table(
        "agent_catalog", [(f"{prefix} a{a} b{b} old", {}, None) for a, b in builds]
    )
    unknown_agents = make_df(
        spark, "user_agent string", [(f"{prefix} a{a} b{b}",) for a, b in builds]
    )
    pair_by_rare_tokens = similarity._pair_by_rare_tokens
    pair_counts = []

    def pairing_spy(*args):
        pairs = pair_by_rare_tokens(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "_pair_by_rare_tokens", pairing_spy)
    matches = collect_tuples(
        match_by_tokens(unknown_agents, catalog), "user_agent", "matched_agent"
    )
    assert matches == [
        (agent, f"{agent} old") for (agent,) in collect_tuples(unknown_agents)
    ]
    assert 0 < sum(pair_counts) < len(builds) ** 2 / 10


def test_induced_rules_generalize_to_held_out_agents(spark, test_data):
    catalog = read_table(spark, str(test_data / "sf0.1"), "agent_catalog")
    is_held_out = crc32("user_agent") % 10 == 0
    rules_df = materialize(induce_rules(catalog.filter(~is_held_out)))
    rules = RuleSet(rules_df)
    labels = dict(
        collect_tuples(get_identified_agents(catalog.filter(is_held_out)).dropna())
    )
    held_out_agents = make_df(
        spark, "user_agent string", [(agent,) for agent in labels]
    )
    predictions = dict(device_ids(classify_agents(held_out_agents, rules)))

    accuracy = sum(predictions[agent] == labels[agent] for agent in labels) / len(
        labels
    )
    assert accuracy > 0.9 and rules_df.first().held_out_accuracy == pytest.approx(
        accuracy, abs=0.03
    )
    assert not rules.invalid and rules_df.count() < 300


def test_longer_model_name_takes_priority_over_its_prefix(spark, table):
    models = {"X1+ Max": "x1_max", "X1+": "x1", "Y2": "y2"}
    rows = [
        (
            f"B/{n} (Handix; {model})",
            {"device_id": device, "device_os": "Handix", "n": str(n)},
            "",
        )
        for model, device in models.items()
        for n in range(20)
    ]
    rules_df = induce_rules(table("agent_catalog", rows))
    agents = ["C (X1+ Max)", "C (X1+)", "C (X11)"]
    unseen_agents = make_df(spark, "user_agent string", [(agent,) for agent in agents])
    predictions = dict(
        collect_tuples(
            classify_agents(unseen_agents, RuleSet(rules_df)),
            "user_agent",
            "capabilities",
        )
    )
    assert [predictions[agent]["device_id"] for agent in agents] == [
        "x1_max",
        "x1",
        "generic",
    ]
    assert predictions["C (X1+)"] == {"device_id": "x1", "device_os": "Handix"}


def test_induction_merges_codes_per_device_and_counts_unlearnable_agents_as_errors(
    spark, table
):
    device_by_code = {
        f"{device}{number}": device for device in "PQ" for number in range(6)
    }
    rows = [
        (f"B/{n} ({code})", {"device_id": device_by_code[code]}, "")
        for code in device_by_code
        for n in range(20)
    ]
    rows += [(f"B/{n % 20} (Z{n})", {"device_id": f"z{n}"}, "") for n in range(240)]
    rules_df = materialize(induce_rules(table("agent_catalog", rows)))
    unseen_agents = make_df(
        spark, "user_agent string", [(code,) for code in device_by_code]
    )
    assert (
        dict(device_ids(classify_agents(unseen_agents, RuleSet(rules_df))))
        == device_by_code
    )
    assert rules_df.count() == 2 and 0.3 < rules_df.first().held_out_accuracy < 0.7
