"""Catalog jobs that read tables from a data directory and write only to scratch storage."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, size

from devicetrail.catalog.agents import get_distinct_agents, find_unknown_agents
from devicetrail.catalog.backlog import get_top_unknown_agents
from devicetrail.catalog.history import lookup_as_of
from devicetrail.catalog.induction import induce_rules
from devicetrail.catalog.maintenance import refresh_catalog, upsert_catalog
from devicetrail.catalog.prefixes import match_by_prefix
from devicetrail.catalog.resolvers import resolve_agents
from devicetrail.catalog.rules import RuleSet, audit_rules, classify_agents
from devicetrail.catalog.service import OfflineResolver
from devicetrail.catalog.similarity import match_by_tokens
from devicetrail.catalog.store import CatalogStore
from devicetrail.catalog.validation import validate_catalog
from devicetrail.functions.events import typed_device_agent
from devicetrail.functions.text import non_empty
from devicetrail.operators.events import deduplicate_events
from devicetrail.plans.scratch import new_scratch_folder
from devicetrail.sources.tables import read_table, read_tables


def classify_agents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog for the agents in the playback events using only the detection rules."""
    events, rules = read_tables(spark, data_dir, "video_events", "detection_rules")
    agents = get_distinct_agents(events, typed_device_agent())
    catalog = classify_agents(agents, RuleSet(rules))
    path = new_scratch_folder(spark, "catalog").path
    catalog.write.parquet(path)
    saved_catalog = spark.read.schema(catalog.schema).parquet(path)
    capability_cols = _extract_capability_columns(
        "device_id", "brand_name", "model_name", "device_os", "form_factor"
    )
    return saved_catalog.select("user_agent", "rule_priority", *capability_cols)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unknown agents with the detection rules and return the refreshed catalog."""
    events, rules = read_tables(spark, data_dir, "video_events", "detection_rules")
    store = _create_scratch_catalog(spark, data_dir)
    resolve_with_rules = partial(classify_agents, rules=RuleSet(rules))
    refresh_catalog(store, events, typed_device_agent(), resolve_with_rules)
    return store.read_with_additions().select(
        "user_agent",
        (col("addition") > 0).alias("is_new"),
        *_extract_capability_columns("device_id", "brand_name", "form_factor"),
        "lookup_error",
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each agent's latest update and return the catalog with each row's change type."""
    updates = read_table(spark, data_dir, "catalog_updates")
    return upsert_catalog(_create_scratch_catalog(spark, data_dir), updates).select(
        "user_agent",
        "update_id",
        "change_kind",
        *_extract_capability_columns("device_id", "brand_name"),
        greatest(size("capabilities"), lit(0)).alias("capability_count"),
        non_empty("lookup_error").alias("lookup_error"),
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, incomplete and unparseable lookup results in the catalog."""
    return validate_catalog(read_table(spark, data_dir, "agent_catalog"))


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detection rule against the catalog."""
    rules, catalog = read_tables(spark, data_dir, "detection_rules", "agent_catalog")
    return audit_rules(RuleSet(rules), catalog)


def detection_rule_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the catalog and report device accuracy on a holdout set."""
    return induce_rules(read_table(spark, data_dir, "agent_catalog")).select(
        "rule_priority",
        "agent_pattern",
        *_extract_capability_columns(
            "device_id", "brand_name", "model_name", "form_factor", "device_os"
        ),
        "training_agents",
        "held_out_accuracy",
    )


def resolve_agents_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct user agent in the playback events with the offline resolver."""
    results = resolve_agents(
        read_table(spark, data_dir, "video_events"), OfflineResolver
    )
    return results.select(
        "user_agent",
        *_extract_capability_columns("product", "platform"),
        "lookup_error",
    )


def lookup_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each playback event's device as of the event's arrival time."""
    events, catalog, updates = read_tables(
        spark, data_dir, "video_events", "agent_catalog", "catalog_updates"
    )
    capabilities = ["device_id", "brand_name", "form_factor"]
    arrivals = events.select(
        "event_id", "received_at", typed_device_agent().alias("agent")
    )
    enriched_df = lookup_as_of(
        arrivals, catalog, updates, "agent", "received_at", capabilities
    )
    return deduplicate_events(enriched_df).select(
        "event_id", "update_id", "outcome", *capabilities
    )


def unknown_agent_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unidentified agents by traffic."""
    tables = read_tables(spark, data_dir, "video_events", "access_log", "agent_catalog")
    return get_top_unknown_agents(*tables)


def longest_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown agent to the known agent with the longest common prefix."""
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    return match_by_prefix(
        find_unknown_agents(events, catalog, typed_device_agent()), catalog
    )


def similar_agent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown agent to the closest known agent meeting a token similarity threshold."""
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    return match_by_tokens(
        find_unknown_agents(events, catalog, typed_device_agent()), catalog
    )


def _create_scratch_catalog(spark: SparkSession, data_dir: str) -> CatalogStore:
    store = CatalogStore(spark, new_scratch_folder(spark, "catalog").path)
    return store.start_from(read_table(spark, data_dir, "agent_catalog"))


def _extract_capability_columns(*names: str) -> list[Column]:
    return [col("capabilities")[name].alias(name) for name in names]
