"""Maintain a stored catalog by appending new agents and upserting newer lookup results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    map_entries,
    max_by,
    sort_array,
    struct,
    when,
)

from devicetrail.catalog.agents import find_unknown_agents
from devicetrail.catalog.store import CatalogStore
from devicetrail.functions.text import non_empty
from devicetrail.operators.lookup import has_lookup_error, lookup_user_agent
from devicetrail.plans.scratch import materialize, materialize_with_metrics
from devicetrail.sinks.tables import AppendTable
from devicetrail.sources.tables import SCHEMAS


def refresh_catalog(
    store: CatalogStore,
    traffic: DataFrame,
    agent: Column | str,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Append the agents in ``traffic`` that the catalog lacks, leaving existing rows unchanged.

    ``resolve`` converts those agents into catalog rows, as ``classify_agents`` and
    ``resolve_agents`` do. It is not called if there are no new agents.
    """

    def resolve_unknown_agents(catalog: DataFrame) -> DataFrame | None:
        unknown_agents = find_unknown_agents(traffic, catalog, agent)
        unknown_agents, metrics = materialize_with_metrics(
            unknown_agents, agents=count("*")
        )
        return resolve(unknown_agents) if metrics["agents"] else None

    store.add(resolve_unknown_agents)


@dataclass(frozen=True)
class AutoRefreshCatalog:
    """A stored catalog that uses ``resolve`` to add a job's unknown agents before the lookup."""

    store: CatalogStore
    resolve: Callable[[DataFrame], DataFrame]


def lookup_parsed(
    rows: DataFrame,
    catalog: DataFrame | AutoRefreshCatalog,
    agent: str,
    capabilities: Sequence[str],
) -> DataFrame:
    """Run ``lookup_user_agent`` against a static or auto-refreshing catalog.

    Intended for rows that are too expensive to recompute.
    """
    if isinstance(catalog, DataFrame):
        return lookup_user_agent(
            rows, catalog, agent, capabilities, before_shuffle=materialize
        )
    rows = materialize(rows)
    refresh_catalog(catalog.store, rows, agent, catalog.resolve)
    return lookup_user_agent(rows, catalog.store.read(), agent, capabilities)


def resolve_failed_again(
    store: CatalogStore, resolve: Callable[[DataFrame], DataFrame]
) -> None:
    """Retry failed lookups with ``resolve`` and replace their catalog rows with the new results.

    Agents for which ``resolve`` returns no row keep their failed entry.
    """

    def retry_failed_lookups(catalog: DataFrame) -> DataFrame:
        results = resolve(catalog.filter(has_lookup_error()).select("user_agent"))
        results = materialize(results.select(*catalog.columns))
        return catalog.join(results, "user_agent", "left_anti").union(results)

    store.replace(retry_failed_lookups)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each agent, ordered by ``resolved_at`` then ``update_id``."""
    lookup_result = struct("update_id", "capabilities", "lookup_error")
    return (
        updates.filter(isnotnull("user_agent"))
        .groupBy("user_agent")
        .agg(max_by(lookup_result, struct("resolved_at", "update_id")).alias("answer"))
        .select("user_agent", "answer.*")
    )


def get_unassigned_updates_table(store: CatalogStore) -> AppendTable:
    """Return the table where ``upsert_catalog`` stores updates with a null ``user_agent``."""
    return AppendTable(
        store.location / "unassigned", SCHEMAS["catalog_updates"], "merge_no"
    )


def upsert_catalog(store: CatalogStore, updates: DataFrame) -> DataFrame:
    """Upsert each agent's latest update, replacing the entire row even if the update is a failure.

    Returns the merged catalog with each row's applied ``update_id`` and its ``change_kind``:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    unassigned_table = get_unassigned_updates_table(store)
    unassigned_updates = updates.filter(isnull("user_agent")).dropDuplicates(
        ["update_id"]
    )
    new_unassigned_updates = unassigned_updates.join(
        unassigned_table.read(), "update_id", "left_anti"
    )
    unassigned_table.write(unassigned_table.last_number() + 1, new_unassigned_updates)
    return store.replace(
        lambda catalog: materialize(
            _merge_updates(catalog, get_latest_updates(updates))
        )
    )


def _merge_updates(catalog: DataFrame, latest_updates: DataFrame) -> DataFrame:
    lookup_result = struct("capabilities", "lookup_error")
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(
            new.isNull()
            | (_normalize_lookup_result(old) == _normalize_lookup_result(new)),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        catalog.select("user_agent", lookup_result.alias("old"))
        .join(
            latest_updates.select(
                "user_agent", "update_id", lookup_result.alias("new")
            ),
            "user_agent",
            "full",
        )
        .withColumns({"change_kind": change_kind, "answer": coalesce(new, old)})
        .select("user_agent", "answer.*", "update_id", "change_kind")
    )


def _normalize_lookup_result(lookup_result: Column) -> Column:
    """Normalize a result for comparison, ignoring map entry order and empty versus null."""
    entries = coalesce(sort_array(map_entries(lookup_result["capabilities"])), array())
    return struct(
        entries.alias("pairs"), non_empty(lookup_result["lookup_error"]).alias("error")
    )
