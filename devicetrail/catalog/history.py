"""Point-in-time device lookups for reproducing historical reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from devicetrail.functions.expressions import as_column, alias_columns
from devicetrail.operators.lookup import lookup_result_columns, default_to_generic
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.ordering import with_lag_lead
from devicetrail.plans.scratch import materialize, materialize_with_metrics

SHORT_HISTORY_THRESHOLD = 32


def lookup_as_of(
    df: DataFrame,
    catalog: DataFrame,
    updates: DataFrame,
    agent_col: Column | str,
    time_col: Column | str,
    capabilities: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Like ``lookup_user_agent``, but use the latest update resolved at or before ``time_col``.

    Also adds the matching ``update_id``. Rows that precede an agent's first update fall back to
    the catalog and get a null ``update_id``.

    Agents with at most ``short_history_threshold`` updates have them collected into an array,
    which reduces the as-of join to a regular lookup. For other agents, rows and updates are sorted
    into timelines split across tasks. Neither strategy joins a row to every update of its agent.
    """
    updates = updates.filter(isnotnull("user_agent"))
    lookup_result = struct(
        "update_id", *alias_columns(**lookup_result_columns(capabilities))
    )
    # Catalog rows have no timestamp. Nulls sort first, so they act as each agent's oldest version.
    versions = (
        updates.unionByName(catalog, allowMissingColumns=True)
        .select(
            *alias_columns(
                agent=col("user_agent"), time=col("resolved_at"), answer=lookup_result
            )
        )
        .distinct()
    )
    probe_df = df.select(
        *alias_columns(
            agent=as_column(agent_col), time=as_column(time_col), row=struct("*")
        )
    )

    update_counts = updates.groupBy(col("user_agent").alias("agent")).count()
    long_history_agents, metrics = materialize_with_metrics(
        update_counts.filter(col("count") > short_history_threshold).select("agent"),
        agents=count("*"),
    )
    if metrics["agents"]:
        short_history_dfs, long_history_dfs = (
            [
                join_lookup(side, long_history_agents, "agent", how)
                for side in (probe_df, versions)
            ]
            for how in ("left_anti", "left_semi")
        )
        joined_df = _as_of_join_with_arrays(*short_history_dfs).union(
            _as_of_join_with_window(*long_history_dfs)
        )
    else:
        joined_df = _as_of_join_with_arrays(probe_df, versions)
    return default_to_generic(joined_df.select("row.*", "current.*"), capabilities)


def _as_of_join_with_arrays(probe_df: DataFrame, versions: DataFrame) -> DataFrame:
    versions_desc = sort_array(collect_list(struct("time", "answer")), asc=False)
    histories = materialize(
        versions.groupBy("agent").agg(versions_desc.alias("history"))
    )
    eligible_versions = F.filter(
        "history", lambda entry: entry.time.isNull() | (entry.time <= col("time"))
    )
    current_version = get(eligible_versions, 0)["answer"].alias("current")
    return join_lookup(probe_df, histories, "agent").select("row", current_version)


def _as_of_join_with_window(probe_df: DataFrame, versions: DataFrame) -> DataFrame:
    # Break timestamp ties by source partition id, so a burst of rows is also split across tasks.
    probe_df = probe_df.withColumns({"is_row": lit(True), "tie": spark_partition_id()})
    versions = versions.withColumns(
        {"is_row": lit(False), "tie": col("answer.update_id")}
    )
    timeline = probe_df.unionByName(versions, allowMissingColumns=True)
    sort_keys = ["time", "is_row", "tie"]
    filled_df = with_lag_lead(
        timeline, ["agent"], sort_keys, col("answer"), before="current"
    )
    return filled_df.filter("is_row").select("row", "current")
