"""Extract distinct user agents from traffic and find those missing from the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from devicetrail.functions.expressions import as_column
from devicetrail.operators.lookup import has_lookup_error
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize


def get_distinct_agents(
    df: DataFrame, agent_col: Column | str = "user_agent"
) -> DataFrame:
    """Return the distinct non-null agents in a ``user_agent`` column."""
    return df.select(as_column(agent_col).alias("user_agent")).dropna().distinct()


def find_unknown_agents(
    df: DataFrame, catalog: DataFrame, agent_col: Column | str
) -> DataFrame:
    """Return the distinct agents missing from the catalog. Failed lookups count as present."""
    agents = get_distinct_agents(df, agent_col)
    known_agents = catalog.select("user_agent")
    return join_lookup(
        agents, known_agents, "user_agent", "left_anti", before_shuffle=materialize
    )


def get_identified_agents(
    catalog: DataFrame, capability: str = "device_id"
) -> DataFrame:
    """Return the catalog agents without a lookup error, with the requested capability."""
    capability_col = col("capabilities")[capability].alias(capability)
    return catalog.filter(~has_lookup_error()).select("user_agent", capability_col)
