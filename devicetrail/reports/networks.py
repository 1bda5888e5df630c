"""Report on networks of addresses linked by X-Forwarded-For chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from devicetrail.functions.events import (
    forwarded_addresses,
    client_address,
    typed_device_agent,
)
from devicetrail.functions.text import non_empty
from devicetrail.operators.lookup import MATCHED, sum_by_device
from devicetrail.plans.components import connected_components
from devicetrail.plans.joins import join_lookup


def forwarding_networks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the forwarding graph's connected components, each identified by its minimum address.

    Counts each network's addresses, the events from its clients, and their distinct device models.
    """
    # Edges from the client to each address in its chain give the same components as all pairs.
    edges = (
        events.filter(col("x_forwarded_for").contains(","))
        .withColumn("left", client_address())
        .select("left", explode(forwarded_addresses()).alias("right"))
        .filter(col("left") != col("right"))
        .distinct()
    )
    node_components = connected_components(edges)
    networks = node_components.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("address_count")
    )

    per_client = sum_by_device(
        events.withColumn("node", client_address()),
        catalog,
        typed_device_agent(),
        ["outcome", "device_id"],
        by=["node"],
        count=lit(1),
    )
    device_id = when(col("outcome") == MATCHED, non_empty("device_id"))
    traffic = (
        join_lookup(per_client, node_components, "node", "inner", skewed=False)
        .groupBy("component")
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct(device_id).alias("device_count"),
        )
    )
    return networks.join(traffic, "component").drop("component")
