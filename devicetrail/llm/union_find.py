"""Distributed union-find (connected components) using only DataFrame operations."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from devicetrail.llm.tables import store, stored

_PASSES_PER_ORDER = 4


@stored
def union_find(links: DataFrame) -> DataFrame:
    """Compute the connected components of ``(left, right)`` links as ``(node, root)`` rows.

    Each pass sets every node's parent to the lowest-ranked of itself and its neighbours, then
    keeps only the links between different parents. A few passes with the same ordering contract
    any dense component. Nodes are then re-ranked with a new hash, so that even a chain keeps
    shrinking by a constant fraction (Bögeholz, Brand and Todor, 2020). High-degree nodes are not a
    bottleneck: parents are computed with partial aggregation, and Spark splits skewed join
    partitions.

    The root is a node of the component. ``links`` is read twice, so it should be materialized.
    """
    levels = []
    for iteration in itertools.count():
        levels.append(
            parents := store(_hook_nodes(links, iteration // _PASSES_PER_ORDER))
        )
        links = store(contract_links(links, parents))
        if links.isEmpty():
            break
    roots = levels.pop()
    for level in reversed(levels):
        roots = replace_with_roots(level, "root", roots)
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. Nodes not in ``roots`` are unchanged."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def contract_links(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace link endpoints with their roots, then drop self-loops and duplicates."""
    relabelled = replace_with_roots(
        replace_with_roots(links, "left", roots), "right", roots
    )
    ordered = relabelled.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return ordered.filter(col("left") != col("right")).distinct()


def _hook_nodes(links: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = xxhash64(endpoint, lit(seed)) if seed else col(endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("parent"))

    min_endpoint = least(rank_endpoint("left"), rank_endpoint("right"))
    endpoints = links.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first.parent", "first.rank").alias("root")
    )
