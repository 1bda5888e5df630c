"""Connected components for graphs with high-degree nodes and long paths."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute ``(node, component)`` from ``(left, right)`` edges; a component's ID is a member node.

    Each iteration contracts every partition's edges into stars around local roots. A node with
    multiple roots shows that they are connected, and only these root-to-root edges enter the next
    iteration. Edges are partitioned by both endpoints to spread high-degree nodes across tasks.
    """
    levels = []
    edges, metrics = materialize_with_metrics(edges.distinct(), links_left=count("*"))
    for iteration in itertools.count():
        num_partitions = math.ceil(metrics["links_left"] / links_per_task) or 1
        edges = edges.repartition(num_partitions, "left", "right")
        level, metrics = materialize_with_metrics(
            _find_local_roots(edges, iteration), links_left=F.sum(size("roots") - 1)
        )
        levels.append(level.select("node", col("roots")[0].alias("component")))
        if not metrics["links_left"]:
            break
        other_roots = F.slice("roots", 2, size("roots"))
        endpoints = col("roots")[0].alias("left"), explode(other_roots).alias("right")
        edges = level.select(*endpoints).distinct()

    components = levels.pop()
    for level in reversed(levels):
        merged = join_lookup(
            level, components.toDF("component", "merged_into"), "component"
        )
        components = materialize(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with its local roots, at most one per partition, lowest rank first.

    Roots are ranked by a hash that is reseeded on each iteration. If they were ranked by node ID,
    a path of consecutive addresses would shrink by only one node per iteration.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    ranked = edges.select(
        "left",
        "right",
        xxhash64("left", lit(seed)).alias("left_rank"),
        xxhash64("right", lit(seed)).alias("right_rank"),
    )
    node_roots = ranked.mapInArrow(
        _contract_partition, f"node {node_type}, root {node_type}"
    )
    sorted_roots = sort_array(collect_set(struct(xxhash64("root", lit(seed)), "root")))
    return node_roots.groupBy("node").agg(sorted_roots["root"].alias("roots"))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable from it within the partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["left"].chunks + edges["right"].chunks
    ).dictionary_encode()
    endpoint_ranks = np.concatenate([edges["left_rank"], edges["right_rank"]])

    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[endpoints.indices] = endpoint_ranks
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    left, right = np.split(np.argsort(rank_order)[endpoints.indices], 2)
    roots = find_min_reachable_nodes(len(nodes), left, right)
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(roots)], ["node", "root"])


def find_min_reachable_nodes(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: attach each root to its lowest neighbor, then compress paths."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
