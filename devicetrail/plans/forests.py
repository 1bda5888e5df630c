"""Resolve parent pointers to their roots in trees of any depth."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize, materialize_with_metrics

NODES_PER_TASK = 500_000

_TRAVERSAL_FIELDS = [
    StructField("root", LongType()),
    StructField("depth", IntegerType()),
    StructField("arrived", BooleanType()),
]


def with_roots(
    nodes: DataFrame,
    layout: Sequence[Column | str],
    nodes_per_task: int = NODES_PER_TASK,
) -> DataFrame:
    """Add each node's ``root`` and ``depth``, and replace its ``label`` with the root's.

    ``nodes`` has a bigint ``node``, a ``parent`` (null for roots) and a ``label``. It must contain
    no cycles. ``layout`` is a sort order that keeps nodes close to their parents.

    Nodes are range-partitioned by ``layout``, about ``nodes_per_task`` per partition, and each
    task follows parent pointers within its partition. The few entry nodes, where a path crosses
    into another partition, are then resolved by pointer jumping. Each iteration doubles the
    distance covered, so a path across a thousand partitions takes ten iterations.
    """
    schema = StructType([*nodes.drop("parent").schema, *_TRAVERSAL_FIELDS])
    nodes, metrics = materialize_with_metrics(nodes, nodes=count("*"))
    num_partitions = math.ceil(metrics["nodes"] / nodes_per_task) or 1
    partitioned = nodes.repartitionByRange(num_partitions, *layout)
    traversed, unfinished_count = _materialize_and_count_unfinished(
        partitioned.mapInArrow(_traverse_partition, schema)
    )
    if not unfinished_count:
        return traversed.drop("arrived")

    entry_ids = (
        traversed.filter(~col("arrived")).select(col("root").alias("node")).distinct()
    )
    entry_nodes = traversed.select("node", "root", "depth", "label", "arrived")
    entry_nodes = materialize(entry_nodes.join(entry_ids, "node", "left_semi"))
    while unfinished_count:
        entry_nodes, unfinished_count = _materialize_and_count_unfinished(
            _advance_unfinished_nodes(entry_nodes, entry_nodes)
        )
    return _advance_unfinished_nodes(traversed, entry_nodes).drop("arrived")


def _materialize_and_count_unfinished(traversed: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        traversed, unfinished=count_if(~col("arrived"))
    )
    return materialized, metrics["unfinished"]


def _advance_unfinished_nodes(
    traversed: DataFrame, entry_nodes: DataFrame
) -> DataFrame:
    """Advance each unfinished node to the farthest known ancestor of its current entry node."""
    ancestors = entry_nodes.select(
        col("node").alias("root"),
        struct("root", "depth", "label", "arrived").alias("onward"),
    )
    advanced = join_lookup(
        traversed.filter(~col("arrived")), ancestors, "root"
    ).withColumns(
        {
            "root": col("onward.root"),
            "depth": col("depth") + col("onward.depth"),
            "label": col("onward.label"),
            "arrived": col("onward.arrived"),
        }
    )
    return traversed.filter("arrived").unionByName(advanced.drop("onward"))


def _traverse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each node to its root, or to its first ancestor outside this partition."""
    batches = list(batches)
    if not batches:
        return
    nodes = pa.Table.from_batches(batches)
    parent_idx = pc.index_in(nodes["parent"], nodes["node"]).fill_null(-1).to_numpy()
    depth = (parent_idx >= 0).astype(np.int32)
    ancestor_idx = np.where(parent_idx >= 0, parent_idx, np.arange(len(nodes)))
    while not np.array_equal(next_idx := ancestor_idx[ancestor_idx], ancestor_idx):
        depth = depth + depth[ancestor_idx]
        ancestor_idx = next_idx

    external_parent = nodes["parent"].take(ancestor_idx)
    reached_root = external_parent.is_null().to_numpy()
    columns = {name: nodes[name] for name in nodes.column_names if name != "parent"}
    columns |= {
        "label": nodes["label"].take(ancestor_idx),
        "root": pc.coalesce(external_parent, nodes["node"].take(ancestor_idx)),
        "depth": depth + ~reached_root,
        "arrived": reached_root,
    }
    yield from pa.table(columns).to_batches()
