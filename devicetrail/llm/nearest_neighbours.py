"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each block of queries searches every shard, and the top candidates are rescored exactly and merged.

Input rows have a ``vec_id`` and an ``embedding``. Rows are dropped if the id is null or the
embedding is null, empty, all zeros or has a null or non-finite component. Duplicate rows count as
one vector, extra columns are ignored, and vectors of different dimensions are never compared.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
)

from devicetrail.llm import arrays
from devicetrail.llm.corpus import deduplicate_by_id
from devicetrail.llm.hnsw import HnswGraph
from devicetrail.llm.tables import stored
from devicetrail.plans.layout import shuffle_partitions

_COMPONENTS_PER_GROUP = 1 << 22
_QUERIES_PER_BLOCK = 16_384
_PAIRS_PER_SCORING = 4_096
# The graph ranks in single precision, so fetch a few extra candidates for exact rescoring.
_EXTRA_CANDIDATES = 8

_INDEX_SCHEMA = (
    "dimensions int, shard int, links int, vec_ids array<array<long>>, vectors array<double>, "
    "neighbours array<int>"
)


@stored
def build_index(
    vectors: DataFrame, shard_rows: int = 8_192, links: int = 16, beam: int = 80
) -> DataFrame:
    """Build an HNSW index with one row per shard, which can be written like any other table.

    Identical vectors share a node that lists all their ``vec_ids``. Each node has ``links``
    neighbours (twice as many in the base layer), selected from the ``beam`` nearest candidates.
    """
    if not 2 <= links <= beam:
        raise ValueError(
            "a node needs at least 2 links, and a beam of at least as many"
        )

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _to_scaled_matrix(rows), axis=0, return_inverse=True
        )
        # A node's id determines its layers, so it must be independent of the vector's value.
        permutation = np.argsort(
            arrays.deterministic_random_uint64(len(unique_vectors))
        )
        unique_vectors = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[node_ids.ravel()]
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        list_columns = {
            "vec_ids": arrays.to_list_array(
                vec_ids, arrays.lengths_to_offsets(np.bincount(node_ids))
            ),
            "vectors": unique_vectors.ravel(),
            "neighbours": HnswGraph.build(
                _normalize_vectors(unique_vectors), links, beam
            ).flat_neighbours(),
        }
        return pa.table(
            {"dimensions": rows["dimensions"][:1], "shard": rows["group"][:1]}
            | {"links": pa.array([links], pa.int32())}
            | {
                name: arrays.to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
        )

    sharded_df, shard_counts = _assign_groups(
        _filter_valid_vectors(vectors), shard_rows
    )
    partitioned_df = sharded_df.repartition(
        _choose_partition_count(sharded_df, sum(shard_counts.values())),
        "dimensions",
        "group",
    )
    return partitioned_df.groupBy("dimensions", "group").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    beam: int = 128,
    skip_own: bool = True,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the cosine similarity of
    the original vectors in double precision, with ties broken by lowest ``vec_id``. ``skip_own``
    excludes the match with the query's own id. An empty index or query set returns no rows.
    """

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({"query_id": [0], "vec_id": [0], "score": [0.0]})[:0]
        query_vectors = _to_scaled_matrix(block)
        shard_record = shard.to_struct_array()[0]
        vectors = (
            shard_record["vectors"]
            .values.to_numpy()
            .reshape(-1, query_vectors.shape[1])
        )
        neighbours = shard_record["neighbours"].values.to_numpy()
        graph = HnswGraph.from_flat(
            _normalize_vectors(vectors), neighbours, shard_record["links"].as_py()
        )
        query_indices, node_ids = graph.search(
            _normalize_vectors(query_vectors), count + _EXTRA_CANDIDATES, beam
        )
        scores = _cosine_similarities(query_vectors, query_indices, vectors, node_ids)

        # All ids in a node have the same score, so only the first count + 1 can reach the result.
        vec_ids, offsets = arrays.from_list_array(shard_record["vec_ids"].values)
        ids_per_node = np.minimum(np.diff(offsets)[node_ids], count + 1)
        return pa.table(
            {
                "query_id": block["vec_id"].take(
                    np.repeat(query_indices, ids_per_node)
                ),
                "vec_id": vec_ids[
                    arrays.concat_ranges(offsets[node_ids], ids_per_node)
                ],
                "score": np.repeat(scores, ids_per_node),
            }
        )

    query_blocks, block_counts = _assign_groups(
        _filter_valid_vectors(queries), _QUERIES_PER_BLOCK
    )
    shard_counts = dict(index.groupBy("dimensions").agg(F.max("shard") + 1).collect())
    num_partitions = _choose_partition_count(
        index, sum(block_counts[dim] * shard_counts.get(dim, 0) for dim in block_counts)
    )
    group_keys = ["dimensions", "shard", "group"]
    grouped_shards, grouped_queries = (
        df.withColumn(
            name, explode(sequence(lit(0), _lookup_by_dimensions(counts) - 1))
        )
        .repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
        for df, name, counts in (
            (index, "group", block_counts),
            (query_blocks, "shard", shard_counts),
        )
    )
    candidates = grouped_shards.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    if skip_own:
        candidates = candidates.filter("vec_id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= count)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    typed_df = deduplicated_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    valid_df = typed_df.filter(
        (max_abs > 0) & (max_abs < math.inf) & forall("embedding", isnotnull)
    )
    return valid_df.withColumn("dimensions", size("embedding"))


def _assign_groups(
    vectors: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign vectors to a size-bounded ``group`` and return the group count per dimensionality."""
    group_counts = {
        dimensions: math.ceil(
            max(num_rows / max_rows, num_rows * dimensions / _COMPONENTS_PER_GROUP)
        )
        for dimensions, num_rows in vectors.groupBy("dimensions").count().collect()
    }
    return (
        vectors.withColumn(
            "group", pmod(F.hash("vec_id"), _lookup_by_dimensions(group_counts))
        ),
        group_counts,
    )


def _lookup_by_dimensions(counts: dict[int, int]) -> Column:
    keys, values = (
        lit(list(view)).cast("array<int>") for view in (counts.keys(), counts.values())
    )
    return map_from_arrays(keys, values)[col("dimensions")]


def _choose_partition_count(df: DataFrame, num_groups: int) -> int:
    """Choose a partition count so Spark does not coalesce small but CPU-heavy groups by size."""
    return min(4 * num_groups + 1, max(num_groups, shuffle_partitions(df)))


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two to keep squares in range losslessly."""
    vectors = arrays.from_list_array(rows["embedding"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _cosine_similarities(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    chunks = (
        slice(start, start + _PAIRS_PER_SCORING)
        for start in range(0, len(query_indices), _PAIRS_PER_SCORING)
    )
    dot_products = np.concatenate(
        [
            (queries[query_indices[chunk]] * vectors[node_ids[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    return dot_products / (
        _l2_norms(queries)[query_indices] * _l2_norms(vectors)[node_ids]
    )
