import math

import numpy as np
import pytest

from devicetrail.llm import queries
from devicetrail.llm.nearest_neighbours import build_index, search_index
from tests.llm.samples import with_edge_case_rows


def make_embeddings_df(spark, vectors: list):
    rows = list(enumerate(vectors))
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range
) -> dict[tuple[int, int], float]:
    """Return each query's top five cosine similarities, keyed by (query ID, neighbour ID)."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        neighbours |= {
            (query_id, vec_id): similarities[vec_id]
            for vec_id in np.argsort(-similarities, kind="stable")[:5]
        }
    return neighbours


def recall(result_df, expected: dict[tuple[int, int], float]) -> float:
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert len(actual) == len(expected)
    hits = actual.keys() & expected.keys()
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in hits
    )
    return len(hits) / len(expected)


@pytest.mark.parametrize("spread", [0.02, 100], ids=["tight clusters", "no structure"])
def test_recall_across_shards_with_heavily_duplicated_vector(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 48)).repeat(200, axis=0)
    vectors += spread * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors.tolist())
    index_df = build_index(embeddings_df, shard_rows=2_000)
    indexed_rows = index_df.selectExpr("explode(flatten(vec_ids))").collect()
    assert index_df.count() == 3 and sorted(
        vec_id for (vec_id,) in indexed_rows
    ) == list(range(6_000))
    result_df = search_index(index_df, embeddings_df.filter("vec_id % 50 = 0"))
    assert (
        recall(result_df, brute_force_neighbours(vectors, range(0, 6_000, 50))) > 0.98
    )


def test_handles_edge_case_vectors_and_rows(spark):
    valid_vectors = [
        [1.0, 0.0],
        [3e200, 4e200],
        [3.0, 4.0],
        [3.0, 4.0],
        [-1e-200, 0.0],
        [1.0],
        [-2.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    embeddings_df = with_edge_case_rows(
        make_embeddings_df(spark, valid_vectors + invalid_vectors), "vec_id"
    )
    neighbours = sorted(
        search_index(build_index(embeddings_df), embeddings_df).collect()
    )
    assert [row.query_id for row in neighbours] == sorted([*range(5)] * 4 + [5, 6])
    assert [row.score for row in neighbours[:4]] == pytest.approx([0.6, 0.6, 0.6, -1])
    assert [row.vec_id for row in neighbours[:4] if row.vec_id != 1] == [2, 3, 4]
    assert neighbours[-1] == (6, 1, 5, -1.0)


def test_handles_empty_inputs_and_single_vector(spark):
    empty_df = make_embeddings_df(spark, [])
    single_vector_df = make_embeddings_df(spark, [[1.0]])
    index_df = build_index(single_vector_df)
    assert search_index(build_index(empty_df), single_vector_df).collect() == []
    assert (
        search_index(index_df, empty_df).collect()
        == search_index(index_df, single_vector_df).collect()
        == []
    )
    assert search_index(index_df, single_vector_df, skip_own=False).collect() == [
        (0, 1, 0, 1.0)
    ]


def test_query_has_high_recall_against_brute_force(spark, test_data):
    corpus_dir = str(test_data / "sf0.1")
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_neighbours(
        np.array([row.embedding for row in rows]), range(0, len(rows), 50)
    )
    assert recall(queries.nearest_neighbours(spark, corpus_dir), expected) > 0.98
