"""Compare skew-resistant operations with plain Python, using groups that span many partitions."""

import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
)

from devicetrail.plans.components import connected_components
from devicetrail.plans.forests import with_roots
from devicetrail.plans.joins import BROADCAST_BYTES_KEY, fits_broadcast, join_lookup
from devicetrail.plans.ordering import (
    with_range_chunks,
    with_lag_lead,
    with_running_totals,
)
from devicetrail.plans.scratch import materialize, scratch_scope, get_shared_folder
from devicetrail.plans.sessions import merge_sessions
from tests.samples import timestamp_at, make_df, collect_tuples


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return (key, position, value) rows with one hot key and mostly null values."""
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "b", "", None]
    values = [None] * 60 + [1, 2, 3]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(600)]


@pytest.fixture(scope="module")
def skewed(spark_at_scale, rows):
    return materialize(
        make_df(spark_at_scale, "key string, place int, value int", rows)
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_chunks_split_a_hot_key_evenly(skewed):
    sizes = collect_tuples(
        with_range_chunks(skewed, ["key", "place"]).groupBy("chunk").count(), "count"
    )
    assert len(sizes) == 5 and max(sizes) < (180,)


def test_running_totals(skewed, rows):
    expected = [
        (
            position,
            sum(
                other_pos
                for other_key, other_pos, _ in rows
                if other_key == key and other_pos >= position
            ),
            sum(other_pos for other_key, other_pos, _ in rows if other_key == key),
        )
        for key, position, _ in rows
    ]
    totals = with_running_totals(skewed, ["key"], [desc("place")], places=col("place"))
    assert collect_tuples(totals, "place", "places", "total_places") == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_lag_lead_returns_nearest_non_null_values(skewed, rows, keys):
    def find_nearest_value(key, candidates):
        group_values = (
            value for other_key, _, value in candidates if other_key == key or not keys
        )
        return next(filter(None, group_values), None)

    expected = [
        (
            position,
            find_nearest_value(key, reversed(rows[:position])),
            find_nearest_value(key, rows[position + 1 :]),
        )
        for key, position, _ in rows
    ]
    result = with_lag_lead(
        skewed, keys, ["place"], col("value"), before="low", after="high"
    )
    assert collect_tuples(result, "place", "low", "high") == expected


def test_sessions_split_only_when_gap_is_exceeded(spark):
    intervals = [
        (0, 0),
        (10, 10),
        (20.001, 20.001),
        (100, 200),
        (120, 120),
        (210, 210),
        (300, 300),
    ]
    schema = "key int, session_start timestamp, session_end timestamp, events int"
    events = make_df(
        spark,
        schema,
        [(1, timestamp_at(start), timestamp_at(end), 1) for start, end in intervals],
    )
    merged = (
        merge_sessions(events, ["key"], 10, {"events": F.sum}).toArrow().to_pylist()
    )
    assert sorted(tuple(session.values())[1:] for session in merged) == [
        (timestamp_at(0), timestamp_at(10), 2),
        (timestamp_at(20.001), timestamp_at(20.001), 1),
        (timestamp_at(100), timestamp_at(210), 3),
        (timestamp_at(300), timestamp_at(300), 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, skewed, how):
    lookup = make_df(
        spark_at_scale, "key string, answer int", [("hot", 1), ("", 2), ("unused", 3)]
    )
    expected_df = skewed.join(lookup, "key", how)
    assert collect_tuples(join_lookup(skewed, lookup, "key", how)) == collect_tuples(
        expected_df
    )


def test_salted_join_distributes_hot_key_across_partitions(spark_at_scale, skewed):
    lookup = make_df(spark_at_scale, "key string, answer int", [("hot", 1)])
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.7
    assert largest_partition_share(join_lookup(skewed, lookup, "key")) < 0.4


def test_broadcast_decision_uses_uncompressed_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, str(100_000))
    # Parquet compresses these two megabytes of data to a few kilobytes.
    padded_df = session.range(0, 2_000, 1, 1).withColumn(
        "text", repeat(lit("x"), 1_000)
    )
    lookup = materialize(padded_df)
    assert not fits_broadcast(lookup)
    assert fits_broadcast(lookup.select("id"))

    def uses_sort_merge_join(df) -> bool:
        return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()

    small_join, large_join = (
        join_lookup(session.range(num_keys), lookup, "id") for num_keys in (5, 2_001)
    )
    assert not uses_sort_merge_join(small_join) and collect_tuples(small_join) == [
        (i, "x" * 1_000) for i in range(5)
    ]
    assert uses_sort_merge_join(large_join) and large_join.dropna().count() == 2_000


@pytest.mark.parametrize(
    ("threshold", "fits"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_session_broadcast_threshold_is_respected(spark, threshold, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast(session.range(10_000)) == fits


def test_connected_components_of_star_chain_and_pairs(spark_at_scale):
    groups = [[f"chain{i:03}" for i in range(200)], ["x", "y"], ["é", ""]]
    edges = [edge for group in groups for edge in itertools.pairwise(group)]
    groups.append(["hub", *(f"leaf{i}" for i in range(200))])
    edges += [(leaf, "hub") for leaf in groups[-1][1:]]
    edges_df = make_df(spark_at_scale, "left string, right string", edges).repartition(
        5, "left"
    )

    components = connected_components(edges_df, links_per_task=40)
    result = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert [nodes for (nodes,) in collect_tuples(result, "nodes")] == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize(
    "layout", ["node", "hash(node)"], ids=["in order", "scattered"]
)
def test_finds_roots_of_long_chains(spark_at_scale, layout):
    rng = random.Random(1)
    parents = {node: node - rng.choice([1, 2]) for node in range(70)} | dict.fromkeys(
        [0, 1, 50]
    )

    def find_root(node):
        depth = 0
        while parents[node] is not None:
            node, depth = parents[node], depth + 1
        return node, depth, f"label {node}"

    rows = [(node, parent, f"label {node}") for node, parent in parents.items()]
    nodes = make_df(spark_at_scale, "node bigint, parent bigint, label string", rows)
    actual = collect_tuples(
        with_roots(nodes, [expr(layout)], 14), "node", "root", "depth", "label"
    )
    assert actual == [(node, *find_root(node)) for node in parents]


@pytest.mark.parametrize("step", ["components", "roots"])
def test_rows_per_python_task_are_bounded(spark, monkeypatch, step):
    input_df = spark.range(0, 3_000, 1, 1)
    map_in_arrow = type(input_df).mapInArrow
    max_partition_sizes = []

    def map_in_arrow_spy(df, *args):
        rows_per_task = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_partition_sizes.append(rows_per_task.agg(F.max("count")).first()[0])
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(input_df), "mapInArrow", map_in_arrow_spy)
    if step == "components":
        connected_components(input_df.selectExpr("id AS left", "-1L AS right"), 500)
    else:
        nodes = input_df.selectExpr(
            "id AS node", "bigint(NULL) AS parent", "0 AS label"
        )
        with_roots(nodes, ["node"], 500)
    assert max(max_partition_sizes) < 1_000


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (uri,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
        file = Path(uri.removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
