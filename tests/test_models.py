"""Test model quality on held-out data and check for test label leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    desc,
    length,
    lit,
    replace,
    when,
)

from devicetrail.catalog.agents import find_unknown_agents
from devicetrail.functions.events import PLAY_FAILURE, is_play, typed_device_agent
from devicetrail.functions.times import WEEK, add_seconds
from devicetrail.models.form_factors import predict_form_factors
from devicetrail.models.playback import score_failure_risk
from devicetrail.models.robots import score_visitors
from devicetrail.models.screens import cluster_screens
from devicetrail.sources.capability_csv import cast_capability_records
from devicetrail.sources.tables import read_table, read_tables
from tests.samples import make_df, collect_tuples, video_event


def area_under_roc(df, label_col: str, score_col: str) -> float:
    labels, scores = map(
        np.array,
        zip(*collect_tuples(df.filter("data_split = 'test'"), label_col, score_col)),
    )
    margins = scores[labels][:, None] - scores[~labels]
    return np.mean((margins > 0) + 0.5 * (margins == 0))


def test_form_factor_model_beats_majority_baseline_without_label_leakage(
    spark, data_dir
):
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    unknown_agents = find_unknown_agents(events, catalog, typed_device_agent())
    predictions = predict_form_factors(catalog, unknown_agents)

    rows = collect_tuples(
        predictions.rows, "data_split", "known_form_factor", "predicted_form_factor"
    )
    train_label_counts = Counter(label for split, label, _ in rows if split == "train")
    test_pairs = [
        (label, predicted) for split, label, predicted in rows if split == "test"
    ]
    accuracy = np.mean([label == predicted for label, predicted in test_pairs])
    baseline = np.mean(
        [
            label == max(train_label_counts, key=train_label_counts.get)
            for label, _ in test_pairs
        ]
    )
    assert accuracy > baseline + 0.2
    assert {predicted for *_, predicted in rows} <= train_label_counts.keys()
    assert (
        len(rows)
        == train_label_counts.total() + len(test_pairs) + unknown_agents.count()
    )
    assert predictions.quality == pytest.approx(
        {
            "test_rows": len(test_pairs),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )

    wrong_capabilities = create_map(lit("form_factor"), lit("Toaster"))
    relabelled = when(length("user_agent") % 5 == 0, wrong_capabilities).otherwise(
        col("capabilities")
    )
    relabelled_predictions = predict_form_factors(
        catalog.withColumn("capabilities", relabelled), unknown_agents
    )
    columns = ("user_agent", "predicted_form_factor")
    assert set(collect_tuples(predictions.rows, *columns)) <= set(
        collect_tuples(relabelled_predictions.rows, *columns)
    )


@pytest.mark.parametrize("labels", [[], ["Tablet"], ["Tablet", "Desktop"]])
def test_form_factor_model_handles_little_or_no_training_data(spark, table, labels):
    catalog = table(
        "agent_catalog", [(label[0], {"form_factor": label}, None) for label in labels]
    )
    predictions = predict_form_factors(
        catalog, make_df(spark, "user_agent string", [("new",)])
    )
    ((predicted,),) = collect_tuples(
        predictions.rows.filter("user_agent = 'new'"), "predicted_form_factor"
    )
    assert predicted in (labels or [None])


def test_failure_model_ranks_well_and_is_calibrated_without_label_leakage(
    spark, data_dir
):
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    predictions = score_failure_risk(events, catalog)
    metrics = predictions.quality
    auc = area_under_roc(predictions.rows, "is_failure", "failure_probability")
    assert auc > 0.65 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert metrics["mean_score"] == pytest.approx(metrics["positive_rate"], abs=0.02)

    test_start = events.agg(add_seconds(F.max("received_at"), -WEEK)).scalar()
    forced_failure = when(is_play() & (col("received_at") > test_start), PLAY_FAILURE)
    relabelled_predictions = score_failure_risk(
        events.withColumn("event_name", coalesce(forced_failure, "event_name")), catalog
    )
    scores, relabelled_scores = (
        dict(collect_tuples(result.rows, "event_id", "failure_probability"))
        for result in (predictions, relabelled_predictions)
    )
    assert relabelled_scores == pytest.approx(scores, abs=1e-9)


def test_failure_model_handles_no_positive_labels(table, catalog):
    events = table(
        "video_events", [video_event(1, 0), video_event(2, 1), video_event(3, WEEK + 1)]
    )
    predictions = score_failure_risk(events, catalog)
    assert collect_tuples(predictions.rows, "data_split") == [
        ("test",),
        ("train",),
        ("train",),
    ]
    assert all(
        0 < risk < 0.5
        for (risk,) in collect_tuples(predictions.rows, "failure_probability")
    )
    assert predictions.quality["area_under_roc"] is None


def test_robot_detection_uses_only_behavioural_features(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    access_log, catalog = read_tables(spark, data_dir, "access_log", "agent_catalog")
    predictions = score_visitors(access_log, catalog)
    auc = area_under_roc(predictions.rows, "known_robot", "robot_score")
    assert auc > 0.9 and predictions.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    robot = predictions.rows.filter("known_robot").orderBy(desc("robot_score")).first()
    line = col("raw_line")
    is_robot_host = line.rlike(rf"^\Q{robot.host}\E\s")
    robot_lines = access_log.filter(is_robot_host & line.contains(robot.useragent))
    spoofed_line = concat(
        lit("other-"), replace(line, lit(robot.useragent), lit("Browser"))
    )
    rescored = score_visitors(
        access_log.union(robot_lines.withColumn("raw_line", spoofed_line)), catalog
    )
    spoofed_visitor = rescored.rows.filter("useragent = 'Browser'").first()
    assert spoofed_visitor.data_split == "unknown"
    assert spoofed_visitor.robot_score == pytest.approx(robot.robot_score, abs=1e-9)


def reference_kmeans(points: list[tuple], max_iterations: int) -> list[tuple]:
    counts = Counter(points)
    sizes = sorted(counts)
    centroids = np.array(sorted(sizes, key=lambda size: -counts[size])[:5], dtype=float)
    point_array, assignments = np.array(points), None
    for _ in range(max_iterations):
        nearest = ((point_array[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        for cluster in set(assignments):
            centroids[cluster] = point_array[assignments == cluster].mean(axis=0)
    cluster_by_size = dict(zip(points, assignments, strict=True))
    return [
        (
            *size,
            counts[size],
            cluster_by_size[size] + 1,
            *centroids[cluster_by_size[size]],
        )
        for size in sizes
    ]


@pytest.mark.parametrize(
    ("folder", "iterations"), [("data_dir", 20), ("data_dir", 1), ("awkward_dir", 20)]
)
def test_screen_clusters_match_reference_kmeans(request, spark, folder, iterations):
    raw_records = read_table(
        spark, request.getfixturevalue(folder), "capability_records"
    )
    records = cast_capability_records(raw_records)
    sizes = collect_tuples(records, "resolution_height", "resolution_width")
    expected = reference_kmeans([size for size in sizes if all(size)], iterations)
    assert (
        collect_tuples(cluster_screens(records, max_iterations=iterations)) == expected
    )
