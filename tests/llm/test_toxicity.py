import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from devicetrail.llm import queries
from devicetrail.llm.corpus import in_fold
from devicetrail.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

# Synthetic placeholders for real insults.
INSULTS = ("grumblex", "snarfwit", "blorgish", "quaffle")


def make_toxic_text(seed: object) -> str:
    insults = " ".join(random.Random(str(seed)).choices(INSULTS, k=3))
    return f"{random_text(seed, 20)} {insults} {random_text((seed, 1), 20)}"


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id, 43)
        for doc_id in range(300)
    ]
    texts += [f"{make_toxic_text('copied')} harmless"] * 100
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(400)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 7), (1_000, 1)]
    return fit_toxicity_model(
        with_edge_case_rows(make_documents_df(spark, texts)),
        labels(spark, label_rows + edge_case_labels),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    def get_proper_subsegments(segment):
        return set(itertools.combinations(range(segment[0], segment[1] + 1), 2)) - {
            segment
        }

    segments = itertools.combinations(range(len(scores) + 1), 2)
    totals = {seg: sum(scores[slice(*seg)]) for seg in segments}
    candidates = [
        seg
        for seg in totals
        if totals[seg]
        > max([0, *(totals[subseg] for subseg in get_proper_subsegments(seg))])
    ]
    expected = [
        (0, *seg, totals[seg])
        for seg in candidates
        if not any(seg in get_proper_subsegments(other) for other in candidates)
    ]
    actual = find_maximal_segments(np.array(scores, float), np.array([0, len(scores)]))
    assert list(zip(*actual, strict=True)) == expected


def test_detects_all_toxic_passages_without_flagging_edge_cases(spark, model):
    passage = "Grumblex, BLORGISH snarfwit!"
    texts = [
        f"{random_text('a', 10)} {passage} {random_text('b', 60_000)} {passage}",
        f"{random_text('c', 20)} grumblexes snarfwitted blorging",
        *(None, "", "?!", random_text("d", 60_000), "harmless harmless harmless"),
    ]
    rows = collect_by_id(
        score_toxicity(with_edge_case_rows(make_documents_df(spark, texts)), model)
    )
    assert [rows[doc_id].predicted for doc_id in range(len(rows))] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [(span.start, span.end) for span in rows[0].passages] == [
        (10, 13),
        (60_013, 60_016),
    ]
    assert 0 < rows[2].score == rows[3].score < 0.1 and rows[2].passages == []


def test_handles_empty_inputs(spark):
    toxic_df = make_documents_df(spark, [make_toxic_text(0)])
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert score_toxicity(toxic_df, untrained_model).first().predicted == 0
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, test_data, tmp_path
):
    ground_truth_df = queries.read_corpus_table(
        spark, str(test_data / "sf0.1"), "labels"
    )
    corrupted_label = when(in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    ground_truth_df.withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.1" / "documents.parquet"
    )

    scored_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    toxic, predicted, score = np.array(
        scored_df.select("toxic", "predicted", "score").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
