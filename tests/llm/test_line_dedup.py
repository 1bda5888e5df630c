import itertools
import math
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from devicetrail.llm import line_dedup, queries, tables
from devicetrail.llm.line_dedup import LineDedupConfig, remove_similar_lines
from devicetrail.llm.union_find import union_find
from tests.llm.samples import (
    collect_by_id,
    connected_components,
    make_documents_df,
    replace_words,
    random_text,
    with_edge_case_rows,
)


def jaccard_similarity(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {text[i : i + 5] for i in range(max(len(text) - 4, 1))}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def brute_force_line_dedup(texts: list[str | None]) -> dict[int, str]:
    lines = {
        line for text in texts for line in (text or "").split("\n") if line.strip()
    }
    similar_pairs = (
        pair
        for pair in itertools.combinations(lines, 2)
        if abs(len(pair[0]) - len(pair[1])) < 1_000 and jaccard_similarity(*pair) >= 0.8
    )
    components = connected_components(list(lines), list(similar_pairs))
    seen = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or components[line] not in seen:
                retained_lines.append(line)
                seen.add(components.get(line))
        expected[doc_id] = "\n".join(retained_lines)
    return expected


def texts_by_id(result_df) -> dict[int, str]:
    return {doc_id: row.text for doc_id, row in collect_by_id(result_df).items()}


def test_edge_cases_match_brute_force_without_python_udfs(spark, monkeypatch):
    plans, original_write = [], DataFrame.write.fget

    def spy_write(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    line = random_text("line", 60)
    long_line = random_text("long", 20_000)
    threshold_line = "abcdefghijklmn"
    multibyte_line = "".join(random.Random(0).choices("日本語の文章😀です", k=300))
    texts = [
        *(
            None,
            "",
            "\n \n\n",
            "ok\nok\nOK\n\nok",
            f"{line}\n{random_text(1, 30)}\n{replace_words(line, 9)}\n",
        ),
        *(
            f"{random_text(2, 30)}\n{line}",
            long_line,
            replace_words(long_line, 7, 900),
            threshold_line,
            threshold_line[:-2],
            f"{threshold_line[:-2]}!",
        ),
        *(
            multibyte_line,
            f"{multibyte_line[:150]}!{multibyte_line[150:]}",
            "ha" * 100,
            "ha" * 200,
        ),
    ]
    assert jaccard_similarity(threshold_line, threshold_line[:-2]) == 0.8
    result_df = remove_similar_lines(
        with_edge_case_rows(make_documents_df(spark, texts))
    )
    assert texts_by_id(result_df) == brute_force_line_dedup(texts)
    assert plans and not any(
        keyword in "".join(plans) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_transitive_duplicates_and_skewed_cluster_match_brute_force(spark_at_scale):
    rng = random.Random(1)
    original = random_text("family", 40)
    chain_words = random_text("chain", 200).split()
    variants = [
        replace_words(original, *rng.sample(range(40), rng.randint(1, 5)), seed=seed)
        for seed in range(100)
    ]
    variants += [
        " ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)
    ]
    texts = [f"{original}\n{rng.choice(variants)}" for _ in range(1_500)]
    assert texts_by_id(
        remove_similar_lines(make_documents_df(spark_at_scale, texts))
    ) == brute_force_line_dedup(texts)


def test_removes_short_lines_with_one_edit(spark):
    # Synthetic lines and near-duplicates with one edit each.
    short_line = random_text("short", 20)[:60]
    longer_line = random_text("longer", 30)[:100]
    near_duplicates = (
        f"{short_line[:30]}#{short_line[31:]}\n{longer_line[:50]}WORD{longer_line[54:]}"
    )
    rows = collect_by_id(
        remove_similar_lines(
            make_documents_df(spark, [f"{short_line}\n{longer_line}", near_duplicates])
        )
    )
    assert (rows[0].removed, rows[1].removed) == ([], [0, 1])


def test_false_positive_candidate_text_is_not_materialized(spark, monkeypatch):
    written_lines = set()
    original_store_at = tables._store_at

    def spy_store_at(df, path):
        stored_df = original_store_at(df, path)
        if "line" in stored_df.columns:
            written_lines.update(row.line for row in stored_df.select("line").collect())
        return stored_df

    monkeypatch.setattr(tables, "_store_at", spy_store_at)
    partial_matches = [
        f"{random_text('shared', 25)} {random_text(i, 20)}" for i in range(30)
    ]
    near_duplicates = [
        random_text("line", 60),
        replace_words(random_text("line", 60), 9),
    ]
    rows = collect_by_id(
        remove_similar_lines(
            make_documents_df(spark, [*partial_matches, *near_duplicates])
        )
    )
    assert [doc_id for doc_id, row in rows.items() if row.removed] == [31]
    assert written_lines == set(near_duplicates)


def test_lines_sharing_only_a_phrase_are_not_reshingled(spark, monkeypatch):
    sketched_lines = set()
    original_sketch = line_dedup._sketch

    def spy_sketch(lines_df, shingle):
        sketched_lines.update(row.line for row in lines_df.collect())
        return original_sketch(lines_df, shingle)

    monkeypatch.setattr(line_dedup, "_sketch", spy_sketch)
    # Synthetic lines of random letters; each phrase is the prefix of ten lines.
    letters = tuple("abcdefghijklmnopqrstuvwxyz")
    phrases = [random_text(("phrase", i), 20, letters) for i in range(2_000)]
    unrelated_lines = [
        f"{phrases[i // 10]} {random_text(i, 100, letters)}" for i in range(20_000)
    ]
    near_duplicates = [
        random_text("line", 60),
        replace_words(random_text("line", 60), 9),
    ]
    rows = collect_by_id(
        remove_similar_lines(
            make_documents_df(spark, [*unrelated_lines, *near_duplicates])
        )
    )
    assert [doc_id for doc_id, row in rows.items() if row.removed] == [20_001]
    assert sketched_lines == set(near_duplicates)


def test_removes_all_near_duplicates_in_oversized_bucket(spark):
    # Near-duplicates of a synthetic line, each with one word replaced.
    original = random_text("crowd", 100)
    variants = [replace_words(original, i % 100, seed=i) for i in range(1_200)]
    rows = collect_by_id(
        remove_similar_lines(
            make_documents_df(spark, [*variants, random_text("apart", 100)])
        )
    )
    assert {doc_id for doc_id, row in rows.items() if not row.removed} == {0, 1_200}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_signature_comparison_preserves_recall(threshold):
    config = LineDedupConfig(threshold=threshold)
    for num_filled in range(config.banding.hashes + 1):
        false_negative_rate = sum(
            math.comb(num_filled, k)
            * (1 - threshold) ** k
            * threshold ** (num_filled - k)
            for k in range(config.most_differing(num_filled) + 1, num_filled + 1)
        )
        assert false_negative_rate <= 1e-6
        assert config.banding.recall(threshold) - false_negative_rate >= config.recall


def test_query_returns_deduplicated_text(spark, tmp_path):
    make_documents_df(spark, ["ka\nlo", "mi\nka\nren"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.fuzzy_line_dedup(spark, str(tmp_path)).collect())
    assert rows == [(0, 0, [], "ka\nlo"), (1, 1, [1], "mi\nren")]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("shape", ["id, id + 1", "300L, id"], ids=["chain", "hub"])
def test_union_find_returns_connected_components(spark, shape):
    edges_df = spark.sql(f"SELECT {shape} FROM range(300) UNION ALL SELECT 1000, 1001")
    roots = dict(union_find(edges_df.toDF("left", "right")).collect())
    assert roots == dict.fromkeys(range(301), roots[0]) | dict.fromkeys(
        [1000, 1001], 1000
    )
