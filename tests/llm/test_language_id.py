import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from devicetrail.llm import language_id, queries
from devicetrail.llm.language_id import (
    character_ngrams,
    fit_language_models,
    identify_languages,
)
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ka", "lo", "str", "ich", "ung", "mi", "eß"),
    "cc": ("ка", "ло", "語", "𐐨𐐩"),
}


def make_labelled_df(spark, rows: list[tuple]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, lang string"
    ).coalesce(2)


def brute_force_bits(text: str, train_texts: list[str]) -> float:
    def extract_ngrams(text):
        symbols = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [symbols[end - 4 : end] for end in range(4, len(symbols) + 1)]

    counts = {
        4: Counter(ngram for text in train_texts for ngram in extract_ngrams(text))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 2**-16
        successor_counts = [
            count
            for candidate, count in counts[len(ngram)].items()
            if candidate[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        backoff_prob = estimate_probability(ngram[1:])
        return (
            (discounted_count + 0.75 * len(successor_counts) * backoff_prob)
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    return np.mean(
        [-math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropy_matches_kneser_ney_and_ties_break_alphabetically(spark):
    train_texts = [random_text(0, 200), f"{random_text(1, 50).upper()}, 12!"]
    text = f"{random_text(2, 30)} Xyz?"
    models = fit_language_models(
        make_labelled_df(
            spark, [(train_text, lang) for train_text in train_texts for lang in "ba"]
        )
    )
    (row,) = identify_languages(make_documents_df(spark, [text]), models).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)
    assert row.bits_per_char == pytest.approx(
        brute_force_bits(text, train_texts), rel=1e-5
    )


def test_handles_edge_cases_and_rejects_unknown_language(spark):
    rows = [
        (random_text(seed, 30, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(400)
    ]
    rows += [(None, "aa"), ("123", "dd"), (random_text(0, 30), None)]
    models = fit_language_models(with_edge_case_rows(make_labelled_df(spark, rows)))
    expected = {
        random_text("new", 5, syllables): lang for lang, syllables in LANGUAGES.items()
    } | {
        f"{random_text('start', 500)} {random_text('long', 60_000, LANGUAGES['bb'])}": "bb",
        None: "und",
        "": "und",
        "12 + 3 = 😀": "und",
    }
    texts = [*expected, random_text("foreign", 30, ("qu", "wy", "ka", "th"))]
    *predictions, unknown_lang_row = sorted(
        identify_languages(
            with_edge_case_rows(make_documents_df(spark, texts)), models, 0.05
        ).collect()
    )
    assert models.keys() == LANGUAGES.keys()
    assert [row.lang_pred for row in predictions] == list(expected.values())
    assert predictions[4].score == 0 and predictions[4].bits_per_char is None
    assert (
        unknown_lang_row.lang_pred in LANGUAGES
        and unknown_lang_row.rejected
        and unknown_lang_row.score < 0.6
    )

    unseen_df = make_documents_df(
        spark, [random_text(("unseen", i), 30) for i in range(500)]
    )
    known_lang_rows = identify_languages(unseen_df, models, 0.05).collect()
    assert np.mean([row.rejected for row in known_lang_rows]) < 0.15
    assert all(row.score > 0.99 for row in known_lang_rows if not row.rejected)


def test_pruned_model_probabilities_sum_to_one(spark):
    (model,) = fit_language_models(
        make_labelled_df(spark, [(random_text(0, 2_000), "aa")]), most_grams=150
    ).values()
    assert 0 < len(model.weights.hashes) <= 150
    for ngram in character_ngrams(pa.array(["kalo xq"]))[0]:
        successors = ngram & ~np.uint64(0xFFFF) | np.arange(1 << 16, dtype=np.uint64)
        assert model.probabilities(successors).sum() == pytest.approx(1, abs=1e-5)


def test_results_are_independent_of_in_memory_ngram_limit(spark):
    rows = [
        (random_text(seed, 30, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    docs_df = make_documents_df(
        spark,
        [
            None,
            "xq",
            *(random_text("new", 20, syllables) for syllables in LANGUAGES.values()),
        ],
    )
    joined_rows, in_memory_rows = (
        sorted(
            identify_languages(
                docs_df, fit_language_models(make_labelled_df(spark, rows), max_ngrams)
            ).collect()
        )
        for max_ngrams in (450, 2_000_000)
    )
    assert len(joined_rows) == 5 and joined_rows == in_memory_rows


def test_only_ngrams_with_rare_contexts_are_joined(spark, monkeypatch):
    rows = [
        ("kalo miren " * 500, "aa"),
        (f"{random_text(0, 50, LANGUAGES['cc'])} miren", "cc"),
    ]
    models = fit_language_models(make_labelled_df(spark, rows), most_grams=150)
    join_key_counts = []

    def join_spy(keys_df, lookup_df, join_key):
        join_key_counts.append(keys_df.count())
        return keys_df.join(lookup_df, join_key)

    monkeypatch.setattr(language_id, "join_shuffled", join_spy)
    for text in ("kalo miren", "kalo miren strich xq"):
        assert identify_languages(make_documents_df(spark, [text]), models).count() == 1
    # In the first text, only the three leading n-grams and their contexts are rare.
    assert join_key_counts[0] <= 5 < join_key_counts[1]


def test_empty_tables(spark):
    assert fit_language_models(make_labelled_df(spark, [])) == {}
    assert identify_languages(make_documents_df(spark, []), {}).collect() == []
    assert identify_languages(make_documents_df(spark, ["kalo"]), {}).first()[:3] == (
        0,
        "und",
        0,
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    result_df = queries.language_identification(spark, data_dir).filter("held_out")
    rows = result_df.join(
        queries.read_corpus_table(spark, data_dir), "doc_id"
    ).collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
