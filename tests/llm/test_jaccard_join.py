import itertools
import random
from collections import Counter

import pytest

from devicetrail.llm import queries
from devicetrail.llm.banding import Banding
from devicetrail.llm.jaccard_join import JaccardSettings, jaccard_classes, jaccard_pairs
from tests.llm.samples import (
    connected_components,
    make_documents_df,
    replace_words,
    random_text,
    with_edge_case_rows,
)


def brute_force_pairs(texts: dict[int, str | None]) -> dict[tuple[int, int], float]:
    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    words_by_id = {
        doc_id: (text or "").lower().encode().split() for doc_id, text in texts.items()
    }
    shingle_sets = {
        doc_id: build_shingles(words)
        for doc_id, words in sorted(words_by_id.items())
        if words
    }
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if (
                jaccard := intersection_size
                / (len(left_set) + len(right_set) - intersection_size)
            ) >= 0.8:
                pairs[left_id, right_id] = jaccard
    return pairs


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    pairs = list(brute_force_pairs(texts))
    degrees = Counter(itertools.chain(*pairs))
    components = connected_components(list(texts), pairs)
    return sorted((doc_id, components[doc_id], degrees[doc_id]) for doc_id in texts)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def make_near_duplicates(num_texts: int) -> list[str]:
    """Generate variants of one text, with pairs both above and below the similarity threshold."""
    rng = random.Random(num_texts)
    original = random_text("family", 120)
    edits = (rng.sample(range(120), rng.randint(1, 3)) for _ in range(num_texts))
    return [
        replace_words(original, *positions, seed=seed)
        for seed, positions in enumerate(edits)
    ]


def test_banding_uses_longest_bands_that_meet_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding.hashes <= 128 and banding.recall(0.8) >= 0.9999
    assert Banding(128 // (banding.rows + 1), banding.rows + 1).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_edge_case_texts_and_rows_match_brute_force(spark):
    long_text = random_text("long", 30_000)
    chain_words = random_text("chain", 400).split()
    threshold_words = random_text("tie", 14).split()
    texts = [
        *(
            None,
            "",
            " \n",
            "two words",
            "Two\n words",
            "two others",
            "so so so so so so so",
        ),
        *(
            long_text,
            replace_words(long_text, 5, 500),
            " ".join(threshold_words),
            " ".join(threshold_words[:12]),
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(random_text(seed, 40) for seed in range(20)),
    ]
    assert brute_force_pairs(dict(enumerate(texts)))[9, 10] == 0.8
    result_df = jaccard_classes(with_edge_case_rows(make_documents_df(spark, texts)))
    assert collect_sorted_rows(result_df) == brute_force_classes(dict(enumerate(texts)))


def test_group_split_into_blocks_counts_each_pair_once(spark_at_scale):
    texts = make_near_duplicates(120)
    texts += texts[:3] * 10
    result_df = jaccard_classes(
        make_documents_df(spark_at_scale, texts), JaccardSettings(texts_per_block=16)
    )
    assert collect_sorted_rows(result_df) == brute_force_classes(dict(enumerate(texts)))


def test_pairs_are_exact_and_duplicates_pair_with_first_occurrence(spark):
    texts = make_near_duplicates(40)
    expected = brute_force_pairs(dict(enumerate(texts))) | {(7, 40): 1.0, (7, 41): 1.0}
    result_df = jaccard_pairs(make_documents_df(spark, [*texts, texts[7], texts[7]]))
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_blank_texts_have_no_matches(spark, texts):
    result_df = jaccard_classes(make_documents_df(spark, texts))
    assert collect_sorted_rows(result_df) == [
        (doc_id, doc_id, 0) for doc_id in range(len(texts))
    ]


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.ngram_jaccard_join(spark, data_dir)
    ) == brute_force_classes(texts)
