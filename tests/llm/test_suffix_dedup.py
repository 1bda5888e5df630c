import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devicetrail.llm import queries
from devicetrail.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from devicetrail.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

BLOCKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 40, b"\0" * 70]), min_size=1
)


def brute_force_suffix_dedup(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and retained bytes by counting all sliding windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data):
        return [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]

    counts = Counter(itertools.chain.from_iterable(map(hash_windows, encoded.values())))
    expected = {}
    for doc_id, data in encoded.items():
        duplicate_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected[doc_id] = [tuple(span) for span in spans.tolist()], retained_bytes
    return expected


def collect_dedup_results(result_df) -> dict[int, tuple[list, bytes]]:
    rows = collect_by_id(result_df).items()
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for doc_id, row in rows
    }


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None, max_examples=60)
@given(BLOCKS.map(b"".join), st.sampled_from([8, 63, 64, 130, 200]))
def test_sorted_buckets_form_suffix_array(text, length):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffix_array = np.concatenate(list(sorter.sorted_buckets(np.arange(len(text)), 64)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    suffix_array = suffix_array[suffix_array + length <= len(text)]
    expected = [
        text[a : a + length] == text[b : b + length]
        for a, b in itertools.pairwise(suffix_array)
    ]
    assert (
        sorter.share_prefix(suffix_array[:-1], suffix_array[1:], length).tolist()
        == expected
    )


def test_bucket_size_is_bounded_when_all_suffixes_share_a_prefix():
    sorter = SuffixSorter(np.full(50_000, ord("a"), np.uint8))
    assert max(map(len, sorter.sorted_buckets(np.arange(50_000), 1_000))) < 2_500


def test_edge_cases_match_brute_force(spark):
    passage = random_text("passage", 90)
    min_length_text = random_text("exact", 100, ("ab", "cd", "efg"))[:400]
    texts = [
        *(None, "", "short", "short", "a" * 400, "b" * 401, "xyz" * 30_000),
        f"{random_text(1, 200)} {passage} {random_text(2, 30)}",
        f"{random_text(3, 50_000)} {passage}",
        f"é{min_length_text}é",
        f"©{min_length_text}è",
        f"{min_length_text[:399]}!",
        f"{random_text('twice', 80)} | {random_text('twice', 80)}",
        *(passage[:250], passage[250:500]),
        *[random_text("copy", 300)] * 3,
    ]
    result_df = remove_repeated_substrings(
        with_edge_case_rows(make_documents_df(spark, texts))
    )
    assert collect_dedup_results(result_df) == brute_force_suffix_dedup(
        dict(enumerate(texts)), 400
    )


def test_anchor_exceeding_shard_size_is_split_without_missing_duplicates(
    spark_at_scale,
):
    rng = random.Random(0)
    passage = random_text("hot", 6)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [make_noise() + passage + make_noise() for _ in range(150)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark_at_scale, texts), min_length=24, shard_bytes=256
    )
    assert collect_dedup_results(result_df) == brute_force_suffix_dedup(
        dict(enumerate(texts)), 24
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_rejects_min_length_below_machine_word_size(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(make_documents_df(spark, []), min_length=7)


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    expected = {
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_suffix_dedup(
            texts, 400
        ).items()
    }
    assert (
        set(map(tuple, queries.suffix_array_dedup(spark, data_dir).collect()))
        == expected
    )
