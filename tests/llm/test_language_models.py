import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from devicetrail.llm import bit_predictors, context_mixing, queries
from devicetrail.llm.bit_predictors import (
    END_OF_TEXT,
    lookup_bit_states,
    build_state_table,
    extract_byte_events,
    count_contexts,
)
from devicetrail.llm.context_mixing import Mixer, fit_context_model, score_texts
from devicetrail.llm.unigram import score_unigrams
from tests.llm.samples import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Kalo  MIÑO\x0bkalo\x1c ",
    "kalo miÑo kalo\x1c",
    random_text(0, 60_000),
]


def brute_force_unigrams(
    texts: dict[int, str | None], train_texts: list[str | None]
) -> list[tuple]:
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                pytest.approx(score, rel=1e-10),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_documents_df(spark, [random_text(seed, 100) for seed in range(300)])
    return fit_context_model(train_df, bucket_bits=17)


def test_events_encode_normalized_text_and_end_marker():
    events, offsets = extract_byte_events(pa.array(["", " A\t b ", "\n", "É"]))
    assert events.astype(np.uint8).tolist() == [
        END_OF_TEXT,
        *b"a b",
        END_OF_TEXT,
        END_OF_TEXT,
        *"É".encode(),
        END_OF_TEXT,
    ]
    assert offsets.tolist() == [0, 1, 5, 6, 9]
    assert events[1:5].tolist() == extract_byte_events(pa.array(["a b"]))[0].tolist()


def test_bit_counts_are_exact_after_tree_aggregation(spark):
    docs_df = make_documents_df(spark, ["ab"] * 7 + ["ac"] * 3).repartition(5)
    table = build_state_table(count_contexts(docs_df, fan_in=2), 16)
    states, bits = lookup_bit_states(table, extract_byte_events(pa.array(["ab"]))[0])
    assert bits[:, 1].tolist() == [0, 1, 1, 0, 0, 0, 1, 0]
    packed_bit_counts = [10, 10 << 8, 10 << 8, 10, 10, 10, 10 << 8, 3 << 8 | 7]
    assert states[:, :, 1].tolist() == [packed_bit_counts] * 5


def test_shared_context_is_looked_up_once(monkeypatch):
    lookup_counts = []
    original_halves = bit_predictors._halves

    def halves_spy(contexts, byte, bucket_bits):
        lookup_counts.append(contexts.size)
        return original_halves(contexts, byte, bucket_bits)

    monkeypatch.setattr(bit_predictors, "_halves", halves_spy)
    events = np.unique(extract_byte_events(pa.array([random_text(0, 5_000)]))[0])
    empty_table = bit_predictors.StateTable(
        np.zeros(16 << 10, np.uint16), np.zeros(1 << 10, np.uint32)
    )
    assert Mixer.untrained().code_lengths(empty_table, events) == pytest.approx(
        8 * math.log(2)
    )
    masks = bit_predictors.CONTEXT_MASKS | np.uint64(0xFF)
    assert sum(lookup_counts) == sum(len(np.unique(events & mask)) for mask in masks)


def test_events_are_independent_of_adjacent_texts():
    texts = [
        "",
        "a",
        random_text(0, 30_000),
        "ab",
        " ",
        random_text(1, 30_000),
        "abc d",
    ]
    events, offsets = extract_byte_events(pa.array(texts))
    for text, text_events in zip(texts, np.split(events, offsets[1:-1]), strict=True):
        assert np.array_equal(text_events, extract_byte_events(pa.array([text]))[0])


def test_scores_are_independent_of_state_table_size(spark_at_scale, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 8_000)
    monkeypatch.setattr(bit_predictors, "_BLOCKS_PER_SHARE", 3)
    docs_df = make_documents_df(
        spark_at_scale, [random_text(seed, 100) for seed in range(40)]
    )
    small_table_scores, large_table_scores = (
        collect_by_id(
            score_texts(
                docs_df, fit_context_model(docs_df.filter("doc_id < 30"), bucket_bits)
            )
        )
        for bucket_bits in (10, 20)
    )
    assert len(small_table_scores) == 40 and small_table_scores == large_table_scores


def test_mixer_trains_on_every_byte_of_multi_block_corpus(spark, monkeypatch):
    bytes_trained = spark.sparkContext.accumulator(0)
    original_learn_online = context_mixing._learn_online

    def learn_online_spy(table, events, event_counts):
        bytes_trained.add(int(event_counts.sum(dtype=np.float64)))
        return original_learn_online(table, events, event_counts)

    monkeypatch.setattr(context_mixing, "_learn_online", learn_online_spy)
    texts = [random_text(seed, 1_000) for seed in range(20)] * 30
    fit_context_model(make_documents_df(spark, texts), bucket_bits=17)
    assert (
        bytes_trained.value == sum(len(text.encode()) + 1 for text in texts) > 4_000_000
    )


def test_fitting_and_scoring_each_process_texts_once(spark, monkeypatch):
    texts_processed = spark.sparkContext.accumulator(0)
    original_events = bit_predictors._events

    def events_spy(texts):
        texts_processed.add(len(texts))
        return original_events(texts)

    monkeypatch.setattr(bit_predictors, "_events", events_spy)
    docs_df = make_documents_df(spark, [random_text(seed, 50) for seed in range(20)])
    fitted_model = fit_context_model(docs_df, bucket_bits=10)
    assert texts_processed.value == 20
    assert (
        len(score_texts(docs_df, fitted_model).collect()) == 20
        and texts_processed.value == 40
    )


@pytest.mark.parametrize("slot_bits", [9, 21])
def test_scores_match_per_byte_predictions_for_any_frequent_event_limit(
    spark, model, monkeypatch, slot_bits
):
    monkeypatch.setattr(context_mixing, "_MOST_SLOT_BITS", slot_bits)
    monkeypatch.setattr(context_mixing, "_BLOCK_BYTES", 20_000)
    texts = [
        "",
        "\0" * 9,
        random_text(0, 100),
        random_text("unseen", 1_000),
        random_text("unseen", 1_000)[::-1],
    ]
    scores = collect_by_id(score_texts(make_documents_df(spark, texts), model))

    rows = sorted(model.counts.contexts.collect())
    keys, counts = (
        np.frombuffer(b"".join(row[i] for row in rows), np.int64) for i in (2, 3)
    )
    empty_table = bit_predictors.StateTable(
        np.zeros(16 << 10, np.uint16), np.zeros(1 << 10, np.uint32)
    )
    for doc_id, text in enumerate(texts):
        events = extract_byte_events(pa.array([text]))[0]
        missing_keys = bit_predictors.find_missing_keys(empty_table, events)
        states = bit_predictors._compute_key_states(keys, counts, missing_keys)
        nats = math.fsum(
            model.mixer.code_lengths(empty_table._replace(fetched=states), events)
        )
        assert scores[doc_id].score == pytest.approx(-nats / math.log(10), rel=1e-12)


def test_next_byte_probabilities_sum_to_one(model):
    for event in extract_byte_events(pa.array(["kalo zz"]))[0]:
        successors = event & ~np.uint64(0xFF) | np.arange(256, dtype=np.uint64)
        lengths = model.mixer.code_lengths(model.table.value, successors)
        assert np.exp(-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_approaches_entropy_of_unseen_text_and_detects_noise(
    spark, model
):
    unseen_df = make_documents_df(
        spark, [random_text("unseen", 2_000), random_text("unseen", 2_000)[::-1]]
    )
    trained_scores = collect_by_id(score_texts(unseen_df, model))
    untrained_scores = collect_by_id(
        score_texts(unseen_df, replace(model, mixer=Mixer.untrained()))
    )
    # Each word is two to four random syllables plus a space; no model can beat that source entropy.
    avg_word_bytes = 3 * len("".join(SYLLABLES).encode()) / len(SYLLABLES) + 1
    entropy = math.log2(3 * len(SYLLABLES) ** 3) / avg_word_bytes
    assert (
        entropy
        < trained_scores[0].bits_per_byte
        < 1.03 * entropy
        < untrained_scores[0].bits_per_byte
    )
    assert trained_scores[1].bits_per_byte > 6


def test_scores_edge_case_texts_and_rows(spark, model):
    rows = collect_by_id(
        score_texts(
            with_edge_case_rows(make_documents_df(spark, EDGE_CASE_TEXTS)), model
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        -math.inf < row.score < 0 for row in rows.values()
    )
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[3].score == rows[4].score
    )
    bits = -rows[5].score * math.log2(10)
    assert rows[5].bits_per_byte == pytest.approx(
        bits / (len(EDGE_CASE_TEXTS[5].encode()) + 1)
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, ["any text"])
    untrained_model = fit_context_model(empty_df, bucket_bits=10)
    assert score_texts(
        single_doc_df, untrained_model
    ).first().bits_per_byte == pytest.approx(8)
    assert (
        score_texts(empty_df, untrained_model).collect()
        == score_unigrams(empty_df, single_doc_df).collect()
        == []
    )
    assert score_unigrams(single_doc_df, empty_df).collect() == [(0, 3, 0, 0, 0.0)]


def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark_at_scale,
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, random_text("held out", 500), "x" * 100, "x" * 99 + "y"]
        )
    )
    docs_df = with_edge_case_rows(make_documents_df(spark_at_scale, texts))
    result_df = score_unigrams(
        docs_df, docs_df.filter("doc_id NOT IN (6, 8)"), broadcast_words=300
    )
    assert sorted(result_df.collect()) == brute_force_unigrams(
        texts, [*EDGE_CASE_TEXTS, texts[7]]
    )


def test_query_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected = brute_force_unigrams(
        texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    rows = sorted(queries.language_model_scores(spark, data_dir).collect())
    assert [(row.doc_id, *row[2:6]) for row in rows] == expected
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
