import itertools
import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from devicetrail.llm import queries
from devicetrail.llm.configuration_lp import plan_sequences, solve_lp_relaxation
from devicetrail.llm.packing import assemble_sequences, pack_documents, pack_pieces
from devicetrail.llm.tokenizing import TokenizerConfig, resolve_tokenizer_path
from tests.llm.samples import make_documents_df, random_text, with_edge_case_rows

EDGE_CASE_TEXTS = [
    *(None, "", " \t\n", "It's 2024... ΟΔΟΣ İstanbul é ́x", "a<|endoftext|>b"),
    *("no break wide\x1fcontrol\0", "日本語 😀", "z" * 300, random_text("long", 3_000)),
    *[random_text("tie", 9)] * 5,
]


def encode(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=40)
)
def test_plan_has_exactly_one_slot_per_piece(counts):
    demand, slots = np.array([0, *counts]), Counter()
    for configuration, count in plan_sequences(demand).items():
        assert count > 0 and sum(configuration) <= len(counts)
        for length in configuration:
            slots[length] += count
    assert [slots[length] for length in range(len(demand))] == demand.tolist()


def test_lp_finds_optimum_on_best_fit_decreasing_worst_case():
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    assert sum(solve_lp_relaxation(demand).values()) == pytest.approx(900)
    assert plan_sequences(demand).total() == 900


def test_packs_billions_of_pieces_near_optimally():
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 200_000).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513) * 100_000
    assert plan_sequences(demand).total() <= 1.001 * demand @ np.arange(513) / 512


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    documents_df = with_edge_case_rows(make_documents_df(spark, EDGE_CASE_TEXTS))
    packed_df = pack_documents(
        documents_df,
        TokenizerConfig(resolve_tokenizer_path(name), by_word=by_word),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    reconstructed = [[] for _ in EDGE_CASE_TEXTS]
    for row in pieces:
        assert row.start == len(reconstructed[row.doc_id]) == 64 * row.piece
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == encode(name, EDGE_CASE_TEXTS)
    assert validate_and_count_sequences(pieces, 64) == len(sequences)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark_at_scale):
    pieces_df = spark_at_scale.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4L, 3L) AS length"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 10, 20).collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len(single_partition_rows),
        validate_and_count_sequences(single_partition_rows, 10),
    ) == (900, 300)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_query_packs_all_pieces_near_optimally(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            piece_index,
            piece_index * 2048,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
        )
        for doc_id, token_ids in zip(
            texts, encode("word_bpe_49k.json", texts.values()), strict=True
        )
        for piece_index, piece in enumerate(itertools.batched(token_ids, 2048))
    ]
    rows = queries.best_fit_packing(spark, data_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
