"""Passage deduplication using content-defined chunking.

Chunk boundaries are the local minima of a gear rolling hash within a fixed radius. They depend only
on nearby bytes, so a passage yields the same chunks at any position, and an insertion affects only
the surrounding chunks. Chunk lengths are also more uniform than when splitting on a bit pattern.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from devicetrail.llm import arrays
from devicetrail.llm.corpus import Columns, map_texts, select_texts
from devicetrail.llm.spans import (
    remove_spans,
    merge_spans,
    spans_or_empty,
    collect_sorted_spans,
)
from devicetrail.llm.tables import salted_join, join_shuffled, store, stored
from devicetrail.llm.words import hash_byte_ranges
from devicetrail.plans.layout import MEBIBYTE

# The gear hash is ``(hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` in 32 bits, giving a 16-byte window.
GEAR_TABLE = arrays.deterministic_random_uint64(256).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT

_MAX_CHUNK_RADII = 8
_NO_CUT_SENTINEL = np.uint32(0xFFFFFFFF)


def remove_repeated_chunks(
    documents: DataFrame, min_span: int = 128, radius: int = 16
) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence of each.

    A passage is a run of chunks with duplicate digests that spans at least ``min_span`` bytes, so
    short common phrases are preserved. Among identical chunks in passages, the one with the lowest
    ``doc_id``, then the lowest offset, is kept. The average chunk length is twice the ``radius``;
    about 40 bytes at each end of a duplicate fall into non-matching chunks and are also kept.

    Returns ``doc_id``, ``n_bytes``, ``n_repeated`` (bytes in passages, including first occurrences),
    the removed byte ``spans`` and the remaining ``text``, which is never split mid-character.

    Null texts are returned as empty strings, and long texts are chunked in full. Rows with a null id
    are dropped, duplicate rows count as one document, and other columns are ignored. Empty input
    produces an empty result.
    """
    texts = select_texts(documents)
    passages = _find_repeated_passages(texts, min_span, radius)
    spans = spans_or_empty("spans")
    return join_shuffled(texts, passages, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
        spans.alias("spans"),
        remove_spans("text", spans).cast("string").alias("text"),
    )


def chunk_texts(texts: DataFrame, radius: int = 16) -> DataFrame:
    """Split non-null texts into contiguous ``(doc_id, start, length, digest)`` byte chunks."""
    if radius < 1:
        raise ValueError("the radius must be positive")
    schema = "doc_id long, start int, length int, digest long"
    return map_texts(texts, partial(_chunk_batch, radius=radius), schema, MEBIBYTE // 4)


@stored
def _find_repeated_passages(texts: DataFrame, min_span: int, radius: int) -> DataFrame:
    chunks = _find_passage_chunks(texts, min_span, radius)
    position = struct("doc_id", "start")
    first_occurrences = chunks.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("uses")
    )
    joined = salted_join(
        chunks,
        store(first_occurrences.filter("uses > 1")),
        "digest",
        xxhash64(position),
    )
    duplicates = joined.filter(position != col("first")).select(
        "doc_id", "start", "end"
    )
    removed_spans = (
        merge_spans(duplicates)
        .groupBy("doc_id")
        .agg(collect_sorted_spans().alias("spans"))
    )
    repeated_bytes = chunks.groupBy("doc_id").agg(
        F.sum(expr("end - start")).alias("n_repeated")
    )
    return repeated_bytes.join(removed_spans, "doc_id", "left")


@stored
def _find_passage_chunks(texts: DataFrame, min_span: int, radius: int) -> DataFrame:
    chunks = store(chunk_texts(texts, radius))
    duplicate_digests = store(
        chunks.groupBy("digest").agg(count("*").alias("uses")).filter("uses > 1")
    )
    repeated = salted_join(
        chunks, duplicate_digests, "digest", xxhash64("doc_id", "start")
    ).selectExpr(
        "doc_id", "digest", "bigint(start) AS start", "bigint(start) + length AS end"
    )
    runs = merge_spans(
        repeated, collect_list(struct("digest", "start", "end")).alias("chunks")
    )
    return runs.filter(expr("end - start") >= min_span).select(
        "doc_id", inline("chunks")
    )


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> Columns:
    data, offsets = arrays.from_string_array(batch["text"])
    is_continuation = data & 0xC0 == 0x80
    cut_points = _find_local_minima(
        np.where(is_continuation, _NO_CUT_SENTINEL, gear_hashes(data)), radius
    )
    # Drop cut points near either end of a text, since they depend on adjacent rows in the batch.
    rows = arrays.row_indices(offsets, cut_points)
    is_interior = (cut_points - radius - GEAR_WINDOW >= offsets[rows]) & (
        cut_points + radius < offsets[rows + 1]
    )
    boundaries = np.union1d(cut_points[is_interior], offsets)

    # Periodic text has no local minimum, so split it by length, aligned to character boundaries.
    _, starts, _ = arrays.split_ranges(
        boundaries[:-1], np.diff(boundaries), _MAX_CHUNK_RADII * radius
    )
    rows = arrays.row_indices(offsets, starts)
    for _ in range(3):
        starts -= is_continuation[starts] & (starts > offsets[rows])
    lengths = np.diff(starts, append=len(data))
    digests = hash_byte_ranges(data, starts, starts + lengths).view(np.int64)
    return batch["doc_id"].take(rows), starts - offsets[rows], lengths, digests


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. Linearity allows vectorized window doubling."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


def _find_local_minima(hashes: np.ndarray, radius: int) -> np.ndarray:
    """Return indices whose hash is < the previous ``radius`` hashes and <= the next ``radius``."""
    window_min = arrays.sliding_min(hashes, radius)
    center = hashes[radius:-radius]
    left_min = window_min[: len(center)]
    right_min = window_min[radius + 1 :]
    return np.flatnonzero((center < left_min) & (center <= right_min)) + radius
