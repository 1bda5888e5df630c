"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Suffixes are sharded by their *anchor*,
the minimum n-gram hash (minimizer) of their window, so equal windows go to the same shard.
Consecutive suffixes usually share an anchor and are shuffled together as one *segment* of text. A
segment whose anchor occurs only once in the corpus cannot match, so its text is never shuffled.

Each shard's suffix array is built blockwise. Adjacent entries with equal windows are duplicates.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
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
from devicetrail.llm.suffix_array import SuffixSorter
from devicetrail.llm.tables import salted_join, join_shuffled, store, stored
from devicetrail.plans.layout import MEBIBYTE

_MIN_NGRAM_LENGTH = 8
_WINDOWS_PER_SEGMENT = 4096
_SUFFIXES_PER_BUCKET = 1 << 16
_WINDOWS_PER_SCAN = 1 << 15
_POSITION_BITS = np.uint64(16)
_SHARDS_PER_HOT_ANCHOR = 8


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = 2 * MEBIBYTE
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes. ``kept``
    may not be valid UTF-8, as a span can end inside a character.

    All occurrences are removed, so no tie-breaking is needed. They may overlap or be in the same
    document, but never cross document boundaries. Texts that are null, empty or shorter than
    ``min_length`` are kept whole; long texts are spread across shards like any other. Rows without
    an id are dropped, duplicate rows count as one document, other columns are ignored, and empty
    input produces no rows.
    """
    if not _MIN_NGRAM_LENGTH <= min_length <= _WINDOWS_PER_SCAN:
        raise ValueError(
            f"min_length must be from {_MIN_NGRAM_LENGTH} to {_WINDOWS_PER_SCAN}"
        )
    texts = select_texts(documents)
    repeats = _collect_repeated_spans(texts, min_length, shard_bytes)
    spans = spans_or_empty("spans")
    return join_shuffled(texts, repeats, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans("text", spans).alias("kept"),
    )


@stored
def _collect_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    sources = texts.select("doc_id", col("text").cast("binary")).toDF("source", "text")
    repeats = _find_repeats(
        sources, window, max(window // 3, _MIN_NGRAM_LENGTH), shard_bytes
    )
    merged = merge_spans(repeats.withColumnRenamed("source", "doc_id"))
    return merged.groupBy("doc_id").agg(collect_sorted_spans().alias("spans"))


def _find_repeats(
    sources: DataFrame, window: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Return ``(source, start, end)`` spans covering all repeated windows in the sources.

    Identical segments are deduplicated before sorting. If an anchor's distinct segments are still
    too large for a shard, e.g. around a widely quoted passage, they are searched recursively with
    longer n-grams to spread them over more anchors.
    """
    segments = store(_find_shared_segments(sources, window, gram))
    distinct_segments = store(
        segments.groupBy("digest", "anchor", "text").agg(count("*").alias("uses"))
    )
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        count("*").alias("uses"),
        F.sum(length("text")).alias("bytes"),
        bool_and(col("uses") > 1).alias("all_copied"),
    )
    candidate_anchors = store(anchor_stats.filter("NOT all_copied"))
    is_hot = (col("bytes") > _SHARDS_PER_HOT_ANCHOR * shard_bytes) & lit(gram < window)
    total_bytes, has_hot_anchors = candidate_anchors.agg(
        F.sum("bytes"), bool_or(is_hot)
    ).first()

    candidate_segments = salted_join(
        distinct_segments.drop("uses"), candidate_anchors, "anchor", xxhash64("digest")
    )
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    repeats = (
        candidate_segments.filter(~is_hot)
        .select(
            pmod(xxhash64("anchor"), lit(num_shards)).alias("shard"), "digest", "text"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            "source binary, start int, end int",
        )
        .union(
            distinct_segments.filter("uses > 1").select(
                "digest", lit(0), length("text")
            )
        )
    )
    if has_hot_anchors:
        hot_segments = store(
            candidate_segments.filter(is_hot).select(
                col("digest").alias("source"), "text"
            )
        )
        repeats = repeats.union(
            _find_repeats(
                hot_segments, window, (gram + 3 * window + 3) // 4, shard_bytes
            )
        )

    segment_spans = repeats.groupBy(col("source").alias("digest")).agg(
        collect_sorted_spans().alias("spans")
    )
    spans_with_counts = store(
        segment_spans.join(distinct_segments.select("digest", "uses"), "digest")
    )
    occurrences = segments.select("digest", "source", "offset")
    occurrence_spans = salted_join(
        occurrences, spans_with_counts, "digest", xxhash64("source", "offset")
    )
    return occurrence_spans.select("source", "offset", inline("spans")).selectExpr(
        "source", "offset + start AS start", "offset + end AS end"
    )


def _find_shared_segments(sources: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their text and its digest."""
    source_type = sources.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, offset long, length int, anchor long, uses long"
    segments = store(
        map_texts(
            sources, partial(_split_into_segments, window=window, gram=gram), schema
        )
    )
    shared_anchors = store(
        segments.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    segments_by_source = store(
        salted_join(
            segments.drop("uses"),
            shared_anchors,
            "anchor",
            xxhash64("source", "offset"),
        )
        .groupBy("source")
        .agg(collect_list(struct("anchor", "offset", "length")).alias("wanted"))
    )
    return (
        join_shuffled(sources, segments_by_source, "source")
        .select("source", "text", inline("wanted"))
        .selectExpr(
            "source", "offset", "anchor", "substring(text, offset + 1, length) AS text"
        )
        .withColumn("digest", unhex(sha2("text", 224)))
    )


def _split_into_segments(batch: pa.RecordBatch, window: int, gram: int) -> Columns:
    """Split texts into runs of windows sharing an anchor; ``uses`` is its count in the run."""
    data, offsets = arrays.from_string_array(batch["text"])
    boundaries, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_SCAN):
        minimizers = _compute_minimizers(
            data[start : start + _WINDOWS_PER_SCAN + window - 1], window, gram
        )
        is_boundary = arrays.run_start_mask(minimizers)
        is_boundary[
            offsets[(offsets >= start) & (offsets < start + len(minimizers))] - start
        ] = True
        boundaries.append(start + np.flatnonzero(is_boundary))
        anchors.append(minimizers[is_boundary] >> _POSITION_BITS)
    boundaries, anchors = np.concatenate(boundaries), np.concatenate(anchors).view(
        np.int64
    )

    rows = arrays.row_indices(offsets, boundaries)
    counts = (
        np.minimum(np.append(boundaries[1:], len(data)), offsets[rows + 1] - window + 1)
        - boundaries
    )
    boundaries, anchors, rows, counts = (
        arr[counts > 0] for arr in (boundaries, anchors, rows, counts)
    )
    # In periodic text the anchor recurs every few bytes; merge runs to avoid a segment for each.
    run_starts = np.flatnonzero(
        arrays.run_start_mask(anchors) | arrays.run_start_mask(rows)
    )
    run_offsets = np.append(run_starts, len(boundaries))
    runs, starts, counts = arrays.split_ranges(
        boundaries[run_starts],
        arrays.row_sums(counts, run_offsets, np.int64),
        _WINDOWS_PER_SEGMENT,
    )
    rows, anchors, anchor_counts = (
        rows[run_starts][runs],
        anchors[run_starts][runs],
        np.diff(run_offsets)[runs],
    )
    return (
        batch["source"].take(rows),
        starts - offsets[rows],
        counts + window - 1,
        anchors,
        anchor_counts,
    )


def _compute_minimizers(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, with that n-gram's position in the low bits."""
    hashes = arrays.mix64(arrays.sliding_uint64(data)[:-7].copy())
    hashed_bytes = 8
    while hashed_bytes < gram:
        step = min(hashed_bytes, gram - hashed_bytes)
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        hashed_bytes += step
    packed = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    return arrays.sliding_min(packed, window - gram + 1)


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Find repeated spans in a shard's segments by comparing adjacent suffix array entries."""
    data, offsets = arrays.from_string_array(shard["text"].combine_chunks())
    suffixes = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    sorter = SuffixSorter(data)
    is_repeated = np.zeros(len(data), bool)
    order = suffixes[:0]
    for bucket in sorter.sorted_buckets(suffixes, _SUFFIXES_PER_BUCKET):
        order = np.concatenate([order[-1:], bucket])
        is_match = sorter.share_prefix(order[:-1], order[1:], window)
        is_repeated[order[:-1][is_match]] = is_repeated[order[1:][is_match]] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts, ends = edges[::2], edges[1::2] + window - 1
    rows = arrays.row_indices(offsets, starts)
    starts, ends = (
        (positions - offsets[rows]).astype(np.int32) for positions in (starts, ends)
    )
    return pa.table(
        {"source": shard["digest"].take(rows), "start": starts, "end": ends}
    )
