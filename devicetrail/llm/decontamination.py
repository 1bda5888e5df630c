"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* hashes only the words at a mask's 1 positions, so it still matches when a word at a
0 position differs. Document seeds are joined to benchmark seeds. Each match gives a candidate
alignment between a document and a benchmark item, which is then verified word by word.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, bit_or, expr, inline, size, xxhash64

from devicetrail.llm import arrays
from devicetrail.llm.corpus import (
    Columns,
    replace_invalid_utf8,
    text_or_empty,
    map_texts,
    select_texts,
)
from devicetrail.llm.spans import merge_spans
from devicetrail.llm.tables import store, stored
from devicetrail.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    Words,
    split_lowercase_words,
)
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import MEBIBYTE

# Each mask selects 6 words. For any 3 substitutions in a 13-word window, at least one mask matches.
SEED_MASKS = ("1111011", "11011101", "1011100101", "1101000111", "111000010011")

_FILTER_BITS_PER_SEED = 128
_BLOOM_HASH_MULTIPLIERS = arrays.deterministic_random_uint64(4) | np.uint64(1)
_LEAST_FILTER_POWER, _MOST_FILTER_POWER = 16, 28
_SEEDED_SCHEMA = "words array<long>, seeds array<long>, places array<int>"


@dataclass(frozen=True)
class OverlapSettings:
    """Match criteria: an overlap is ``window`` aligned words with at most ``substitutions`` changed.

    Comparison ignores case and ASCII punctuation. Items shorter than the window must match exactly
    and in full. Items shorter than ``shortest_item`` are ignored because they could match by
    chance. Mask sets that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = SEED_MASKS

    def __post_init__(self):
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask matches when the words at {replaced} are replaced"
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits into the shortest item")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: OverlapSettings | None = None
) -> DataFrame:
    """Flag whether each document overlaps the benchmark; see ``benchmark_overlaps``.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (number of benchmark items matched) and
    ``n_overlap_words`` (number of document words covered by overlaps).
    """
    overlaps = benchmark_overlaps(documents, benchmark, settings)
    item_counts = (
        overlaps.select("doc_id", "item_id").distinct().groupBy("doc_id").count()
    )
    word_counts = (
        merge_spans(overlaps).groupBy("doc_id").agg(F.sum(expr("end - start")))
    )
    return (
        select_texts(documents)
        .select("doc_id")
        .join(item_counts.toDF("doc_id", "n_items"), "doc_id", "left")
        .join(word_counts.toDF("doc_id", "n_overlap_words"), "doc_id", "left")
        .fillna(0)
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "n_overlap_words"
        )
    )


@stored
def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, settings: OverlapSettings | None = None
) -> DataFrame:
    """Find all maximal overlap spans between documents and ``(item_id, text)`` benchmark items.

    Returns ``doc_id``, ``item_id``, the document word offsets ``start`` and ``end``, ``item_start``
    and the number of ``substitutions``. Tied and overlapping spans are all returned.

    Null and empty texts never match, and long texts are not truncated. Documents with a null id are
    dropped, but items with a null id are kept. Duplicate rows count once and extra columns are
    ignored. The result is empty if either input is empty.
    """
    settings = settings or OverlapSettings()
    items = _seed_benchmark_items(benchmark, settings)
    item_seeds = store(_explode_seeds(items, "item").toDF("item", "seed", "item_place"))
    batch_fn = partial(
        _seed_batch, masks=settings.masks, bloom=_build_bloom_filter(item_seeds)
    )
    texts = replace_invalid_utf8(select_texts(documents))
    candidates = store(
        map_texts(texts, batch_fn, f"doc_id long, {_SEEDED_SCHEMA}", MEBIBYTE // 4)
    )

    doc_seeds = _explode_seeds(candidates, "doc_id").toDF("doc_id", "seed", "place")
    seed_hits = join_lookup(doc_seeds, item_seeds, "seed", "inner")
    alignments = seed_hits.selectExpr(
        "doc_id", "item", "place - item_place AS shift"
    ).distinct()
    item_words = items.selectExpr("item", "item_id", "words AS item_words")
    aligned = (
        join_lookup(alignments, item_words, "item", "inner", before_shuffle=store)
        .join(candidates.select("doc_id", "words"), "doc_id")
        .selectExpr(
            "*", "greatest(shift, 0) AS start", "greatest(-shift, 0) AS item_start"
        )
        .selectExpr(
            "*", "least(size(words) - start, size(item_words) - item_start) AS length"
        )
        .selectExpr(
            *(
                "doc_id",
                "item_id",
                "start",
                "item_start",
                "size(item_words) AS item_length",
            ),
            "slice(words, start + 1, length) AS ours",
            "slice(item_words, item_start + 1, length) AS theirs",
        )
    )
    schema = (
        f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
        "start long, end long, item_start long, substitutions long"
    )
    return aligned.mapInArrow(partial(_verify_alignments, settings=settings), schema)


def _seed_benchmark_items(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    items = replace_invalid_utf8(
        benchmark.select("item_id", text_or_empty().alias("text"))
    ).distinct()
    keyed = items.select(xxhash64("item_id", "text").alias("item"), "item_id", "text")
    schema = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}, {_SEEDED_SCHEMA}"
    seeded = map_texts(keyed, partial(_seed_batch, masks=settings.masks), schema)
    return store(seeded.filter(size("words") >= settings.shortest_item))


def _explode_seeds(seeded: DataFrame, id_col: str) -> DataFrame:
    return seeded.select(id_col, inline(arrays_zip("seeds", "places")))


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of up to 32 MiB to prune non-matching seeds before the join.

    A saturated filter affects performance but not correctness.
    """
    target_log2_bits = (seeds.count() * _FILTER_BITS_PER_SEED).bit_length()
    log2_bits = min(max(target_log2_bits, _LEAST_FILTER_POWER), _MOST_FILTER_POWER)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, multiplier in (
            (batch, m) for batch in batches for m in _BLOOM_HASH_MULTIPLIERS
        ):
            bits = _bloom_bit_indices(
                batch["seed"].to_numpy().view(np.uint64), multiplier, log2_bits
            )
            yield pa.record_batch({"word": bits >> 6, "bits": 1 << (bits & 63)})

    bitmasks = seeds.select("seed").mapInArrow(compute_bitmasks, "word long, bits long")
    merged = bitmasks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(1 << (log2_bits - 6), np.int64)
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _bloom_bit_indices(
    seeds: np.ndarray, multiplier: np.uint64, log2_bits: int
) -> np.ndarray:
    return (seeds * multiplier >> np.uint64(64 - log2_bits)).view(np.int64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    indices = np.arange(len(seeds))
    for multiplier in _BLOOM_HASH_MULTIPLIERS:
        bits = _bloom_bit_indices(seeds, multiplier, len(bloom).bit_length() + 5)
        hits = np.flatnonzero(bloom.take(bits >> 6) >> (bits & 63) & 1 == 1)
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _compute_spaced_seeds(words: Words, mask: str) -> np.ndarray:
    """Compute the seed at each word position in a batch, including those that span two texts."""
    seeds = np.full(max(len(words.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for position in _mask_positions(mask):
        seeds *= arrays.GOLDEN_RATIO_64
        seeds += words.hashes[position : position + len(seeds)]
    return seeds


def _seed_batch(
    batch: pa.RecordBatch, masks: tuple[str, ...], bloom: Broadcast | None = None
) -> Columns:
    """Return the word hashes, seeds and seed positions of each text.

    Seeds are pruned by the Bloom filter if one is given. Texts left with no seeds are dropped.
    """
    words = split_lowercase_words(batch["text"], WHITESPACE_AND_PUNCTUATION)
    candidates = []
    for mask in masks:
        seeds = _compute_spaced_seeds(words, mask)
        positions = (
            _probe_bloom_filter(bloom.value, seeds) if bloom else np.arange(len(seeds))
        )
        text_ends = words.offsets[arrays.row_indices(words.offsets, positions) + 1]
        positions = positions[positions + len(mask) <= text_ends]
        candidates.append(np.stack([positions, seeds[positions].view(np.int64)]))
    candidates = np.concatenate(candidates, axis=1)
    positions, seeds = candidates[:, np.argsort(candidates[0], kind="stable")]

    offsets = np.searchsorted(positions, words.offsets)
    positions -= words.offsets[arrays.row_indices(offsets)]
    columns = (
        *batch.drop_columns("text").columns,
        arrays.to_list_array(words.hashes.view(np.int64), words.offsets),
        arrays.to_list_array(seeds, offsets),
        arrays.to_list_array(positions.astype(np.int32), offsets),
    )
    return tuple(column.filter(np.diff(offsets) > 0) for column in columns)


def _verify_alignments(
    batches: Iterator[pa.RecordBatch], settings: OverlapSettings
) -> Iterator[pa.RecordBatch]:
    """Check each alignment with a sliding window and merge overlapping matches into spans."""
    for batch in batches:
        doc_words, offsets = arrays.from_list_array(batch["ours"])
        cum_mismatches = arrays.lengths_to_offsets(
            doc_words != arrays.from_list_array(batch["theirs"])[0]
        )
        rows = arrays.row_indices(offsets)
        starts = np.arange(len(doc_words))
        widths = np.minimum(batch["item_length"].to_numpy(), settings.window)[rows]
        ends = starts + widths
        max_mismatches = np.where(widths == settings.window, settings.substitutions, 0)
        mismatches = cum_mismatches.take(ends, mode="clip") - cum_mismatches[starts]
        is_match = (ends <= offsets[rows + 1]) & (mismatches <= max_mismatches)
        rows = rows[is_match]
        starts = starts[is_match]
        ends = ends[is_match]

        is_start = arrays.run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_start]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]
        matches = batch.take(rows)
        span_offsets = starts - offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": matches["doc_id"],
                "item_id": matches["item_id"],
                "start": matches["start"].to_numpy() + span_offsets,
                "end": matches["start"].to_numpy() + span_offsets + ends - starts,
                "item_start": matches["item_start"].to_numpy() + span_offsets,
                "substitutions": cum_mismatches[ends] - cum_mismatches[starts],
            }
        )
