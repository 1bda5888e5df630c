"""Self-join a corpus on the Jaccard similarity of word n-grams.

Documents with identical word sequences are deduplicated first, with the minimum id as their
representative. MinHash LSH then assigns the distinct texts to buckets. Buckets with the same
minimum id form one *group*, so a text is shuffled about once, not once per band or candidate pair.
Large groups are split into blocks, and a task verifies the candidates in a pair of blocks, a
*tile*, against their full n-gram sets. Candidate pairs exist only as cells in a tile's matrix and
are never materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from devicetrail.llm import arrays
from devicetrail.llm.banding import Banding
from devicetrail.llm.corpus import (
    Columns,
    replace_invalid_utf8,
    map_texts,
    select_texts,
)
from devicetrail.llm.tables import salted_join, join_shuffled, store, stored
from devicetrail.llm.union_find import union_find
from devicetrail.llm.words import split_lowercase_words, word_ngrams
from devicetrail.plans.components import find_min_reachable_nodes
from devicetrail.plans.layout import MEBIBYTE

_MAX_BANDS = 63
_NGRAMS_PER_MATMUL = 2048


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold, target recall and per-task block sizes for the Jaccard join.

    Text is lowercased and split on whitespace. ``recall`` is the probability that a pair exactly
    at the threshold becomes a candidate. Block sizes do not affect the result.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 128
    texts_per_block: int = 1024
    words_per_block: int = 400_000

    def __post_init__(self):
        if self.ngram < 1 or self.banding.bands > _MAX_BANDS:
            raise ValueError(
                f"n-grams need a word, and at most {_MAX_BANDS} bands are possible"
            )

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.most_hashes)


@stored
def jaccard_classes(
    documents: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Returns ``doc_id``, ``class_id`` (the minimum id in the component) and ``n_links`` (the number
    of other similar documents, including exact duplicates). The threshold is inclusive.

    Texts shorter than one n-gram match only their exact duplicates. Null texts and texts with no
    words never match. Long texts are not truncated. Rows with a null id are dropped, duplicate rows
    count once, extra columns are ignored, and an empty input gives an empty result.
    """
    settings = settings or JaccardSettings()
    texts = replace_invalid_utf8(select_texts(documents))
    signatures, variants = _compute_signatures(texts, settings)
    schema = "node long, root long, links long"
    star_edges = store(
        _verify_candidates(texts, variants, settings, _summarize_tile, schema)
    )

    roots = union_find(
        star_edges.filter("node != root").select("node", "root").toDF("left", "right")
    )
    labels = roots.groupBy("root").agg(
        F.min("node").alias("class_id"), count("*").alias("uses")
    )
    components = salted_join(roots, store(labels), "root", xxhash64("node"))
    variant_stats = (
        variants.select("digest", "node", "uses")
        .join(components.select("node", "class_id"), "node", "left")
        .join(
            star_edges.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
    )
    doc_digests = signatures.select("doc_id", "digest")
    return salted_join(
        doc_digests, store(variant_stats), "digest", xxhash64("doc_id")
    ).select(
        "doc_id",
        coalesce("class_id", "node").alias("class_id"),
        (col("uses") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


@stored
def jaccard_pairs(
    documents: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Return the edges of ``jaccard_classes`` as ``(left_id, right_id, jaccard)``, smaller id first.

    An exact duplicate is paired only with the minimum id for its text, which represents it in all
    other pairs. Output size is still quadratic in the size of a cluster of distinct, similar texts.
    """
    settings = settings or JaccardSettings()
    texts = replace_invalid_utf8(select_texts(documents))
    signatures, variants = _compute_signatures(texts, settings)
    schema = "left_id long, right_id long, jaccard double"
    doc_variants = salted_join(
        signatures.select("doc_id", "digest"), variants, "digest", F.hash("doc_id")
    )
    return _verify_candidates(
        texts, variants, settings, _list_tile_pairs, schema
    ).union(doc_variants.filter("node != doc_id").select("node", "doc_id", lit(1.0)))


def _compute_signatures(
    texts: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return signatures per document and per distinct text, with its minimum id as ``node``."""
    batch_fn = partial(
        _compute_batch_signatures, ngram=settings.ngram, banding=settings.banding
    )
    schema = "doc_id long, digest binary, words long, bands array<long>"
    signatures = map_texts(texts, batch_fn, schema, MEBIBYTE // 2)
    unique_digest = col("doc_id").cast("string").cast("binary")
    signatures = store(
        signatures.withColumn(
            "digest", when(col("words") > 0, col("digest")).otherwise(unique_digest)
        )
    )
    variants = signatures.groupBy("digest", "words", "bands").agg(
        F.min("doc_id").alias("node"), count("*").alias("uses")
    )
    return signatures, store(variants)


def _compute_batch_signatures(
    batch: pa.RecordBatch, ngram: int, banding: Banding
) -> Columns:
    words = split_lowercase_words(batch["text"])
    digests = [
        xxhash.xxh3_128_digest(doc)
        for doc in np.split(words.hashes, words.offsets[1:-1])
    ]
    ngrams, offsets = word_ngrams(words, ngram)
    ngrams, has_ngrams = ngrams.astype(np.uint32), np.diff(offsets) > 0
    starts = offsets[:-1][has_ngrams]

    multipliers = arrays.deterministic_random_uint64(banding.hashes).astype(
        np.uint32
    ) | np.uint32(1)
    minhashes = np.stack(
        [np.minimum.reduceat(ngrams * m, starts) for m in multipliers], axis=1
    )
    mixed_hashes = arrays.mix64(
        minhashes + arrays.deterministic_random_uint64(banding.hashes)
    )
    bands = mixed_hashes.reshape(-1, banding.rows).sum(axis=1).view(np.int64)
    band_lists = arrays.to_list_array(
        bands, arrays.lengths_to_offsets(has_ngrams * banding.bands)
    )
    return batch["doc_id"], digests, np.diff(words.offsets), band_lists


def _verify_candidates(
    texts: DataFrame,
    variants: DataFrame,
    settings: JaccardSettings,
    output_fn: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Find the similar pairs in each tile and convert them to result rows with ``output_fn``."""
    assignments = _assign_blocks(variants, settings).join(
        variants.drop("digest"), "node"
    )
    tiles = (
        join_shuffled(texts.withColumnRenamed("doc_id", "node"), assignments, "node")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *("group", "block", "node", "uses", "bands", "own_bands", "text"),
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
    )
    return tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: output_fn(tile, *_find_tile_edges(tile, settings)), schema
    )


@stored
def _assign_blocks(variants: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each text a block in each of its groups, with a bitmask of the bands in that group."""
    band_rows = variants.select(
        "node", "words", posexplode("bands").alias("band", "bucket")
    )
    buckets = band_rows.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("uses")
    )
    members = store(
        salted_join(
            band_rows, store(buckets.filter("uses > 1")), "bucket", xxhash64("node")
        )
        .groupBy("group", "node", "words")
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("own_bands"))
    )
    groups = members.groupBy("group").agg(
        count("*").alias("uses"), _block_count(settings)
    )
    return salted_join(members, store(groups), "group", xxhash64("node")).selectExpr(
        "group", "node", "own_bands", "blocks", "pmod(hash(node), blocks) AS block"
    )


def _block_count(settings: JaccardSettings) -> Column:
    blocks_needed = greatest(
        count("*") / settings.texts_per_block, F.sum("words") / settings.words_per_block
    )
    return least(ceil(blocks_needed), count("*")).cast("int").alias("blocks")


def _find_tile_edges(
    tile: pa.Table, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each similar pair assigned to this tile.

    A pair is assigned to the group of its first matching band, so it is verified only once.
    """
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    bands = arrays.from_list_array(tile["bands"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    band_masks = tile["own_bands"].to_numpy()[left, None]

    unmatched = (left[:, None] < right) | (low[0] != high[0])
    is_candidate = np.zeros_like(unmatched)
    for band, buckets in enumerate(bands.T):
        first_match = unmatched & (buckets[left, None] == buckets[right])
        is_candidate |= first_match & (band_masks >> band & 1 == 1)
        unmatched ^= first_match
    rows, columns = np.nonzero(is_candidate)
    if not len(rows):
        return rows, columns, np.empty(0)

    sizes, overlaps = _compute_set_overlaps(
        tile["text"].combine_chunks(), left, right, settings.ngram
    )
    intersection = overlaps[rows, columns]
    left = left[rows]
    right = right[columns]
    jaccard = intersection / (sizes[left] + sizes[right] - intersection)
    is_similar = jaccard >= settings.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _compute_set_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the left-by-right matrix of intersection sizes."""
    ngrams, offsets = word_ngrams(split_lowercase_words(texts), ngram)
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    packed_keys = np.sort(ngram_ids * len(texts) + arrays.row_indices(offsets))
    ngram_ids, rows = np.divmod(
        packed_keys[arrays.run_start_mask(packed_keys)], len(texts)
    )
    sizes = np.bincount(rows, minlength=len(texts))

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    rows = rows[is_shared]
    ngram_ids = np.cumsum(arrays.run_start_mask(ngram_ids[is_shared])) - 1
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, ngram_ids.max(initial=-1) + 1, _NGRAMS_PER_MATMUL):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAMS_PER_MATMUL]))
        incidence = np.zeros((len(texts), ngram_ids[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], ngram_ids[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return sizes, overlaps


def _summarize_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each matched text's component root and similar-document count within the tile."""
    nodes = tile["node"].to_numpy()
    weights = tile["uses"].to_numpy()
    degrees = np.bincount(left, weights[right], len(tile)) + np.bincount(
        right, weights[left], len(tile)
    )
    roots = nodes[find_min_reachable_nodes(len(tile), left, right)]
    star_edges = pa.table(
        {"node": nodes, "root": roots, "links": degrees.astype(np.int64)}
    )
    return star_edges.filter(degrees > 0)


def _list_tile_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    min_ids, max_ids = np.sort(tile["node"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table({"left_id": min_ids, "right_id": max_ids, "jaccard": jaccard})
