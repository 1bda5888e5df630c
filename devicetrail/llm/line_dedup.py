"""Exact and near-duplicate line removal using only DataFrame functions.

Each line gets a MinHash signature over all its character shingles. Lines that match in an LSH band
and are close in the rest of the signature become candidates. Candidates are verified by exact
Jaccard similarity, and verified pairs are clustered with union-find. A line's text is identified by
its 64-bit hash, called its *node*.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    nvl2,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from devicetrail.functions.expressions import evaluate_once
from devicetrail.llm.arrays import deterministic_random_uint64
from devicetrail.llm.banding import Banding
from devicetrail.llm.corpus import select_texts
from devicetrail.llm.tables import (
    with_bloom_filter_flag,
    salted_join,
    join_shuffled,
    store,
    stored,
)
from devicetrail.llm.union_find import replace_with_roots, contract_links, union_find
from devicetrail.plans.layout import with_column_evaluated_once

_DENSIFICATION_STEPS = 3
_LINES_PER_SALT = 500
# Each bin's slot holds a filled flag above the low bits of its minimum, or 0 if the bin is empty.
_MINHASH_SLOT_BITS = 7
_MINHASH_FILLED_FLAG = 1 << _MINHASH_SLOT_BITS - 1
_MINHASH_SLOTS_PER_WORD = 63 // _MINHASH_SLOT_BITS
_BITMAP_COLUMNS = [f"bits{word}" for word in range(16)]
_PAIR_COLUMNS = ("left_node", "right_node", "left_size", "right_size")


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for near-duplicate line detection.

    Lines are similar if the Jaccard similarity of their ``shingle``-character shingles is at least
    ``threshold``. ``recall`` is the probability that a pair exactly at the threshold becomes a
    candidate.
    """

    shingle: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    most_hashes: int = 40

    def __post_init__(self):
        if self.shingle < 1:
            raise ValueError("a shingle needs at least one character")

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.most_hashes)

    def most_differing(self, num_filled: int) -> int:
        """Return the mismatch limit for similar lines, given ``num_filled`` bins filled by either.

        At most one in a million pairs exactly at the threshold exceeds the limit, and the miss
        rate is never more than the margin by which banding exceeds ``recall``.
        """
        max_miss_rate = min(1e-6, self.banding.recall(self.threshold) - self.recall)
        match_probs = (
            math.comb(num_filled, k)
            * self.threshold**k
            * (1 - self.threshold) ** (num_filled - k)
            for k in range(num_filled)
        )
        return sum(tail > max_miss_rate for tail in itertools.accumulate(match_probs))


def remove_similar_lines(
    documents: DataFrame, settings: LineDedupConfig | None = None
) -> DataFrame:
    """Keep one line per connected component of similar lines, within and across documents.

    Returns ``doc_id``, the zero-based ``removed`` line numbers and the remaining ``text``. Each
    component keeps its first line, ordered by ``doc_id`` and then line number.

    Text is split on line feeds. Blank lines are always kept, lines shorter than a shingle match
    only exact duplicates, and long lines are shingled in full. Null text is treated as one blank
    line. Rows with a null id are dropped, duplicate rows count as one document, and extra columns
    are ignored. Empty input returns no rows.
    """
    removals = find_similar_lines(documents, settings)
    return join_shuffled(select_texts(documents), removals, "doc_id", "left").select(
        "doc_id",
        coalesce("removed", array().cast("array<int>")).alias("removed"),
        text_without_removed_lines().alias("text"),
    )


def text_without_removed_lines() -> Column:
    """Drop the lines in the sorted ``removed`` array from ``text``. A null array drops nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend("removed", -1)
        upper_bounds = array_append("removed", F.size(lines))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
        )
        return array_join(flatten(segments), "\n")

    return nvl2(
        "removed", evaluate_once(split("text", "\n"), join_remaining_lines), col("text")
    )


@stored
def find_similar_lines(
    documents: DataFrame, settings: LineDedupConfig | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``removed`` as in ``remove_similar_lines``, for affected documents."""
    settings = settings or LineDedupConfig()
    lines = _explode_lines(select_texts(documents))
    members = _build_bucket_members(lines, settings)
    return _find_duplicate_lines(
        lines.drop("line"), _cluster_similar_lines(members, lines, settings)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Fast path: the first character identifies most non-blank lines without running the regex.
    is_non_blank = (col("line") >= "!") | col("line").rlike(r"\S")
    return lines.filter(is_non_blank).withColumn("node", xxhash64("line"))


def _compute_minhash_signatures(
    lines: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return the node, occurrence count, packed signature and band hashes of each distinct line.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once and
    assigned to a single bin. Empty bins are densified from other bins in the same order for all
    lines (Shrivastava, 2017), falling back to the line's overall minimum.
    """
    num_bins = settings.banding.hashes
    rows_per_band = settings.banding.rows
    signature_cols = _signature_columns(settings)
    # Slice shingles from UTF-16 bytes, which can be indexed without scanning from the start.
    shingle_bytes = 2 * settings.shingle
    min_exprs = (
        expr(f"min(value) FILTER (WHERE bin = {i}) AS bin{i}") for i in range(num_bins)
    )
    minhashes = (
        lines.selectExpr("node", "encode(line, 'UTF-16LE') AS wide")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(wide) - {shingle_bytes - 1}, 1), 2)) AS at",
        )
        .selectExpr(
            "node", "at", f"xxhash64(substring(wide, at, {shingle_bytes})) AS hash"
        )
        .selectExpr(
            "*",
            "int(hash >> 32) AS value",
            f"int((hash & 65535) * {num_bins} >> 16) AS bin",
        )
        .groupBy("node")
        .agg(expr("count(*) FILTER (WHERE at = 1) AS copies"), *min_exprs)
    )
    bin_cols = minhashes.columns[2:]
    # Referencing every column twice makes codegen emit a separate method for each projection.
    # Combined into one method, these projections would be too large for the JVM to compile.
    passthrough_exprs = [
        f"least({name}, {name}) AS {name}"
        for name in ("node", "copies", *signature_cols)
    ]
    packed_exprs = map(
        _pack_signature_word,
        itertools.batched(bin_cols, _MINHASH_SLOTS_PER_WORD),
        signature_cols,
    )
    minhashes = minhashes.selectExpr(*passthrough_exprs[:2], *packed_exprs, *bin_cols)
    for source_bins in np.argsort(
        deterministic_random_uint64(_DENSIFICATION_STEPS * num_bins).reshape(
            -1, num_bins
        )
    ):
        densify_exprs = (
            f"coalesce(bin{i}, bin{source_bins[i]}) AS bin{i}" for i in range(num_bins)
        )
        minhashes = minhashes.selectExpr(*passthrough_exprs, *densify_exprs)
    minhashes = minhashes.withColumn("overall", least(*bin_cols, lit(None)))
    dense_bins = [coalesce(name, "overall") for name in bin_cols]
    bands = (
        xxhash64(lit(i), *dense_bins[i : i + rows_per_band])
        for i in range(0, num_bins, rows_per_band)
    )
    return minhashes.select(
        "node",
        "copies",
        *signature_cols,
        *(band.alias(f"band{i}") for i, band in enumerate(bands)),
    )


def _signature_columns(settings: LineDedupConfig) -> list[str]:
    return [
        f"marks{i}"
        for i in range(math.ceil(settings.banding.hashes / _MINHASH_SLOTS_PER_WORD))
    ]


def _pack_signature_word(bins: tuple[str, ...], word: str) -> str:
    slots = (
        f"coalesce({name} & {_MINHASH_FILLED_FLAG - 1}L | {_MINHASH_FILLED_FLAG}L, 0L)"
        for name in bins
    )
    return (
        " | ".join(
            f"({slot} << {i * _MINHASH_SLOT_BITS})" for i, slot in enumerate(slots)
        )
        + f" AS {word}"
    )


def _signatures_are_close(settings: LineDedupConfig) -> Column:
    """Check whether the signatures of ``one`` and ``other`` are within the bin mismatch limit."""
    slot_lsbs = sum(1 << i * _MINHASH_SLOT_BITS for i in range(_MINHASH_SLOTS_PER_WORD))
    flag_mask = slot_lsbs * _MINHASH_FILLED_FLAG
    value_mask = slot_lsbs * (_MINHASH_FILLED_FLAG - 1)
    filled_exprs, mismatch_exprs = [], []
    for word in _signature_columns(settings):
        filled_exprs.append(f"bit_count((one.{word} | other.{word}) & {flag_mask}L)")
        # The addition carries any differing low bit of a slot into its top bit.
        xor_expr = f"(one.{word} ^ other.{word})"
        mismatch_exprs.append(
            f"bit_count(((({xor_expr} & {value_mask}L) + {value_mask}L) | {xor_expr}) & {flag_mask}L)"
        )
    mismatch_limits = lit(
        [settings.most_differing(n) for n in range(settings.banding.hashes + 1)]
    )
    return expr(" + ".join(mismatch_exprs)) <= get(
        mismatch_limits, expr(" + ".join(filled_exprs))
    )


@stored
def _build_bucket_members(lines: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return candidate ``(bucket, node)`` rows with each bucket's ``leader`` and size (``uses``).

    The leader is the most frequent line. It is usually the original, and so the closest match for
    its variants.
    """
    members = _find_candidates(lines, settings)
    leader = max_by("node", expr("copies << 24 | node >>> 40")).alias("leader")
    leaders = store(
        members.groupBy("bucket")
        .agg(leader, count("*").alias("uses"))
        .filter("uses > 1")
    )
    return salted_join(members.select("bucket", "node"), leaders, "bucket", col("node"))


@stored
def _find_candidates(lines: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Return ``(bucket, node, copies)`` for lines with a close signature match in the same bucket.

    Most lines that share a bucket have only a few frequent shingles in common. Filtering them out
    avoids shuffling and re-shingling their text. Oversized buckets bypass the filter, because
    comparing a large near-duplicate cluster with its leader is far cheaper than checking all pairs.
    """
    signatures = store(_compute_minhash_signatures(lines, settings))
    signature_cols = _signature_columns(settings)
    bucket_col = explode(array(*signatures.columns[2 + len(signature_cols) :])).alias(
        "bucket"
    )
    entries = signatures.select("node", "copies", *signature_cols, bucket_col)
    shared_buckets = store(
        entries.groupBy("bucket").agg(count("*").alias("uses")).filter("uses > 1")
    )
    prefiltered_df = (
        with_bloom_filter_flag(entries, shared_buckets, "bucket")
        .filter("possible")
        .drop("possible")
    )
    oversized_buckets = shared_buckets.filter(col("uses") > _LINES_PER_SALT)
    # Each line in an oversized bucket gets its own salt and matches itself. Wrapping the salt in a
    # generator keeps the plan identical on both sides of the join, so they reuse one shuffle.
    salt = explode(array(expr("if(possible, node, 0)"))).alias("piece")
    salted_df = with_bloom_filter_flag(
        prefiltered_df, oversized_buckets, "bucket"
    ).select(*entries.columns, salt)
    keys_match = expr("one.bucket = other.bucket AND one.piece = other.piece")
    is_different_line = expr("one.node != other.node OR one.copies != other.copies")
    is_candidate = expr(
        "one.piece = one.node"
    ) | is_different_line & _signatures_are_close(settings)
    return (
        salted_df.alias("one")
        .join(
            salted_df.alias("other").hint("merge"),
            keys_match & is_candidate,
            "left_semi",
        )
        .select("bucket", "node", "copies")
    )


def _fetch_node_lines(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the ``line`` for each distinct node in a materialized DataFrame.

    Rescanning the corpus uses no extra disk, whereas the candidates may contain most of its text.
    """
    prefiltered_df = with_bloom_filter_flag(lines, nodes, "node").filter("possible")
    distinct_lines = prefiltered_df.groupBy("node").agg(first("line").alias("line"))
    return join_shuffled(distinct_lines, nodes.select("node").distinct(), "node")


def _sketch(lines: DataFrame, shingle: int) -> DataFrame:
    """Return each line's node, shingle set ``size`` and parity bitmap, dropping the text."""
    bitmap_exprs = (
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0)").alias(name)
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        lines.select(
            "node", array_distinct(_shingle_hashes("line", shingle)).alias("shingles")
        )
        .selectExpr("node", "size(shingles) AS size", "shingles")
        .selectExpr("node", "size", "explode_outer(shingles) AS hash")
        .selectExpr(
            "*", "int(hash >>> 60) AS word", "shiftleft(1L, int(hash & 63)) AS bit"
        )
        .groupBy("node", "size")
        .agg(*bitmap_exprs)
    )


def _shingle_hashes(line_col: str, size: int) -> Column:
    """Hash every shingle of ``size`` characters, or the whole line if it is shorter."""

    def hash_shingles(encoded: Column) -> Column:
        last_start = greatest(length(encoded) - (4 * size - 1), lit(1))
        starts = sequence(lit(1), last_start, lit(4))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, 4 * size))
        )

    return evaluate_once(encode(line_col, "UTF-32"), hash_shingles)


@stored
def _cluster_similar_lines(
    members: DataFrame, lines: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return ``(node, root)`` for every line that is similar to a different line.

    The first pass verifies each line only against its bucket leaders, which connects near-duplicate
    clusters of any size. The second pass compares lines outside a bucket's largest cluster with the
    rest of the bucket, so a candidate pair is skipped only if it is already connected.
    """
    sketches = store(_sketch(_fetch_node_lines(members, lines), settings.shingle))
    members = members.filter("node != leader")
    roots = union_find(
        _verify_pairs(_find_leader_pairs(members, sketches, settings), lines, settings)
    )
    edges = _verify_pairs(
        _find_unresolved_pairs(members, roots, sketches, settings), lines, settings
    )
    merged_roots = union_find(store(contract_links(edges, roots)))
    return (
        replace_with_roots(roots, "root", merged_roots).union(merged_roots).distinct()
    )


@stored
def _find_leader_pairs(
    members: DataFrame, sketches: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return the distinct line-leader pairs that pass the bitmap filter."""
    pairs = members.select(
        least("leader", "node"), greatest("leader", "node")
    ).distinct()
    pairs = pairs.toDF("left_node", "right_node")
    for side in ("left", "right"):
        pairs = join_shuffled(pairs, _prefix_columns(sketches, side), f"{side}_node")
    return pairs.filter(_passes_bitmap_filter(settings.threshold)).select(
        *_PAIR_COLUMNS
    )


@stored
def _find_unresolved_pairs(
    members: DataFrame, roots: DataFrame, sketches: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return the distinct same-bucket pairs that are not connected and pass the bitmap filter."""
    # Skip buckets of two: their only pair includes the leader and has already been checked.
    initial_roots = members.filter("uses > 2").selectExpr(
        "bucket", "node", "node AS root"
    )
    member_roots = store(replace_with_roots(initial_roots, "root", roots))
    multi_cluster_buckets = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root")).alias("largest"),
            F.sum("count").alias("uses"),
        )
        .filter("largest.count < uses")
    )
    unresolved_df = salted_join(
        member_roots, store(multi_cluster_buckets), "bucket", col("node")
    ).selectExpr(
        *("bucket", "node", "root", "root != largest.root AS outside"),
        f"ceil(uses / {_LINES_PER_SALT}) AS pieces",
    )
    unresolved_df = store(join_shuffled(unresolved_df, sketches, "node"))
    salted_df = unresolved_df.selectExpr("*", "pmod(node, pieces) AS piece")
    replicated_df = unresolved_df.filter("outside").selectExpr(
        "*", "explode(sequence(0, pieces - 1)) AS piece"
    )
    left = _prefix_columns(salted_df, "left")
    right = _prefix_columns(replicated_df, "right")
    is_unresolved = expr(
        "left_bucket = right_bucket AND left_piece = right_piece AND left_root != right_root "
        "AND (left_node < right_node OR NOT left_outside)"
    )
    pairs = left.join(
        right.hint("merge"), is_unresolved & _passes_bitmap_filter(settings.threshold)
    )
    return pairs.select(*_PAIR_COLUMNS).distinct()


def _prefix_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.toDF(*(f"{side}_{name}" for name in rows.columns))


def _passes_bitmap_filter(threshold: float) -> Column:
    """Build a cheap similarity prefilter with no false negatives.

    Each differing bit implies a shingle that is in only one of the two sets.
    """
    hamming_expr = " + ".join(
        f"bit_count(left_{word} ^ right_{word})" for word in _BITMAP_COLUMNS
    )
    max_distance = expr("left_size + right_size") * (1 - threshold) / (1 + threshold)
    return expr(hamming_expr) < max_distance + 1


@stored
def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return ``(left, right)`` nodes for the materialized pairs that meet the Jaccard threshold."""
    nodes = pairs.select(explode(array("left_node", "right_node")).alias("node"))
    lines = store(_fetch_node_lines(nodes, lines))
    for side in ("left", "right"):
        pairs = join_shuffled(pairs, _prefix_columns(lines, side), f"{side}_node")
    shingle_sets = (
        _shingle_hashes(line_col, settings.shingle)
        for line_col in ("left_line", "right_line")
    )
    overlap_df = with_column_evaluated_once(
        pairs, "shared", F.size(array_intersect(*shingle_sets))
    )
    jaccard = expr("shared / (left_size + right_size - shared)")
    similar_pairs = overlap_df.filter(jaccard >= settings.threshold)
    return similar_pairs.select("left_node", "right_node").toDF("left", "right")


def _find_duplicate_lines(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """List the lines in each document that are not the first occurrence in their cluster."""
    occurrences = store(occurrences)
    position = struct("doc_id", "line_no")
    duplicate_counts = (
        occurrences.groupBy("node").agg(count("*").alias("uses")).filter("uses > 1")
    )
    duplicate_nodes = join_shuffled(duplicate_counts, roots, "node", "full").selectExpr(
        "node", "coalesce(uses, 1) AS uses", "coalesce(root, node) AS root"
    )
    clustered_lines = salted_join(
        occurrences, store(duplicate_nodes), "node", xxhash64(position)
    )
    clustered_lines = store(clustered_lines.select("root", "doc_id", "line_no"))
    first_occurrences = clustered_lines.groupBy("root").agg(
        F.min(position).alias("first"), count("*").alias("uses")
    )
    return (
        salted_join(
            clustered_lines, store(first_occurrences), "root", xxhash64(position)
        )
        .filter(position != col("first"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("line_no")).alias("removed"))
    )
