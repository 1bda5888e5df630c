"""Unigram language model with add-one smoothing, used as the baseline for other models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, zeroifnull

from devicetrail.llm import arrays
from devicetrail.llm.corpus import Columns, map_text_partitions, map_texts, select_texts
from devicetrail.llm.tables import store, stored
from devicetrail.llm.words import Words, split_words
from devicetrail.plans.layout import MEBIBYTE


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts for the language models: lowercase ASCII letters and split on whitespace."""
    return split_words(pc.ascii_lower(texts))


@stored
def score_unigrams(
    documents: DataFrame, training: DataFrame, broadcast_words: int = 4_000_000
) -> DataFrame:
    """Score each document's words, plus one end token, using counts from all of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, the sum of
    ``log10((count + 1) / (train_tokens + distinct tokens + 1))``. Counts are broadcast for words
    with a relative frequency above ``1 / broadcast_words``, so the broadcast holds fewer than
    ``broadcast_words`` entries. Counts for all other words are looked up with a join.

    A null or empty text consists of just the end token, and long texts are not truncated. Rows
    without an id are dropped, duplicate rows count as one document, other columns are ignored, and
    empty input returns no rows.
    """
    training = select_texts(training)
    partial_counts = map_text_partitions(
        training, _count_words, "word long, n long", 2 * MEBIBYTE
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    vocab_size, num_words = counts.agg(count("*"), zeroifnull(F.sum("n"))).first()
    num_end_tokens = training.count()
    num_tokens = num_words + num_end_tokens
    vocab_size = vocab_size + min(num_end_tokens, 1)

    is_frequent = col("n") > num_tokens // broadcast_words
    partial_scores = store(
        _score_frequent_words(select_texts(documents), counts.filter(is_frequent))
    )
    rare_scores = (
        partial_scores.select("doc_id", explode("rare").alias("word"))
        .join(counts.filter(~is_frequent), "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("rare_sum")
        )
    )
    log_numerator = col("log_sum") + col("rare_sum") + log10(lit(num_end_tokens + 1))
    log_denominator = col("n_tokens") * log10(lit(num_tokens + vocab_size + 1))
    return (
        partial_scores.drop("rare")
        .join(rare_scores, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            "n_tokens",
            (col("known") + col("rare_known") + min(num_end_tokens, 1)).alias(
                "n_known"
            ),
            lit(num_tokens).cast("long").alias("train_tokens"),
            (log_numerator - log_denominator).alias("base_score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for words, counts in arrays.count_keys(
        tokenize_words(batch["text"]).hashes for batch in batches
    ):
        yield words.view(np.int64), counts


def _score_frequent_words(texts: DataFrame, frequent_counts: DataFrame) -> DataFrame:
    """Sum the smoothed log counts of each text's frequent words, and list its remaining words."""
    hashes, counts = (column.to_numpy() for column in frequent_counts.toArrow().columns)
    order = np.argsort(hashes.view(np.uint64))
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (hashes.view(np.uint64)[order], np.log10(counts[order] + 1))
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_words(batch["text"])
        unique, inverse = arrays.distinct(words.hashes)
        log_counts = arrays.lookup_sorted(*broadcast_lookup.value, unique, 0)[inverse]
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        lengths = np.diff(words.offsets)
        return (
            *(batch["doc_id"], lengths + 1, lengths - np.diff(rare_offsets)),
            arrays.row_sums(log_counts, words.offsets),
            arrays.to_list_array(
                words.hashes[rare_indices].view(np.int64), rare_offsets
            ),
        )

    schema = "doc_id long, n_tokens long, known long, log_sum double, rare array<long>"
    return map_texts(texts, score_batch, schema, 2 * MEBIBYTE)
