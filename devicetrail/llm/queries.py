"""Corpus queries with production settings. Each takes a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, where required,
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from devicetrail.llm.chunk_dedup import remove_repeated_chunks
from devicetrail.llm.context_mixing import fit_context_model, score_texts
from devicetrail.llm.corpus import in_fold
from devicetrail.llm.decontamination import flag_contaminated
from devicetrail.llm.jaccard_join import jaccard_classes
from devicetrail.llm.language_id import fit_language_models, identify_languages
from devicetrail.llm.line_dedup import remove_similar_lines
from devicetrail.llm.nearest_neighbours import build_index, search_index
from devicetrail.llm.packing import pack_pieces
from devicetrail.llm.spans import total_span_bytes
from devicetrail.llm.suffix_dedup import remove_repeated_substrings
from devicetrail.llm.tables import store
from devicetrail.llm.tokenizing import (
    TokenizerConfig,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from devicetrail.llm.toxicity import fit_toxicity_model, score_toxicity
from devicetrail.llm.unigram import score_unigrams
from devicetrail.sources.tables import table_path

SEQUENCE_LENGTH = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return removal statistics per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        total_span_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at 0.8 Jaccard similarity on five-word shingles."""
    return jaccard_classes(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and count toxic passages per document, holding out a fifth of the labels."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        *("doc_id", is_held_out.alias("held_out"), "score", "predicted"),
        size("passages").alias("n_passages"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report duplication statistics."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_repeated",
        total_span_bytes(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        "text",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most 3 word substitutions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, listing the removals per document."""
    return remove_similar_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        size("removed").alias("n_removed"),
        col("removed").alias("removed_lines"),
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and context-mixing models, holding out a seventh."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(7, 2)
    train_documents = documents.filter(~is_held_out)
    context_scores = score_texts(documents, fit_context_model(train_documents))
    return (
        score_unigrams(documents, train_documents)
        .join(context_scores, "doc_id")
        .select(
            *(
                "doc_id",
                is_held_out.alias("held_out"),
                "n_tokens",
                "n_known",
                "train_tokens",
            ),
            *("base_score", "score", "bits_per_byte"),
        )
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(4, 2)
    return identify_languages(
        documents, fit_language_models(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "bits_per_char",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest other embeddings."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), count=5
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, listing each piece with a CRC-32 checksum instead of its token ids."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, TokenizerConfig(path, end_id=0, by_word=True), SEQUENCE_LENGTH
    )
    return pack_pieces(store(pieces.drop("ids")), SEQUENCE_LENGTH)
