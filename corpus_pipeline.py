"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the
last preserve the input schema. Edge cases are handled as elsewhere in ``devicetrail.llm``: rows
without an id are dropped, duplicate rows are deduplicated, null text is treated as empty, and
extra columns pass through regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, struct, when

from devicetrail.llm.corpus import deduplicate_by_id
from devicetrail.llm.decontamination import benchmark_overlaps
from devicetrail.llm.jaccard_join import jaccard_classes
from devicetrail.llm.line_dedup import find_similar_lines, text_without_removed_lines
from devicetrail.llm.queries import build_packing_manifest, read_corpus_table
from devicetrail.llm.tables import join_shuffled, store, stored
from devicetrail.llm.toxicity import fit_toxicity_model, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a toxicity model trained on ``labels`` scores at 0.5 or higher."""
    return _exclude_rejected_docs(
        docs, _get_toxic_doc_ids(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that lose every line.

    ``n_chars`` is recomputed for modified documents.
    """
    nested_df = deduplicate_by_id(docs).select(
        "doc_id", "text", struct("*").dropFields("text")
    )
    joined_df = join_shuffled(
        nested_df.toDF("doc_id", "text", "rest"),
        find_similar_lines(docs),
        "doc_id",
        "left",
    )
    cleaned_df = joined_df.select(
        "rest", "removed", explode(array(text_without_removed_lines())).alias("text")
    )
    is_unchanged = col("removed").isNull()
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("rest.n_chars")).otherwise(length("text")),
    }
    return cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")).select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicate documents.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return _exclude_rejected_docs(
        docs, jaccard_classes(docs).filter("doc_id != class_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    return _exclude_rejected_docs(
        docs, benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


@stored
def _get_toxic_doc_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        score_toxicity(docs, fit_toxicity_model(docs, labels))
        .filter("predicted = 1")
        .select("doc_id")
    )


def _exclude_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    retained_df = join_shuffled(
        deduplicate_by_id(docs), rejected_df.select("doc_id"), "doc_id", "left_anti"
    )
    return retained_df.to(docs.schema)
