"""Helpers for document spans: zero-based, end-exclusive ``(doc_id, start, end)`` rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from devicetrail.functions.expressions import evaluate_once

SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge a document's overlapping or adjacent spans, computing ``aggregates`` per result."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    run_start = F.max(when(col("opens"), col("start")))
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn(
            "run", run_start.over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("doc_id", "run")
        .agg(F.max("end").alias("end"), *aggregates)
        .withColumnRenamed("run", "start")
    )


def collect_sorted_spans() -> Column:
    """Return an aggregate expression that collects a group's spans into a sorted array."""
    return sort_array(collect_list(struct("start", "end")))


def spans_or_empty(spans_col: str) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans_col, array().cast(SPAN_LIST_TYPE))


def total_span_bytes(spans: Column) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(text_col: str, spans: Column) -> Column:
    """Return the text as bytes with ``spans`` removed. The spans must be sorted and disjoint."""
    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array(octet_length(text_col)))

    def concat_gaps(data: Column) -> Column:
        # array_join only accepts strings, but casts between string and binary preserve the bytes.
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "")

    remaining_text = evaluate_once(col(text_col).cast("binary"), concat_gaps)
    return (
        when(size(spans) == 0, col(text_col)).otherwise(remaining_text).cast("binary")
    )
