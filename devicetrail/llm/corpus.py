"""Helpers for normalizing input documents and processing their text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devicetrail.llm.arrays import lengths_to_offsets, run_start_mask
from devicetrail.plans.layout import MEBIBYTE, repartition_small_input

# The output of a batch function: one array per result column.
Columns = tuple[np.ndarray | pa.Array | list, ...]

_ROWS_PER_RESULT_BATCH = 1 << 16


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_col`` for each id.

    The duplicate check reads only the id column, so full rows are not shuffled when ids are unique.
    """
    df = df.where(col(id_col).isNotNull())
    if df.select(id_col).groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(order_col, row_struct.cast("string")))
    return df.groupBy(id_col).agg(max_row.alias("chosen")).select("chosen.*")


def select_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text`` columns."""
    deduped = repartition_small_input(
        deduplicate_by_id(documents.select("doc_id", "text"))
    )
    return deduped.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with U+FFFD ahead of character-level processing."""
    return texts.withColumn("text", make_valid_utf8("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate selecting one fold, assigned by the CRC-32 of the decimal ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def map_text_partitions(
    texts: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition, in batches of about ``batch_bytes`` of ``text``.

    Vectorized code uses many bytes of memory per byte of text, so Spark's batches are too large.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(rebatch_by_size(batches, batch_bytes)):
            result = pa.record_batch(list(columns), schema=arrow_schema)
            for start in range(0, len(result), _ROWS_PER_RESULT_BATCH):
                yield result.slice(start, _ROWS_PER_RESULT_BATCH)

    return texts.mapInArrow(process_partition, spark_schema)


def map_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Apply a stateless ``batch_fn`` to each batch; see ``map_text_partitions``."""
    return map_text_partitions(
        texts, lambda batches: map(batch_fn, batches), schema, batch_bytes
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``batch_bytes`` of the ``text`` column each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.flatnonzero(run_start_mask(byte_offsets // batch_bytes))
        for start, num_rows in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, num_rows)
