"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan has a
numbered slot for every piece, looked up by the piece's length and its rank within that length.
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from devicetrail.llm import arrays
from devicetrail.llm.configuration_lp import Configuration, plan_sequences
from devicetrail.llm.tables import store
from devicetrail.llm.tokenizing import TokenizerConfig, tokenize_into_pieces

PIECES_PER_GROUP = 2_000
_MAX_GROUPS = 50_000


def pack_documents(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences of at most ``capacity`` tokens.

    Returns the columns of ``tokenize_into_pieces`` plus ``sequence_id`` and the ``offset`` within
    that sequence, contiguous from 0. Equal-length pieces are assigned slots based on their ids, so
    the result does not depend on partitioning.

    Null or empty text produces one piece containing only the end token. Only texts longer than a
    sequence are split. Rows with a null id are dropped, duplicate rows count as one document, and
    extra columns are ignored. Empty input returns no rows.
    """
    return pack_pieces(
        store(tokenize_into_pieces(documents, tokenizer_config, capacity)), capacity
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized ``(doc_id, piece, length)`` rows."""
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        length_counts[length] = count
    ranked_df = _rank_within_lengths(pieces, length_counts, pieces_per_group)
    packed_df = ranked_df.withColumn(
        "_slot", _slot_for_rank(plan_sequences(length_counts), length_counts)
    )
    return packed_df.select(*pieces.drop("sequence_id", "offset").columns, "_slot.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", flatten("pieces.ids"), "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _rank_within_lengths(
    pieces: DataFrame, length_counts: np.ndarray, pieces_per_group: int
) -> DataFrame:
    """Add a zero-based rank within each length, salting frequent lengths to avoid skew."""
    group_counts = np.clip(-(-length_counts // pieces_per_group), 1, _MAX_GROUPS)
    groups_by_length = from_json(lit(str(group_counts.tolist())), "array<int>")
    num_groups = get(groups_by_length, col("length").cast("int"))
    salt = pmod(xxhash64("doc_id", "piece"), num_groups)
    salted_df = pieces.withColumn("_group", salt)
    group_keys = ["length", "_group"]

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("_group"))
    group_offsets = (
        salted_df.groupBy(group_keys)
        .count()
        .select(*group_keys, (running_total - col("count")).alias("_first"))
    )
    rank_in_group = (
        row_number().over(Window.partitionBy(group_keys).orderBy("doc_id", "piece")) - 1
    )
    return salted_df.join(group_offsets, group_keys).withColumn(
        "_rank", col("_first") + rank_in_group
    )


def _slot_for_rank(plan: Counter[Configuration], length_counts: np.ndarray) -> Column:
    """Map each piece's length and rank to its ``sequence_id`` and ``offset``.

    A *run* is the set of slots at the same position in all sequences that share a configuration.
    """
    runs, first_sequence_id = [], 0
    for configuration, count in sorted(plan.items()):
        for length, end in zip(configuration, accumulate(configuration), strict=True):
            runs.append((length, count, first_sequence_id, end - length))
        first_sequence_id += count
    _, counts, first_sequence_ids, offsets = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    first_slot_by_run = arrays.lengths_to_offsets(counts)
    first_slot_by_length = arrays.lengths_to_offsets(length_counts)

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = first_slot_by_length[lengths.to_numpy()] + ranks.to_numpy()
        run_indices = arrays.row_indices(first_slot_by_run, slots)
        sequence_ids = (
            first_sequence_ids[run_indices] + slots - first_slot_by_run[run_indices]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_indices]], ["sequence_id", "offset"]
        )

    return lookup_slot("length", "_rank")
