"""Working on texts in blocks, each of which fetches the part of a large model that it needs."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devicetrail.llm.corpus import Columns


def assign_blocks(
    texts: DataFrame, block_bytes: int, row_bytes: Column | None = None
) -> tuple[DataFrame, int]:
    """The texts, each with the number of its ``block`` by the hash of its id, and how many.

    A row weighs as much as its ``text``, unless ``row_bytes`` is given.
    """
    row_bytes = octet_length("text") + 1 if row_bytes is None else row_bytes
    total = texts.agg(F.sum(row_bytes)).first()[0] or 0
    count = total // block_bytes + 1
    return texts.withColumn("block", pmod(xxhash64("doc_id"), lit(count))), count


def map_groups(
    tables: list[DataFrame],
    keys: list[str],
    step: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``step`` once per key, on that key's rows in each of one or two tables."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(*groups: pa.Table) -> pa.Table:
        results = [
            pa.record_batch(list(it), schema=arrow_schema) for it in step(*groups)
        ]
        return pa.Table.from_batches(results, arrow_schema)

    # Fresh column ids let one table be derived from the other.
    first, *second = (it.toDF(*it.columns).groupBy(*keys) for it in tables)
    if second:
        return first.cogroup(*second).applyInArrow(
            lambda left, right: run(left, right), struct
        )
    return first.applyInArrow(lambda rows: run(rows), struct)
