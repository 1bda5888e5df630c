"""Rankings, shares and exact quantiles over aggregated counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return a row's share of its group total. Use for small groups, such as an OS's versions."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def percentile_from_histogram(
    value_col: str, cumulative_col: str, total_col: str, percent: int
) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(total * percent / 100)``."""
    return F.min(
        when(col(cumulative_col) * 100 >= col(total_col) * percent, col(value_col))
    )
