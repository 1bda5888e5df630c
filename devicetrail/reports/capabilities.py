"""Reports on typed capability records: operating systems, screen resolutions and test devices.

The reports take pre-aggregated records with a ``record_count``, so they can share one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from devicetrail.functions.capabilities import (
    FLAG_CAPABILITIES,
    RESOLUTION_CAPABILITIES,
)
from devicetrail.operators.lookup import filter_device_class
from devicetrail.plans.aggregates import top_k_per_group
from devicetrail.plans.ordering import with_running_totals


def count_capability_records(records: DataFrame) -> DataFrame:
    """Count records by operating system, version, capability flags and screen resolution."""
    columns = (
        "device_os",
        "device_os_version",
        *FLAG_CAPABILITIES,
        *RESOLUTION_CAPABILITIES,
    )
    return records.groupBy(*columns).agg(count("*").alias("record_count"))


def os_counts(tally: DataFrame) -> DataFrame:
    """Count records per operating system."""
    return _sum_counts_by(tally, ["device_os"])


def os_version_counts(tally: DataFrame) -> DataFrame:
    """Count records per operating system and version. Versions are strings: 13.1 is not 13.10."""
    return _sum_counts_by(tally, ["device_os", "device_os_version"])


def top_handset_resolutions(
    tally: DataFrame, k: int = 5, exclude_tablets: bool = False
) -> DataFrame:
    """The ``k`` commonest screen sizes of handsets, which by default include mobile tablets."""
    device_class = "phone" if exclude_tablets else "handset"
    return _top_resolutions(filter_device_class(tally, device_class), k)


def top_tablet_resolutions(tally: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most common tablet resolutions."""
    return _top_resolutions(filter_device_class(tally, "tablet"), k)


def top_phone_resolutions_by_os(tally: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most common phone resolutions for each operating system."""
    counts = _sum_counts_by(
        filter_device_class(tally, "phone"), ["device_os", *RESOLUTION_CAPABILITIES]
    )
    order_by = [desc("record_count"), *RESOLUTION_CAPABILITIES]
    return top_k_per_group(counts, ["device_os"], order_by, k, "size_rank").select(
        "device_os", "size_rank", *RESOLUTION_CAPABILITIES, "record_count"
    )


def covering_configurations(records: DataFrame, percent: int = 90) -> DataFrame:
    """Return the fewest (device, OS version) pairs that cover ``percent`` of each form factor."""
    version = coalesce("device_os_version", lit("")).alias("device_os_version")
    configurations = (
        records.filter((col("form_factor") != "") & (col("device_id") != ""))
        .groupBy("form_factor", "device_id", version)
        .agg(count("*").alias("record_count"))
    )
    ranked = with_running_totals(
        configurations,
        ["form_factor"],
        [desc("record_count"), "device_id", "device_os_version"],
        rank=lit(1),
        covered=col("record_count"),
    )
    covered_before = col("covered") - col("record_count")
    return ranked.filter(covered_before * 100 < col("total_covered") * percent).select(
        "form_factor",
        col("rank").cast("int").alias("coverage_rank"),
        "device_id",
        "device_os_version",
        "record_count",
        (col("covered") / col("total_covered")).alias("cumulative_share"),
    )


def _sum_counts_by(tally: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``record_count`` by ``keys``, dropping rows where any key is null."""
    non_null_rows = tally.dropna(subset=list(keys))
    return non_null_rows.groupBy(*keys).agg(F.sum("record_count").alias("record_count"))


def _top_resolutions(tally: DataFrame, k: int) -> DataFrame:
    counts = _sum_counts_by(tally, RESOLUTION_CAPABILITIES)
    return counts.orderBy(desc("record_count"), *RESOLUTION_CAPABILITIES).limit(k)
