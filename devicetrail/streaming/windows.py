"""Event-time window aggregations over typed events.

An event is late if the collector received it more than ``MAX_ARRIVAL_DELAY_SECONDS`` after its
event time. Lateness is evaluated per row, so it does not depend on the rest of the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from devicetrail.functions.events import (
    is_failure,
    is_on_time,
    is_play,
    typed_device_agent,
)
from devicetrail.functions.times import HOUR, WEEK, interval_start
from devicetrail.operators.lookup import sum_by_device
from devicetrail.plans.scratch import materialize_with_metrics
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable, SnapshotTable
from devicetrail.sources.tables import SCHEMAS
from devicetrail.streaming.job import Catalog, StreamJob

ALERT_WINDOW = 6 * HOUR

_BRAND_WINDOWS_SCHEMA = (
    "window_start timestamp, brand_name string, event_count long, failure_count long"
)
_OS_WINDOWS_SCHEMA = (
    "window_start timestamp, device_os string, play_count long, failure_count long"
)


class BrandWindowsJob(StreamJob):
    """Maintains event and failure counts per hour and brand in ``windows``.

    Late events and events without a timestamp go to ``late``.
    """

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog, output)
        self.late = AppendTable(self.output / "late", SCHEMAS["video_events"])
        self.windows = TimePartitionedTable(
            self.output / "windows",
            _BRAND_WINDOWS_SCHEMA,
            SnapshotTable,
            "window_start",
            WEEK,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.write(batch_id, batch_df.filter(~is_on_time()))
        hour = interval_start("event_time", HOUR)
        counts = sum_by_device(
            batch_df.filter(is_on_time()).withColumn("window_start", hour),
            self.catalog,
            typed_device_agent(),
            ["brand_name"],
            by=["window_start"],
            event_count=lit(1),
            failure_count=is_failure(),
        )
        _add_counts(self.windows, batch_id, counts, ["window_start", "brand_name"])


class FailureAlertsJob(StreamJob):
    """Maintains play and failure counts per OS in six-hour ``windows`` that slide hourly.

    A window alerts if its play count reaches ``min_plays`` and its failure rate reaches
    ``min_failure_rate``. ``alerts`` has one row per such window, based on all plays seen so far.
    Rows may arrive out of order, so later plays can raise or retract an alert.
    """

    def __init__(
        self,
        catalog: Catalog,
        output: str,
        min_plays: int = 20,
        min_failure_rate: float = 0.25,
    ):
        super().__init__(catalog, output)
        plays = col("play_count")
        failures = col("failure_count")
        self.is_alert = (plays >= min_plays) & (failures >= plays * min_failure_rate)
        self.alerts = TimePartitionedTable(
            self.output / "alerts",
            _OS_WINDOWS_SCHEMA,
            SnapshotTable,
            "window_start",
            WEEK,
        )
        self.windows = TimePartitionedTable(
            self.output / "windows",
            _OS_WINDOWS_SCHEMA,
            SnapshotTable,
            "window_start",
            WEEK,
        )

    def narrow(self, source: DataFrame) -> DataFrame:
        return source.filter(is_play() & is_on_time()).select(
            "received_at",
            interval_start("event_time", HOUR).alias("hour"),
            typed_device_agent().alias("device_agent"),
            is_failure().alias("failed"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by hour so that fewer rows are replicated across the overlapping windows.
        hourly_counts = sum_by_device(
            batch_df,
            self.catalog,
            "device_agent",
            ["device_os"],
            by=["hour"],
            play_count=lit(1),
            failure_count=col("failed"),
        )
        window = F.window("hour", f"{ALERT_WINDOW} seconds", f"{HOUR} seconds")
        counts = hourly_counts.filter(col("device_os") != "").withColumn(
            "window_start", window.start
        )
        keys = ["window_start", "device_os"]
        periods = _add_counts(self.windows, batch_id, counts.drop("hour"), keys)
        self.alerts.write(
            batch_id, self.windows.read(periods).filter(self.is_alert), periods
        )


def _add_counts(
    table: TimePartitionedTable, batch_id: int, counts: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Add a batch's counts to the table's previous totals and return the affected partitions."""
    counts, metrics = materialize_with_metrics(
        counts, periods=collect_set(table.period())
    )
    sums = (F.sum(name).alias(name) for name in counts.columns if name not in keys)
    previous_counts = table.read(metrics["periods"], before=batch_id)
    return table.write(
        batch_id, previous_counts.unionByName(counts).groupBy(*keys).agg(*sums)
    )
