"""Deduplication of an at-least-once event stream, so each event is stored exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from devicetrail.functions.events import typed_device_agent
from devicetrail.functions.times import DAY
from devicetrail.operators.events import deduplicate_events
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.sinks.tables import AppendTable, TimePartitionedTable
from devicetrail.sources.tables import string_columns_ddl
from devicetrail.streaming.job import Catalog, StreamJob

_CAPABILITIES = ("device_id", "brand_name", "form_factor")
_EVENTS_SCHEMA = (
    "event_id bigint, received_at timestamp, event_time timestamp,"
    f" {string_columns_ddl('event_name', 'video_id', 'outcome', *_CAPABILITIES)}"
)


def read_seen_ids(
    batch_df: DataFrame, batch_id: int, seen_table: TimePartitionedTable
) -> DataFrame:
    """Return the event IDs from earlier batches in ``seen_table`` that this batch could duplicate.

    Duplicates are identical in all columns. However late one arrives, the scan can therefore be
    pruned to its ``received_at`` partition and to the batch's range of event IDs.
    """
    if batch_id == 0:
        return seen_table.read(periods=[])
    periods, min_id, max_id = batch_df.agg(
        collect_set(seen_table.period()), F.min("event_id"), F.max("event_id")
    ).first()
    seen_ids = seen_table.read(periods, before=batch_id).select("event_id")
    return seen_ids.filter(col("event_id").between(min_id, max_id))


class EventDeduplicationJob(StreamJob):
    """Enriches typed events with device data and appends each to ``events`` on first delivery."""

    def __init__(self, catalog: Catalog, output: str, period_seconds: int = DAY):
        super().__init__(catalog, output)
        self.events = TimePartitionedTable(
            self.output / "events",
            _EVENTS_SCHEMA,
            AppendTable,
            "received_at",
            period_seconds,
        )

    def narrow(self, source: DataFrame) -> DataFrame:
        columns = ("event_id", "received_at", "event_time", "event_name", "video_id")
        return source.select(*columns, typed_device_agent().alias("agent"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched = lookup_user_agent(batch_df, self.catalog, "agent", _CAPABILITIES)
        seen_ids = read_seen_ids(batch_df, batch_id, self.events)
        new_events = deduplicate_events(enriched).join(
            seen_ids, "event_id", "left_anti"
        )
        self.events.write(batch_id, new_events)
