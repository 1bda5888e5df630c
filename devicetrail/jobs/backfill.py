"""Enriched events table, with backfill support for changed device detection results."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct

from devicetrail.catalog.maintenance import get_latest_updates
from devicetrail.filesystem import Location
from devicetrail.functions.events import typed_device_agent
from devicetrail.functions.times import DAY
from devicetrail.jobs.lease import exclusive
from devicetrail.operators.events import deduplicate_events
from devicetrail.operators.lookup import lookup_result_columns, lookup_user_agent
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize
from devicetrail.sinks.tables import TimePartitionedTable, SnapshotTable
from devicetrail.sources.tables import SCHEMAS, string_columns_ddl

DEVICE_COLUMNS = ("device_id", "brand_name", "form_factor")


class EnrichedEvents:
    """Deduplicated typed events with their ``DEVICE_COLUMNS``, partitioned by ``received_at``."""

    def __init__(self, spark: SparkSession, path: str, period_seconds: int = DAY):
        schema = f"{SCHEMAS['video_events']}, {string_columns_ddl(*DEVICE_COLUMNS)}"
        self.table = TimePartitionedTable(
            Location(spark, path), schema, SnapshotTable, "received_at", period_seconds
        )

    def add(self, events: DataFrame, catalog: DataFrame) -> Self:
        """Enrich and insert events that are not already in the table."""
        with exclusive(self.table.location):
            version = self.table.last_number() + 1
            existing = self.table.read(
                self.table.periods_of(events) if version > 1 else []
            )
            enriched = lookup_user_agent(
                events, catalog, typed_device_agent(), DEVICE_COLUMNS
            )
            new_events = deduplicate_events(enriched).join(
                existing, "event_id", "left_anti"
            )
            self.table.write(
                version, existing.union(new_events.select(*existing.columns))
            )
        return self

    def backfill(self, updates: DataFrame) -> DataFrame:
        """Apply the latest update per user agent and return old and new values of changed events.

        Change detection reads only a few narrow columns. Only affected partitions are rewritten.
        """
        with exclusive(self.table.location):
            changes = materialize(self._changes(updates))
            new_values = changes.select("event_id", "new")
            affected_partitions = self.table.read(self.table.periods_of(changes))
            merged = join_lookup(
                affected_partitions, new_values, "event_id", skewed=False
            ).withColumns(
                {name: nvl2("new", f"new.{name}", name) for name in DEVICE_COLUMNS}
            )
            self.table.write(self.table.last_number() + 1, merged)
        return changes.select(
            "event_id",
            *(
                col(state)[name].alias(f"{state}_{name}")
                for state in ("old", "new")
                for name in DEVICE_COLUMNS
            ),
        )

    def _changes(self, updates: DataFrame) -> DataFrame:
        result_columns = lookup_result_columns(DEVICE_COLUMNS)
        new_values = struct(
            *(result_columns[name].alias(name) for name in DEVICE_COLUMNS)
        ).alias("new")
        latest_updates = materialize(
            get_latest_updates(updates).select("user_agent", new_values)
        )
        existing = self.table.read().select(
            "event_id",
            "received_at",
            typed_device_agent().alias("user_agent"),
            struct(*DEVICE_COLUMNS).alias("old"),
        )
        return join_lookup(existing, latest_updates, "user_agent", "inner").filter(
            "old != new"
        )
