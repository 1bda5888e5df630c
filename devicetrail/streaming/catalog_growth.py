"""Message stream enrichment that incrementally adds new user agents to the catalog."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from devicetrail.catalog.maintenance import refresh_catalog
from devicetrail.catalog.store import CatalogStore
from devicetrail.operators.events import is_event
from devicetrail.operators.lookup import lookup_user_agent, select_capabilities
from devicetrail.plans.scratch import cached
from devicetrail.sinks.tables import AppendTable
from devicetrail.sources.streams import with_message_ids
from devicetrail.sources.tables import string_columns_ddl
from devicetrail.streaming.job import StreamJob
from devicetrail.streaming.messages import (
    EVENT_KEY_SCHEMA,
    select_malformed_messages,
    extract_message_agents,
    dead_letter_table,
)

_CAPABILITIES = ("device_id", "brand_name", "form_factor")


class CatalogGrowthJob(StreamJob):
    """Adds each batch's new user agents to a stored copy of the catalog, then enriches from it.

    ``resolve`` is passed to ``refresh_catalog`` and receives each user agent only once. Writes
    ``catalog`` and the tables ``events`` and ``set_aside``.
    """

    def __init__(
        self, catalog: DataFrame, output: str, resolve: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(catalog, output)
        self.resolve = resolve
        self.store = CatalogStore(self.output.spark, (self.output / "catalog").path)
        self.store.start_from(catalog)
        device_ddl = string_columns_ddl("device_agent", "outcome", *_CAPABILITIES)
        self.set_aside = dead_letter_table(self.output)
        self.events = AppendTable(
            self.output / "events",
            f"{EVENT_KEY_SCHEMA}, received_at timestamp, {device_ddl}",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extract_message_agents(with_message_ids(batch_df, batch_id))
        ) as exploded:
            self.set_aside.write(batch_id, select_malformed_messages(exploded))
            events = exploded.filter(is_event())
            refresh_catalog(self.store, events, "device_agent", self.resolve)
            enriched = lookup_user_agent(
                events, self.store.read(), "device_agent", _CAPABILITIES
            )
            self.events.write(batch_id, enriched)

    def learned_agents(self) -> DataFrame:
        """Return the added user agents with their device, first-seen time and event count."""
        added_agents = self.store.read_with_additions().filter("addition > 0")
        agent_stats = (
            self.events.read()
            .groupBy(col("device_agent").alias("user_agent"))
            .agg(
                F.min("received_at").alias("first_seen"),
                count("*").alias("event_count"),
            )
        )
        return (
            select_capabilities(added_agents, ["form_factor"])
            .join(agent_stats, "user_agent")
            .select(
                "user_agent", "device_id", "form_factor", "first_seen", "event_count"
            )
        )
