"""Device detection for the events in a message stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_filter, nullif, to_json

from devicetrail.filesystem import Location
from devicetrail.functions.capabilities import STANDARD_CAPABILITIES
from devicetrail.functions.events import TYPED_COLUMN_KEYS, typed_device_agent
from devicetrail.functions.headers import LONG_ALLOW_LIST
from devicetrail.jobs.csv_reports import write_csv_reports
from devicetrail.operators.events import explode_messages, is_event, project_events
from devicetrail.operators.headers import with_device_agent
from devicetrail.operators.lookup import (
    SUMMARY_CAPABILITIES,
    SUMMARY_COLUMNS,
    add_device_summary,
    lookup_user_agent,
)
from devicetrail.operators.policies import drop_messages, find_failed_messages
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import cached
from devicetrail.reports.devices import brand_counts
from devicetrail.sinks.envelopes import LOOKUP_FAILED, MALFORMED
from devicetrail.sinks.tables import AppendTable, write_batch_to_tables
from devicetrail.sources.capability_csv import CSV_OPTIONS
from devicetrail.sources.streams import with_message_ids
from devicetrail.sources.tables import SCHEMAS, string_columns_ddl
from devicetrail.streaming.job import Catalog, StreamJob

EVENT_KEY_SCHEMA = "message_id bigint, event_no int"

_RECORD_COLUMNS = (*STANDARD_CAPABILITIES, "other_capabilities")


def dead_letter_table(output: Location) -> AppendTable:
    """Return the dead-letter table, which stores rejected messages in a replayable format."""
    schema = f"{SCHEMAS['event_messages']}, reason string, lookup_error string"
    return AppendTable(output / "set_aside", schema)


def select_malformed_messages(exploded: DataFrame) -> DataFrame:
    """Select ``dead_letter_table`` rows from messages exploded with ``on_malformed="keep"``."""
    return exploded.filter(~is_event()).select(
        "message_id",
        "received_at",
        col("unreadable_text").alias("message_text"),
        lit(MALFORMED).alias("reason"),
        lit(None).cast("string").alias("lookup_error"),
    )


def extract_message_agents(messages: DataFrame) -> DataFrame:
    """Explode messages, keeping malformed ones, and replace event headers with ``device_agent``."""
    exploded = explode_messages(messages, on_malformed="keep")
    return with_device_agent(exploded).drop("headers", "agent_header")


class DeviceStreamJob(StreamJob):
    """Looks up devices using all event headers, and drops any message with a failed lookup.

    Writes the tables ``devices``, ``brand_counts`` (per message) and ``set_aside``, plus the CSV
    ``evs_records``, which has one column per standard capability and a JSON column for the rest.
    """

    interval = 10

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog, output)
        device_ddl = string_columns_ddl(
            "device_name", "device_os_label", "device_form_factor"
        )
        self.set_aside = dead_letter_table(self.output)
        self.devices = AppendTable(
            self.output / "devices", f"{EVENT_KEY_SCHEMA}, {device_ddl}"
        )
        self.records = AppendTable(
            self.output / "evs_records",
            f"{EVENT_KEY_SCHEMA}, {string_columns_ddl(*_RECORD_COLUMNS)}",
            format="csv",
            multiLine=True,
            **CSV_OPTIONS,
        )
        self.brand_counts = AppendTable(
            self.output / "brand_counts",
            "message_id bigint, brand_name string, event_count bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = with_message_ids(batch_df, batch_id)
        with cached(extract_message_agents(messages)) as exploded:
            events = lookup_user_agent(
                exploded.filter(is_event()).select(
                    "message_id", "event_no", "device_agent"
                ),
                self.catalog,
                "device_agent",
                STANDARD_CAPABILITIES,
                derived={"other_capabilities": _serialize_other_capabilities()},
            )
            failures = find_failed_messages(events).withColumn(
                "reason", lit(LOOKUP_FAILED)
            )
            rejected = join_lookup(
                messages, failures, "message_id", "inner", skewed=False
            )
            with cached(
                drop_messages(events.drop("device_agent"), failures)
            ) as valid_events:
                rows_by_table = {
                    self.set_aside: select_malformed_messages(exploded).unionByName(
                        rejected
                    ),
                    self.devices: add_device_summary(valid_events),
                    self.records: valid_events,
                    self.brand_counts: brand_counts(valid_events, by=["message_id"]),
                }
                write_batch_to_tables(self.output, batch_id, rows_by_table)

    def write_reports(self, output: str) -> DataFrame:
        """Write the four CSV reports from the records of all batches processed so far."""
        return write_csv_reports(self.output.spark, self.records.location.path, output)


class TypedStreamJob(StreamJob):
    """Binds events to the typed layout and adds a device summary, null after a failed lookup.

    Writes the tables ``events`` and ``set_aside``.
    """

    interval = 30

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog, output)
        columns_ddl = string_columns_ddl(*TYPED_COLUMN_KEYS, *SUMMARY_COLUMNS)
        self.set_aside = dead_letter_table(self.output)
        self.events = AppendTable(
            self.output / "events", f"{EVENT_KEY_SCHEMA}, {columns_ddl}"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        exploded = explode_messages(
            with_message_ids(batch_df, batch_id), on_malformed="keep"
        )
        with cached(project_events(exploded)) as projected:
            self.set_aside.write(batch_id, select_malformed_messages(projected))
            agent = typed_device_agent(LONG_ALLOW_LIST)
            events = projected.filter(is_event())
            enriched = lookup_user_agent(
                events, self.catalog, agent, SUMMARY_CAPABILITIES
            )
            self.events.write(batch_id, add_device_summary(enriched))


class VersionedStreamJob(StreamJob):
    """Looks up devices using all event headers, and records the catalog version used.

    Writes the tables ``events`` (including failed lookups) and ``set_aside``.
    """

    capabilities = (
        "complete_device_name",
        "brand_name",
        "device_os_version",
        "form_factor",
    )

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog, output)
        lookup_ddl = f"catalog_version int, {string_columns_ddl('outcome', 'device_id', *self.capabilities)}"
        self.set_aside = dead_letter_table(self.output)
        self.events = AppendTable(
            self.output / "events", f"{EVENT_KEY_SCHEMA}, {lookup_ddl}"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extract_message_agents(with_message_ids(batch_df, batch_id))
        ) as exploded:
            self.set_aside.write(batch_id, select_malformed_messages(exploded))
            version = lit(self.catalog_version)
            events = exploded.filter(is_event()).withColumn("catalog_version", version)
            enriched = lookup_user_agent(
                events, self.catalog, "device_agent", self.capabilities
            )
            self.events.write(batch_id, enriched)


def _serialize_other_capabilities() -> Column:
    """Serialize non-standard capabilities to one JSON string, so all CSV files share a header."""
    non_standard = map_filter(
        "capabilities", lambda name, _: ~name.isin(*STANDARD_CAPABILITIES)
    )
    return nullif(to_json(non_standard), lit("{}"))
