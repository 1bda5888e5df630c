"""Jobs that convert JSON event files to JSON Lines.

Each job creates a new output directory in a single pass over its input, with these subdirectories:

``events``
    One JSON object per event, with null fields omitted.
``unreadable``
    Malformed files and corrupt trailing data, as JSON with ``file_name`` and ``unreadable_text``.
``error_report`` and ``failed_events``
    Device detection jobs only: one line of text per failed lookup, and the corresponding events
    so they can be retried.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when, zeroifnull
from pyspark.sql.types import StructType

from devicetrail.filesystem import Location
from devicetrail.functions.events import TYPED_COLUMN_KEYS, typed_device_agent
from devicetrail.functions.headers import LONG_ALLOW_LIST, SHORT_ALLOW_LIST
from devicetrail.functions.text import escape_line_breaks
from devicetrail.operators.events import is_event, project_events, with_ingest_time
from devicetrail.operators.lookup import (
    SUMMARY_CAPABILITIES,
    SUMMARY_COLUMNS,
    add_device_summary,
    has_lookup_error,
    lookup_user_agent,
)
from devicetrail.plans.scratch import materialize
from devicetrail.sinks.files import JSON_OPTIONS, json_object, write_lines
from devicetrail.sources.event_files import read_event_files, read_event_objects

# Prefix of each line in the error report.
ERROR_LINE_PREFIX = "Cannot get device information for user-agent: "

_POSITION_COLUMNS = ("file_name", "event_no")


class EventOutput:
    """Reader for the output of an event file job."""

    def __init__(self, location: Location, event_schema: StructType):
        self.location = location
        self._schema = event_schema

    def events(self) -> DataFrame:
        return self._read_json("events", self._schema)

    def failed_events(self) -> DataFrame:
        failed_schema = StructType(list(self._schema)).add("error_line", "string")
        return self._read_json("failed_events", failed_schema)

    def unreadable(self) -> DataFrame:
        return self._read_json("unreadable", "file_name string, unreadable_text string")

    def _read_json(self, subdir: str, schema: StructType | str) -> DataFrame:
        reader = self.location.spark.read.options(**JSON_OPTIONS, mode="FAILFAST")
        return reader.json((self.location / subdir).path, schema)


def ingest_event_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    clock: datetime | None = None,
) -> EventOutput:
    """Ingest JSON array files into the typed event schema, using ``clock`` as the ingest time."""
    events = with_ingest_time(
        project_events(read_event_files(spark, input_path)), clock
    )
    columns = (*_POSITION_COLUMNS, "ingest_time", *TYPED_COLUMN_KEYS)
    return _write(
        events, output_path, columns, events=when(is_event(), json_object(*columns))
    )


def enrich_event_objects(
    spark: SparkSession, input_path: str, catalog: DataFrame, output_path: str
) -> EventOutput:
    """Enrich concatenated JSON objects with a device summary, using the long header allow-list.

    ``sent_nanos`` is the sender's nanosecond counter from the ``timestamp`` key, defaulting to 0.
    """
    events = project_events(
        read_event_objects(spark, input_path), sent_nanos="timestamp"
    )
    raw_nanos = col("sent_nanos")
    parsed_nanos = when(raw_nanos.rlike(r"\A-?[0-9]+\z"), raw_nanos.try_cast("bigint"))
    events = events.withColumn("sent_nanos", zeroifnull(parsed_nanos))
    return _enrich_and_write(
        events, catalog, output_path, "sent_nanos", LONG_ALLOW_LIST, ascii_only=False
    )


def enrich_event_files(
    spark: SparkSession,
    input_path: str,
    catalog: DataFrame,
    output_path: str,
    clock: datetime | None = None,
) -> EventOutput:
    """Timestamp and enrich events from JSON array files, using the short header allow-list.

    Events are written as ASCII for consumers that may not handle other characters correctly.
    """
    events = with_ingest_time(
        project_events(read_event_files(spark, input_path)), clock
    )
    return _enrich_and_write(
        events, catalog, output_path, "ingest_time", SHORT_ALLOW_LIST, ascii_only=True
    )


def _enrich_and_write(
    events: DataFrame,
    catalog: DataFrame,
    output_path: str,
    time_column: str,
    allow_list: Sequence[str],
    ascii_only: bool,
) -> EventOutput:
    user_agent = typed_device_agent(allow_list)
    enriched = add_device_summary(
        lookup_user_agent(
            events,
            catalog,
            user_agent,
            SUMMARY_CAPABILITIES,
            before_shuffle=materialize,
        )
    )
    columns = (*_POSITION_COLUMNS, time_column, *TYPED_COLUMN_KEYS, *SUMMARY_COLUMNS)
    error_line = concat(lit(ERROR_LINE_PREFIX), coalesce("user_agent", lit("null")))
    serialized = enriched.withColumn(
        "error_line", when(has_lookup_error(), error_line)
    ).withColumn("json", json_object(*columns, "error_line", ascii_only=ascii_only))
    return _write(
        serialized,
        output_path,
        columns,
        events=when(is_event() & ~has_lookup_error(), col("json")),
        error_report=escape_line_breaks("error_line"),
        failed_events=when(has_lookup_error(), col("json")),
    )


def _write(
    df: DataFrame, output_path: str, columns: Sequence[str], **lines_by_subdir: Column
) -> EventOutput:
    location = Location(df.sparkSession, output_path)
    unreadable = when(~is_event(), json_object("file_name", "unreadable_text"))
    write_lines(df, location, lines_by_subdir | {"unreadable": unreadable})
    return EventOutput(location, df.select(*columns).schema)
