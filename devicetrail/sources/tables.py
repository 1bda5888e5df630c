"""Schemas and readers for the input tables.

A data directory stores each table as ``<name>.parquet``, which may be a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from devicetrail.filesystem import Location
from devicetrail.functions.capabilities import STANDARD_CAPABILITIES
from devicetrail.functions.events import TYPED_COLUMN_KEYS
from devicetrail.functions.headers import HEADER_LIST_TYPE

TABLE_SCHEME = "table:"


def string_columns_ddl(*names: str) -> str:
    """Return a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in names)


_LOOKUP_RESULT_SCHEMA = (
    "user_agent string, capabilities map<string, string>, lookup_error string"
)

SCHEMAS = {
    "access_log": "record_id bigint, index_name string, index_time bigint, raw_line string",
    "agent_catalog": _LOOKUP_RESULT_SCHEMA,
    "capability_records": f"record_id bigint, {string_columns_ddl(*STANDARD_CAPABILITIES)}",
    "catalog_updates": f"update_id bigint, {_LOOKUP_RESULT_SCHEMA}, resolved_at timestamp",
    "detection_rules": (
        "rule_priority bigint, agent_pattern string, capabilities map<string, string>"
    ),
    "event_files": "file_id bigint, file_layout string, file_text string",
    "event_messages": "message_id bigint, received_at timestamp, message_text string",
    "flow_records": (
        "record_id bigint, entered_at timestamp, attrs map<string, string>, payload binary"
    ),
    "forensic_log": "file_path string, byte_offset bigint, raw_line string",
    "http_requests": f"request_id bigint, received_at timestamp, headers {HEADER_LIST_TYPE}",
    "ingest_progress": "source_name string, saved_position bigint",
    "video_events": (
        f"event_id bigint, event_time timestamp, received_at timestamp, {string_columns_ddl(*TYPED_COLUMN_KEYS)}"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read Parquet files from ``path`` using the named schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[schema_name]).parquet(
        Location(spark, path).require().path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def scan_raw_log(spark: SparkSession, source: str) -> DataFrame:
    """Read stored access-log records from Parquet files, or from ``table:<name>``."""
    if not source.startswith(TABLE_SCHEME):
        return read_parquet(spark, source, "access_log")
    name = source.removeprefix(TABLE_SCHEME)
    if not spark.catalog.tableExists(name):
        raise FileNotFoundError(f"table {name} does not exist")
    return spark.table(name).select("record_id", "index_name", "index_time", "raw_line")
