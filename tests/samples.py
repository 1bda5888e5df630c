"""Sample data and helpers for the tests. All user agents, devices and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devicetrail.functions.events import TYPED_COLUMN_KEYS
from devicetrail.sources.tables import SCHEMAS, table_path

PHONE_AGENT = "Browso/5.0 (Handix 9; Acme A1) Shell/1.0"
TABLET_AGENT = "Browso/5.0 (Handix 10; Bórea Tab) Shell/1.0"
BROKEN_AGENT = "Browso/5.0 (Broken)"
UNKNOWN_AGENT = "Browso/5.0 (Unheard of)"

PHONE_CAPABILITIES = {
    "device_id": "acme_a1",
    "complete_device_name": "Acme A1",
    "brand_name": "Acme",
    "model_name": "A1",
    "form_factor": "Smartphone",
    "device_os": "Handix",
    "device_os_version": "9",
    "is_smartphone": "true",
    "is_mobile": "true",
    "is_tablet": "false",
    "resolution_height": "1920",
    "resolution_width": "1080",
    "input_kind": "touch",
}
TABLET_CAPABILITIES = {
    "device_id": "borea_tab",
    "brand_name": "Bórea",
    "form_factor": "Tablet",
    "device_os": "Handix",
    "is_tablet": "TRUE",
}
CATALOG = [
    (PHONE_AGENT, PHONE_CAPABILITIES, None),
    (TABLET_AGENT, TABLET_CAPABILITIES, ""),
    (BROKEN_AGENT, PHONE_CAPABILITIES, "Detection failed"),
]

START_TIME = datetime(2025, 3, 9, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def access_line(
    agent: str = PHONE_AGENT,
    offset_seconds: int = 0,
    target: str = "/",
    referrer: str = "-",
) -> str:
    timestamp = timestamp_at(offset_seconds).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'192.0.2.1 - - [{timestamp}] "GET {target} HTTP/1.1" 200 5 "{referrer}" "{agent}"'


def forensic_line(request_id: int, agent: str = PHONE_AGENT) -> str:
    return f"+id{request_id}|GET /{request_id} HTTP/1.1|Host:site.example|User-Agent:{agent}"


def make_message(*agents: str) -> str:
    return json.dumps([{"User-Agent": agent} for agent in agents])


def video_event(
    event_id: int, offset_seconds: float, delay: float = 1, **overrides: str
) -> tuple:
    defaults = {
        "event_name": "VIDEO_OK",
        "user_agent": PHONE_AGENT,
        "x_forwarded_for": "192.0.2.1",
    }
    return (
        event_id,
        timestamp_at(offset_seconds),
        timestamp_at(offset_seconds + delay),
        *map((defaults | overrides).get, TYPED_COLUMN_KEYS),
    )


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> str:
    path = table_path(str(data_dir), name)
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)
    return path


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output_lines(output_dir: Path, pattern: str = "part-*") -> list[str]:
    """Read the lines of all matching data files under a directory, recursively."""
    files = sorted(output_dir.rglob(pattern))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
