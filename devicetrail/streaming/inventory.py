"""Per-site device inventory, maintained from a stream of access-log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from devicetrail.catalog.maintenance import lookup_parsed
from devicetrail.functions.expressions import alias_columns
from devicetrail.operators.logs import parse_access_log
from devicetrail.plans.scratch import cached
from devicetrail.sinks.envelopes import rejection_reason
from devicetrail.sinks.tables import AppendTable, SnapshotTable, write_batch_to_tables
from devicetrail.sources.tables import SCHEMAS
from devicetrail.streaming.job import Catalog, StreamJob

_LATEST_COLUMNS = (
    "last_index_time",
    "last_record_id",
    "last_useragent",
    "last_os_version",
)
_INVENTORY_SCHEMA = (
    "index_name string, device_id string, request_count bigint, first_index_time bigint,"
    " last_index_time bigint, last_record_id bigint, last_useragent string, last_os_version string"
)


class DeviceInventoryJob(StreamJob):
    """Upserts each batch into ``inventory``, which has one row per site and ``device_id``.

    The latest record is determined by ``index_time``, not by delivery order. Malformed lines and
    failed lookups go to the dead-letter table ``set_aside``.
    """

    def __init__(self, catalog: Catalog, output: str):
        super().__init__(catalog, output)
        dead_letter_schema = (
            f"{SCHEMAS['access_log']}, reason string, lookup_error string"
        )
        self.set_aside = AppendTable(self.output / "set_aside", dead_letter_schema)
        self.inventory = SnapshotTable(self.output / "inventory", _INVENTORY_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._check(batch_df)) as validated:
            device_requests = validated.filter(
                isnull("reason") & (col("device_id") != "")
            )
            entries = self.inventory.read(before=batch_id).unionByName(
                _to_inventory_entries(device_requests)
            )
            rows_by_table = {
                self.set_aside: validated.filter(isnotnull("reason")),
                self.inventory: _merge_entries(entries),
            }
            write_batch_to_tables(self.output, batch_id, rows_by_table)

    def _check(self, batch_df: DataFrame) -> DataFrame:
        """Look up each record's device. Rejected records get a ``reason`` and keep ``raw_line``."""
        parsed = parse_access_log(batch_df, keep_malformed=True)
        device_columns = ("useragent", "device_id", "device_os_version")
        return (
            lookup_parsed(parsed, self.catalog, "useragent", ["device_os_version"])
            .withColumn("reason", rejection_reason(is_malformed=isnull("host")))
            .withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
            .select(*self.set_aside.schema.names, *device_columns)
        )


def _to_inventory_entries(device_requests: DataFrame) -> DataFrame:
    entry_columns = alias_columns(
        request_count=lit(1),
        first_index_time=col("index_time"),
        last_index_time=col("index_time"),
        last_record_id=col("record_id"),
        last_useragent=col("useragent"),
        last_os_version=col("device_os_version"),
    )
    return device_requests.select("index_name", "device_id", *entry_columns)


def _merge_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("index_name", "device_id")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.min("first_index_time").alias("first_index_time"),
            F.max(struct(*_LATEST_COLUMNS)).alias("latest"),
        )
        .select("*", "latest.*")
    )
