"""Streaming enrichment and routing of attribute records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from devicetrail.operators.attributes import (
    DETECTION_FIELDS,
    FAILURE,
    SUCCESS,
    HeaderSource,
    enrich_attributes,
)
from devicetrail.plans.scratch import cached
from devicetrail.sinks.tables import AppendTable, write_batch_to_tables
from devicetrail.sources.tables import SCHEMAS, string_columns_ddl
from devicetrail.streaming.job import Catalog, StreamJob


class AttributeRoutingJob(StreamJob):
    """Enriches records of the given ``schema`` and appends each to ``success`` or ``failure``.

    ``detection_capabilities`` is passed through to ``enrich_attributes``.
    """

    def __init__(
        self,
        catalog: Catalog,
        output: str,
        headers: HeaderSource,
        schema: str | StructType = SCHEMAS["flow_records"],
        detection_capabilities: Sequence[str] = (),
    ):
        super().__init__(catalog, output)
        self.headers = headers
        self.shown = detection_capabilities
        if detection_capabilities:
            input_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            detection_schema = StructType.fromDDL(
                string_columns_ddl(*DETECTION_FIELDS, *detection_capabilities)
            )
            schema = StructType(list(input_schema)).add("detection", detection_schema)
        self.success = AppendTable(self.output / SUCCESS, schema)
        self.failure = AppendTable(self.output / FAILURE, schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            enrich_attributes(batch_df, self.catalog, self.headers, self.shown)
        ) as routed:
            rows_by_table = {
                self.success: routed.filter(col("route") == SUCCESS),
                self.failure: routed.filter(col("route") == FAILURE),
            }
            write_batch_to_tables(self.output, batch_id, rows_by_table)
