"""Job that enriches attribute records and routes them to success and failure tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from devicetrail.filesystem import Location, publishing
from devicetrail.operators.attributes import (
    FAILURE,
    SUCCESS,
    HeaderSource,
    enrich_attributes,
)
from devicetrail.sinks.files import write_routes


def route_attribute_records(
    records: DataFrame,
    catalog: DataFrame,
    header_source: HeaderSource,
    output_path: str,
    selected_fields: Sequence[str] = (),
) -> DataFrame:
    """Create the ``success`` and ``failure`` tables under ``output_path`` in a single pass.

    Returns the stored rows of both tables with a ``route`` column. ``selected_fields`` is passed
    to ``enrich_attributes``.
    """
    location = Location(records.sparkSession, output_path)
    with publishing(location) as staging:
        routed = enrich_attributes(records, catalog, header_source, selected_fields)
        write_routes(routed, staging, (SUCCESS, FAILURE))

    reader = location.spark.read.schema(routed.drop("route").schema)
    success, failure = (
        reader.parquet((location / route).path).withColumn("route", lit(route))
        for route in (SUCCESS, FAILURE)
    )
    return success.union(failure)
