"""Report on forensic log requests that started but never completed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, substring_index, when

from devicetrail.functions.logs import (
    strip_carriage_return,
    is_completion_line,
    is_request_line,
)
from devicetrail.functions.text import strip_prefix
from devicetrail.operators.logs import parse_forensic_log
from devicetrail.operators.lookup import lookup_headers
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize


def unfinished_requests(forensic_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return requests that have no completion line in any file, with their detected device.

    Request and completion lines are matched on ID alone. Only the few unmatched requests are
    parsed and looked up.
    """
    line = col("raw_line")
    is_completion = is_completion_line(line)
    request_id = when(
        is_completion, strip_prefix(strip_carriage_return(line), "-")
    ).otherwise(strip_prefix(substring_index(line, "|", 1), "+"))
    lines = forensic_log.filter(is_completion | is_request_line(line)).withColumn(
        "id", request_id
    )
    status_by_id = lines.groupBy("id").agg(bool_or(is_completion).alias("served"))
    open_ids = materialize(status_by_id.filter(~col("served")).select("id"))
    unmatched = materialize(
        join_lookup(lines.filter(~is_completion), open_ids, "id", "left_semi")
    )
    return lookup_headers(
        parse_forensic_log(unmatched), catalog, ["form_factor"]
    ).select(
        "file_path",
        "byte_offset",
        "forensic_id",
        "request",
        "host",
        "device_id",
        "form_factor",
    )
