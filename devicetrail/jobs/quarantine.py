"""Validate the format of raw input and quarantine malformed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from devicetrail.filesystem import Location, publishing
from devicetrail.functions.events import parse_event_array
from devicetrail.functions.logs import (
    strip_carriage_return,
    is_completion_line,
    is_request_line,
)
from devicetrail.operators.logs import parse_access_log
from devicetrail.plans.layout import repartition_small_input
from devicetrail.sinks.files import write_routes

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def split_malformed(
    access_log: DataFrame,
    forensic_log: DataFrame,
    messages: DataFrame,
    output_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Write the ``accepted`` and ``quarantine`` tables under ``output_path`` and return both.

    Every input row goes to one of them, along with its source and position. The ``reason`` for a
    quarantined row is ``blank`` or ``bad_format``.
    """
    line = col("raw_line")
    message = col("message_text")
    validated = (
        _tag_validity(
            parse_access_log(access_log, keep_malformed=True),
            ("access", "index_name", "record_id"),
            line,
            isnotnull("host"),
        )
        .union(
            _tag_validity(
                forensic_log,
                ("forensic", "file_path", "byte_offset"),
                strip_carriage_return(line),
                is_completion_line(line) | is_request_line(line),
            )
        )
        .union(
            _tag_validity(
                repartition_small_input(messages),
                ("message", lit(""), "message_id"),
                message,
                parse_event_array(message).isNotNull(),
            )
        )
    )
    is_valid = col("is_sound")
    reason = (
        when(is_valid, None)
        .when(col("raw_text") != "", "bad_format")
        .otherwise("blank")
    )
    routed = validated.select(
        "input_kind",
        "source_name",
        "source_position",
        reason.alias("reason"),
        "raw_text",
        when(is_valid, ACCEPTED).otherwise(QUARANTINE).alias("route"),
    )

    location = Location(routed.sparkSession, output_path)
    with publishing(location) as staging:
        write_routes(routed, staging, (ACCEPTED, QUARANTINE))
    reader = location.spark.read.schema(routed.drop("route").schema)
    return reader.parquet((location / ACCEPTED).path), reader.parquet(
        (location / QUARANTINE).path
    )


def _tag_validity(
    df: DataFrame,
    provenance: tuple[str, Column | str, str],
    text: Column,
    is_valid: Column,
) -> DataFrame:
    kind, source, position = provenance
    return df.select(lit(kind), source, position, text, is_valid).toDF(
        "input_kind", "source_name", "source_position", "raw_text", "is_sound"
    )
