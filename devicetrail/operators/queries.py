"""Queries that run individual pipeline steps on the tables in a data directory."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, zeroifnull

from devicetrail.functions.capabilities import (
    FLAG_CAPABILITIES,
    RESOLUTION_CAPABILITIES,
    is_handset,
)
from devicetrail.functions.headers import LONG_ALLOW_LIST, SHORT_ALLOW_LIST
from devicetrail.operators.events import deduplicate_events, explode_messages
from devicetrail.operators.headers import (
    drop_repeated_headers,
    explode_headers,
    normalize_headers,
    select_headers,
    with_device_agent,
)
from devicetrail.operators.logs import parse_access_requests, parse_forensic_log
from devicetrail.operators.lookup import (
    SUMMARY_CAPABILITIES,
    SUMMARY_COLUMNS,
    add_device_summary,
    has_lookup_error,
    lookup_headers,
    lookup_user_agent,
    sum_by_device,
)
from devicetrail.operators.policies import (
    POLICIES,
    LookupFailedError,
    apply_error_policy,
)
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.scratch import materialize
from devicetrail.sources.tables import read_table, read_tables


def open_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key and its last value for every event in the messages and JSON array files."""
    messages, files = read_tables(spark, data_dir, "event_messages", "event_files")
    array_files = files.filter(col("file_layout") == "array")
    payloads = (
        messages.select(lit("message"), "message_id", "message_text")
        .union(array_files.select(lit("file"), "file_id", "file_text"))
        .toDF("origin", "origin_id", "text")
    )
    return explode_headers(
        drop_repeated_headers(explode_messages(payloads, "text"))
    ).select(
        "origin",
        "origin_id",
        "event_no",
        col("header_name").alias("field_name"),
        col("header_value").alias("field_value"),
    )


def access_log_typed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed access log records with typed timestamps, status codes and sizes."""
    return parse_access_requests(read_table(spark, data_dir, "access_log")).select(
        "record_id",
        "host",
        "remote_user",
        "request_time",
        "request",
        col("status_code").alias("status"),
        "response_bytes",
        "referrer",
        "useragent",
    )


def forensic_request_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated headers of each request in the forensic logs."""
    requests = parse_forensic_log(read_table(spark, data_dir, "forensic_log"))
    return explode_headers(drop_repeated_headers(requests)).select(
        "file_path",
        "byte_offset",
        "forensic_id",
        "request",
        "header_name",
        "header_value",
    )


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's headers with lowercase names."""
    requests = normalize_headers(_read_requests(spark, data_dir), counted=True)
    return explode_headers(requests.select("request_id", "headers"))


def allowed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's headers that are on the allow list for device detection."""
    requests = select_headers(_read_requests(spark, data_dir), LONG_ALLOW_LIST)
    in_short_list = col("header_name").isin(*SHORT_ALLOW_LIST).alias("in_short_list")
    return explode_headers(requests).select(
        "request_id", "header_name", "header_value", in_short_list
    )


def lookup_by_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's device and the header used to identify it."""
    requests = _read_requests(spark, data_dir)
    catalog = read_table(spark, data_dir, "agent_catalog")
    return add_device_summary(
        lookup_headers(requests, catalog, SUMMARY_CAPABILITIES)
    ).select(
        "request_id",
        "agent_header",
        "device_agent",
        "outcome",
        "device_id",
        *SUMMARY_COLUMNS
    )


def typed_capabilities_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playback event's device flags and resolution, based only on its user agent."""
    events, catalog = read_tables(spark, data_dir, "video_events", "agent_catalog")
    capabilities = FLAG_CAPABILITIES + RESOLUTION_CAPABILITIES
    enriched = lookup_user_agent(
        events, catalog, "user_agent", capabilities, typed=True
    )
    return deduplicate_events(enriched).select(
        "event_id",
        "outcome",
        "device_id",
        *capabilities,
        is_handset().alias("is_handset")
    )


def error_policy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the messages' events under each policy for failed lookups."""
    messages, catalog = read_tables(spark, data_dir, "event_messages", "agent_catalog")
    events = with_device_agent(explode_messages(messages))
    event_counts = materialize(
        sum_by_device(
            events,
            catalog,
            "device_agent",
            ["lookup_error"],
            by=["message_id"],
            count=lit(1),
        )
    )

    def summarize_policy(policy: str) -> DataFrame:
        try:
            retained, aborted = apply_error_policy(event_counts, policy), False
        except LookupFailedError:
            retained, aborted = event_counts.limit(0), True
        return retained.agg(
            lit(policy).alias("policy"),
            lit(aborted).alias("aborted"),
            zeroifnull(F.sum("count")).alias("event_count"),
            count_distinct("message_id").alias("message_count"),
            zeroifnull(F.sum(when(has_lookup_error(), col("count")))).alias(
                "failed_count"
            ),
        )

    return functools.reduce(DataFrame.union, map(summarize_policy, POLICIES))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "http_requests"))
