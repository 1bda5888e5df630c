"""Queries that run streaming jobs over a data directory, writing job output to scratch storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from devicetrail.catalog.rules import RuleSet, classify_agents
from devicetrail.operators.lookup import SUMMARY_COLUMNS
from devicetrail.plans.scratch import new_scratch_folder
from devicetrail.sources.streams import stream_table
from devicetrail.sources.tables import read_table
from devicetrail.streaming.catalog_growth import CatalogGrowthJob
from devicetrail.streaming.job import StreamJob
from devicetrail.streaming.messages import DeviceStreamJob, TypedStreamJob
from devicetrail.streaming.running_counts import RunningBrandCountsJob
from devicetrail.streaming.sessions import ViewingSessionsJob
from devicetrail.streaming.windows import BrandWindowsJob, FailureAlertsJob


def device_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per message and brand, excluding messages with a failed lookup."""
    return _run_stream_job(
        DeviceStreamJob, spark, data_dir, "event_messages"
    ).brand_counts.read()


def messages_to_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages to capability CSV files, then build the four reports from them."""
    job = _run_stream_job(DeviceStreamJob, spark, data_dir, "event_messages")
    return job.write_reports((job.output / "reports").path)


def typed_stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's typed events, enriched with a device summary."""
    events = _run_stream_job(
        TypedStreamJob, spark, data_dir, "event_messages"
    ).events.read()
    return events.select(
        "message_id",
        "event_no",
        "user_agent",
        "event_name",
        "video_id",
        *SUMMARY_COLUMNS,
    )


def running_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running event counts per brand as of each message, within its 30-second window."""
    return _run_stream_job(
        RunningBrandCountsJob, spark, data_dir, "event_messages"
    ).counts.read()


def stream_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user agents resolved by the detection rules while streaming the messages."""
    rules = RuleSet(read_table(spark, data_dir, "detection_rules"))
    resolver = partial(classify_agents, rules=rules)
    return _run_stream_job(
        CatalogGrowthJob, spark, data_dir, "event_messages", resolve=resolver
    ).learned_agents()


def stream_brand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time playback events per hour and brand."""
    return _run_stream_job(
        BrandWindowsJob, spark, data_dir, "video_events"
    ).windows.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and failures per operating system in sliding windows, and flag outages."""
    job = _run_stream_job(FailureAlertsJob, spark, data_dir, "video_events")
    return job.windows.read().withColumn("is_alert", job.is_alert)


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewing sessions for each client and user agent."""
    return _run_stream_job(
        ViewingSessionsJob, spark, data_dir, "video_events"
    ).sessions.read()


def _run_stream_job[Job: StreamJob](
    kind: type[Job], spark: SparkSession, data_dir: str, table: str, **settings
) -> Job:
    catalog = read_table(spark, data_dir, "agent_catalog")
    job = kind(catalog, new_scratch_folder(spark, "stream").path, **settings)
    return job.catch_up(stream_table(spark, data_dir, table))
