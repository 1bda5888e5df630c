"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from devicetrail.reports import (
    access,
    capabilities,
    cardinality,
    coverage,
    devices,
    forensic,
    ingestion,
    networks,
    video,
    visits,
)
from devicetrail.sources.capability_csv import cast_capability_records
from devicetrail.sources.tables import read_table, read_tables

_EVENT_TABLES = ("video_events", "agent_catalog")
_ACCESS_LOG_TABLES = ("access_log", "agent_catalog")


def requests_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests by device brand."""
    return devices.brand_shares(
        *read_tables(spark, data_dir, "event_messages", "agent_catalog")
    )


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and clients by form factor, brand and model, with subtotals."""
    return devices.roll_up_devices(*read_tables(spark, data_dir, *_EVENT_TABLES))


def daily_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands per day."""
    return devices.top_daily_brands(*read_tables(spark, data_dir, *_EVENT_TABLES))


def os_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's weekly share of traffic within its OS."""
    return devices.version_shares(*read_tables(spark, data_dir, *_EVENT_TABLES))


def os_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize OS version transitions for returning devices."""
    return devices.version_changes(*read_tables(spark, data_dir, *_EVENT_TABLES))


def preferences_by_form_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize language preferences and data-saver usage by form factor."""
    return devices.language_preferences(*read_tables(spark, data_dir, *_EVENT_TABLES))


def phone_top_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common phone screen resolutions per OS."""
    records = cast_capability_records(read_table(spark, data_dir, "capability_records"))
    return capabilities.top_phone_resolutions_by_os(
        capabilities.count_capability_records(records)
    )


def device_test_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select test devices and OS versions that cover 90% of each form factor's traffic."""
    return capabilities.covering_configurations(
        read_table(spark, data_dir, "capability_records")
    )


def video_failure_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playback failure rates by brand and OS version with the overall rate."""
    return video.failure_rates(*read_tables(spark, data_dir, *_EVENT_TABLES))


def video_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each video's audience by form factor and screen width."""
    return video.audience_profiles(*read_tables(spark, data_dir, *_EVENT_TABLES))


def access_traffic_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily requests, bytes and errors by site and form factor."""
    return access.daily_traffic(*read_tables(spark, data_dir, *_ACCESS_LOG_TABLES))


def top_paths_by_form_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per form factor."""
    return access.top_paths(*read_tables(spark, data_dir, *_ACCESS_LOG_TABLES))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response size quantiles by site and form factor."""
    return access.size_quantiles(*read_tables(spark, data_dir, *_ACCESS_LOG_TABLES))


def robot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bot's traffic per site."""
    return access.robot_load(*read_tables(spark, data_dir, *_ACCESS_LOG_TABLES))


def access_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the access log into visits with entry page, exit page and form factor."""
    return visits.sessionize_visits(*read_tables(spark, data_dir, *_ACCESS_LOG_TABLES))


def referrer_chain_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each request to its landing request and external referrer."""
    return visits.attribute_landing_pages(
        *read_tables(spark, data_dir, *_ACCESS_LOG_TABLES)
    )


def forensic_unfinished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were logged as started but never as completed."""
    tables = read_tables(spark, data_dir, "forensic_log", "agent_catalog")
    return forensic.unfinished_requests(*tables)


def proxy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forwarding chains into networks and summarize their traffic and device models."""
    return networks.forwarding_networks(*read_tables(spark, data_dir, *_EVENT_TABLES))


def detection_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device detection coverage by traffic source."""
    sources = (
        "video_events",
        "http_requests",
        "event_messages",
        "access_log",
        "forensic_log",
    )
    return coverage.outcomes_by_source(
        *read_tables(spark, data_dir, *sources, "agent_catalog")
    )


def header_choice_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that resolve to a different device when detection uses fewer headers."""
    tables = read_tables(spark, data_dir, "http_requests", "agent_catalog")
    return coverage.compare_header_choices(*tables)


def event_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys found in events and flag those that the typed schema drops."""
    return coverage.profile_event_keys(read_table(spark, data_dir, "event_messages"))


def log_arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency for each access log index."""
    return ingestion.arrival_delays(read_table(spark, data_dir, "access_log"))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the access and forensic log backlogs from the ingestion checkpoints."""
    tables = read_tables(
        spark, data_dir, "ingest_progress", "access_log", "forensic_log"
    )
    return ingestion.source_backlogs(*tables)


def brand_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices per brand."""
    return cardinality.brand_reach(*read_tables(spark, data_dir, *_EVENT_TABLES))


def rolling_agent_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct user agent counts."""
    return cardinality.agents_over_time(read_table(spark, data_dir, "video_events"))


def heavy_hitter_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user agents that account for at least 0.5% of playback events."""
    return cardinality.dominant_agents(*read_tables(spark, data_dir, *_EVENT_TABLES))


def lookup_cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cache hit rates for detection service lookups at various cache sizes."""
    return cardinality.cache_hit_rates(read_table(spark, data_dir, "video_events"))
