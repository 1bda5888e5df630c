"""CLI commands. Each takes paths where the corresponding library function takes DataFrames."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from devicetrail.catalog import induction, maintenance
from devicetrail.catalog.resolvers import resolve_agents, resolve_headers
from devicetrail.catalog.rules import RuleSet, classify_agents
from devicetrail.catalog.service import ServiceClient
from devicetrail.catalog.store import CatalogStore, read_catalog
from devicetrail.functions.capabilities import DEFAULT_CAPABILITIES
from devicetrail.functions.events import MAX_ARRIVAL_DELAY_SECONDS, typed_device_agent
from devicetrail.functions.headers import DEVICE_HEADERS
from devicetrail.jobs import access_log, event_files, forensic_log, log_backfill
from devicetrail.jobs.attributes import route_attribute_records
from devicetrail.jobs.backfill import EnrichedEvents
from devicetrail.jobs.csv_reports import write_csv_reports
from devicetrail.jobs.log_store import LogStore, summarize_records
from devicetrail.jobs.quarantine import split_malformed
from devicetrail.operators.attributes import HeaderSource
from devicetrail.queries import QUERIES
from devicetrail.sources.streams import FILES_PER_BATCH, stream_lines, stream_parquet
from devicetrail.sources.tables import SCHEMAS, read_parquet, scan_raw_log
from devicetrail.streaming.attributes import AttributeRoutingJob
from devicetrail.streaming.catalog_growth import CatalogGrowthJob
from devicetrail.streaming.deduplication import EventDeduplicationJob
from devicetrail.streaming.inventory import DeviceInventoryJob
from devicetrail.streaming.messages import (
    DeviceStreamJob,
    TypedStreamJob,
    VersionedStreamJob,
)
from devicetrail.streaming.running_counts import RunningBrandCountsJob
from devicetrail.streaming.sessions import ViewingSessionsJob
from devicetrail.streaming.windows import BrandWindowsJob, FailureAlertsJob

# Maps each streaming job name to its class and input schema name.
STREAMS = {
    "devices": (DeviceStreamJob, "event_messages"),
    "typed-events": (TypedStreamJob, "event_messages"),
    "versioned-events": (VersionedStreamJob, "event_messages"),
    "running-counts": (RunningBrandCountsJob, "event_messages"),
    "catalog-growth": (CatalogGrowthJob, "event_messages"),
    "attributes": (AttributeRoutingJob, "flow_records"),
    "brand-windows": (BrandWindowsJob, "video_events"),
    "failure-alerts": (FailureAlertsJob, "video_events"),
    "deduplicate": (EventDeduplicationJob, "video_events"),
    "sessions": (ViewingSessionsJob, "video_events"),
    "inventory": (DeviceInventoryJob, "access_log"),
}

COMMANDS: list[Callable[..., None]] = []


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@_register_command
def query(
    spark: SparkSession, name: Literal[*QUERIES], tables: str, output: str | None = None
) -> None:
    """Run a built-in query on a directory of tables.

    The result is written to OUTPUT as Parquet. Without OUTPUT, its first rows are shown.
    """
    _write_or_show(QUERIES[name](spark, tables), output)


@_register_command
def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    source: str,
    catalog: str,
    output: str,
    text_lines: bool = False,
    interval: float | None = None,
    catch_up: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    period_seconds: int | None = None,
    prefix: str = "",
    attribute_name: str = "",
    device_headers: Sequence[str] = DEVICE_HEADERS,
    rules: str | None = None,
    service_url: str | None = None,
) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory.

    The job runs until stopped or, with --catch-up, until all available input is processed. Restart
    it with the same OUTPUT to resume. With --text-lines, messages are read line by line from text
    files or socket://host:port. The attributes job requires PREFIX or ATTRIBUTE_NAME, and
    catalog-growth requires RULES or SERVICE_URL. The running-counts, deduplicate and sessions
    tables are partitioned into periods of PERIOD_SECONDS, which must not change across restarts.
    If CATALOG is a store, each batch uses its latest entries; only catalog-growth keeps a copy.
    """
    job_class, schema_name = STREAMS[job]
    source_df = _read_source_stream(
        spark, source, schema_name, text_lines, files_per_batch
    )
    job_kwargs = {}
    if job_class is AttributeRoutingJob:
        job_kwargs["headers"] = HeaderSource(prefix, attribute_name, device_headers)
    if job_class is CatalogGrowthJob:
        job_kwargs["resolve"] = _build_agent_classifier(spark, rules, service_url)
    if period_seconds is not None:
        if job_class not in (
            RunningBrandCountsJob,
            EventDeduplicationJob,
            ViewingSessionsJob,
        ):
            raise ValueError(f"the job {job} has no periods to choose")
        job_kwargs["period_seconds"] = period_seconds

    store = CatalogStore(spark, catalog)
    use_store = store.exists() and job_class is not CatalogGrowthJob
    stream_job = job_class(
        store if use_store else read_catalog(spark, catalog), output, **job_kwargs
    )
    if catch_up:
        stream_job.catch_up(source_df)
    else:
        stream_job.start(source_df, interval).awaitTermination()


@_register_command
def migrate_access_log(
    spark: SparkSession,
    source: str,
    catalog: str,
    destination: str,
    indexes: Sequence[str] = (),
    clock: int | None = None,
    delay: int = MAX_ARRIVAL_DELAY_SECONDS,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    envelope_source: str = access_log.SOURCE,
    stop_on_failure: bool = False,
    run_no: int | None = None,
    rules: str | None = None,
    service_url: str | None = None,
) -> None:
    """Enrich the access-log records stored since the last run.

    SOURCE is a Parquet path or table:NAME. Records stored in the last DELAY seconds before CLOCK
    (epoch seconds, default now) are deferred to the next run. The first run loads all records.
    Without INDEXES, every index of the source is migrated. With RULES or SERVICE_URL, unknown
    agents are resolved and added to CATALOG, which must then be a store.
    """
    raw_log = scan_raw_log(spark, source)
    access_log.migrate_access_log(
        raw_log.filter(raw_log.index_name.isin(*indexes)) if indexes else raw_log,
        _load_log_catalog(spark, catalog, rules, service_url),
        LogStore(spark, destination),
        clock=clock,
        delay=delay,
        capabilities=capabilities,
        source=envelope_source,
        stop_on_failure=stop_on_failure,
        run_no=run_no,
    )


@_register_command
def retry_failed_lookups(
    spark: SparkSession,
    catalog: str,
    destination: str,
    log: Literal["access", "forensic"] = "access",
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    run_no: int | None = None,
) -> None:
    """Reprocess and store the failed lines of one LOG whose agents the catalog now resolves."""
    (access_log if log == "access" else forensic_log).retry_failed_lookups(
        read_catalog(spark, catalog),
        LogStore(spark, destination),
        capabilities=capabilities,
        run_no=run_no,
    )


@_register_command
def ingest_forensic_log(
    spark: SparkSession,
    source: str,
    catalog: str,
    destination: str,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    closed: bool = False,
    stop_on_failure: bool = False,
    run_no: int | None = None,
    rules: str | None = None,
    service_url: str | None = None,
) -> None:
    """Enrich the lines appended to a forensic log file or directory since the last run.

    A final line without a trailing newline is read only with --closed.
    With RULES or SERVICE_URL, unknown agents are resolved and added to the CATALOG store.
    """
    forensic_log.ingest_forensic_log(
        source,
        _load_log_catalog(spark, catalog, rules, service_url),
        LogStore(spark, destination),
        capabilities=capabilities,
        closed=closed,
        stop_on_failure=stop_on_failure,
        run_no=run_no,
    )


@_register_command
def backfill_capabilities(
    spark: SparkSession,
    catalog: str,
    destination: str,
    capabilities: Sequence[str],
    run_no: int | None = None,
) -> None:
    """Rewrite stored log records with a new capability list, without rereading the source logs."""
    catalog_df = read_catalog(spark, catalog)
    store = LogStore(spark, destination)
    log_backfill.backfill_capabilities(catalog_df, store, capabilities, run_no)


@_register_command
def summarize_logs(
    spark: SparkSession, destination: str, output: str | None = None
) -> None:
    """Count the records that the log jobs stored, by source and form factor."""
    records = LogStore(spark, destination).records
    records.location.require()
    _write_or_show(summarize_records(records.read()), output)


@_register_command
def ingest_event_files(
    spark: SparkSession, source: str, output: str, clock: datetime | None = None
) -> None:
    """Convert JSON array files to typed JSON lines, timestamped with CLOCK or the current time."""
    event_files.ingest_event_files(spark, source, output, clock)


@_register_command
def enrich_event_files(
    spark: SparkSession,
    source: str,
    catalog: str,
    output: str,
    clock: datetime | None = None,
) -> None:
    """Convert JSON array files to enriched, ASCII-only JSON lines and an error report."""
    event_files.enrich_event_files(
        spark, source, read_catalog(spark, catalog), output, clock
    )


@_register_command
def enrich_event_objects(
    spark: SparkSession, source: str, catalog: str, output: str
) -> None:
    """Convert files of concatenated JSON objects to enriched JSON lines and an error report."""
    event_files.enrich_event_objects(
        spark, source, read_catalog(spark, catalog), output
    )


@_register_command
def route_attributes(
    spark: SparkSession,
    source: str,
    catalog: str,
    output: str,
    prefix: str = "",
    attribute_name: str = "",
    device_headers: Sequence[str] = DEVICE_HEADERS,
) -> None:
    """Enrich Parquet records that have an attrs map and route them to success and failure tables.

    Headers are the attributes under PREFIX; the first non-empty one in DEVICE_HEADERS identifies
    the device. Without a prefix, ATTRIBUTE_NAME holds the user agent.
    """
    headers = HeaderSource(prefix, attribute_name, device_headers)
    records = spark.read.parquet(source)
    route_attribute_records(records, read_catalog(spark, catalog), headers, output)


@_register_command
def csv_reports(
    spark: SparkSession, source: str, output: str, split_files: bool = False
) -> None:
    """Write or overwrite the four OS and screen size reports from capability CSV.

    With --split-files, large files are split across tasks and multiline fields are rejected.
    """
    write_csv_reports(spark, source, output, line_breaks=not split_files)


@_register_command
def message_reports(
    spark: SparkSession,
    source: str,
    catalog: str,
    output: str,
    text_lines: bool = False,
) -> None:
    """Run the devices stream on available input, then write four CSV reports to OUTPUT/reports."""
    job = DeviceStreamJob(read_catalog(spark, catalog), output)
    job.catch_up(
        _read_source_stream(
            spark, source, "event_messages", text_lines, FILES_PER_BATCH
        )
    )
    job.write_reports((job.output / "reports").path)


@_register_command
def quarantine(
    spark: SparkSession, access: str, forensic: str, messages: str, output: str
) -> None:
    """Split the raw access, forensic and message tables into accepted and quarantined rows."""
    split_malformed(
        scan_raw_log(spark, access),
        read_parquet(spark, forensic, "forensic_log"),
        read_parquet(spark, messages, "event_messages"),
        output,
    )


@_register_command
def refresh_catalog(
    spark: SparkSession,
    store: str,
    events: str,
    start_from: str | None = None,
    rules: str | None = None,
    service_url: str | None = None,
    failed_too: bool = False,
) -> None:
    """Resolve new agents in typed events using RULES or a service, and add them to a catalog store.

    If STORE does not exist, it is initialized from START_FROM, or empty by default. With
    --failed-too, previously failed lookups are retried.
    """
    resolve = _build_agent_classifier(spark, rules, service_url)
    events_df = read_parquet(spark, events, "video_events")
    catalog = _open_catalog_store(spark, store, start_from)
    maintenance.refresh_catalog(catalog, events_df, typed_device_agent(), resolve)
    if failed_too:
        maintenance.resolve_failed_again(catalog, resolve)


@_register_command
def detect_requests(
    spark: SparkSession, requests: str, service_url: str, output: str
) -> None:
    """Enrich requests with one detection service call per distinct set of device headers."""
    factory = _build_client_factory(service_url)
    _write_or_show(
        resolve_headers(read_parquet(spark, requests, "http_requests"), factory), output
    )


@_register_command
def upsert_catalog(
    spark: SparkSession, store: str, updates: str, start_from: str | None = None
) -> None:
    """Upsert each agent's latest detection result into a catalog store.

    If STORE does not exist, it is initialized from START_FROM, or empty by default.
    """
    updates_df = read_parquet(spark, updates, "catalog_updates")
    maintenance.upsert_catalog(
        _open_catalog_store(spark, store, start_from), updates_df
    )


@_register_command
def induce_rules(spark: SparkSession, catalog: str, output: str) -> None:
    """Learn detection rules from a catalog, and write them as a table that --rules accepts."""
    _write_or_show(induction.induce_rules(read_catalog(spark, catalog)), output)


@_register_command
def store_events(spark: SparkSession, events: str, catalog: str, table: str) -> None:
    """Enrich typed events into a table that can be backfilled, skipping events already stored."""
    events_df = read_parquet(spark, events, "video_events")
    EnrichedEvents(spark, table).add(events_df, read_catalog(spark, catalog))


@_register_command
def backfill(
    spark: SparkSession, table: str, updates: str, output: str | None = None
) -> None:
    """Apply newer detection results to stored events, and report the events that changed."""
    event_store = EnrichedEvents(spark, table)
    event_store.table.location.require()
    _write_or_show(
        event_store.backfill(read_parquet(spark, updates, "catalog_updates")), output
    )


def _read_source_stream(
    spark: SparkSession,
    source: str,
    schema_name: str,
    text_lines: bool,
    files_per_batch: int,
) -> DataFrame:
    if not text_lines:
        return stream_parquet(spark, source, schema_name, files_per_batch)
    if schema_name != "event_messages":
        raise ValueError("only messages can be read as text lines")
    return stream_lines(spark, source, files_per_batch)


def _build_agent_classifier(
    spark: SparkSession, rules: str | None, service_url: str | None
) -> Callable[[DataFrame], DataFrame]:
    if bool(rules) == bool(service_url):
        raise ValueError("give either --rules or --service-url")
    if service_url:
        return partial(resolve_agents, factory=_build_client_factory(service_url))
    return partial(
        classify_agents, rules=RuleSet(read_parquet(spark, rules, "detection_rules"))
    )


def _build_client_factory(url: str) -> Callable[[], ServiceClient]:
    # Fail fast on an invalid URL before any task runs. Creating a client opens no connection.
    ServiceClient(url).close()
    return partial(ServiceClient, url)


def _load_log_catalog(
    spark: SparkSession, path: str, rules: str | None, service_url: str | None
) -> DataFrame | maintenance.AutoRefreshCatalog:
    if not (rules or service_url):
        return read_catalog(spark, path)
    if not (store := CatalogStore(spark, path)).exists():
        raise ValueError(f"{path} is no catalog store; make one with refresh-catalog")
    return maintenance.AutoRefreshCatalog(
        store, _build_agent_classifier(spark, rules, service_url)
    )


def _open_catalog_store(
    spark: SparkSession, path: str, start_from: str | None
) -> CatalogStore:
    empty_catalog = spark.createDataFrame([], SCHEMAS["agent_catalog"])
    initial_catalog = read_catalog(spark, start_from) if start_from else empty_catalog
    return CatalogStore(spark, path).start_from(initial_catalog)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
