"""End-to-end jobs that read tables from a data directory and write to scratch storage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, size, when

from devicetrail.catalog.maintenance import AutoRefreshCatalog, resolve_failed_again
from devicetrail.catalog.rules import RuleSet, classify_agents
from devicetrail.catalog.store import CatalogStore
from devicetrail.functions.capabilities import (
    DEFAULT_CAPABILITIES,
    normalize_capability_names,
)
from devicetrail.functions.logs import ACCESS_FIELDS
from devicetrail.jobs import access_log, forensic_log
from devicetrail.jobs.access_log import (
    migrate_access_log,
    unpack_access_records,
    retry_failed_lookups,
)
from devicetrail.jobs.attributes import route_attribute_records
from devicetrail.jobs.backfill import EnrichedEvents
from devicetrail.jobs.forensic_log import ingest_forensic_log
from devicetrail.jobs.log_backfill import backfill_capabilities
from devicetrail.jobs.log_store import INDEXES, LogStore, summarize_records
from devicetrail.jobs.quarantine import split_malformed
from devicetrail.operators.attributes import (
    DEVICE_PREFIX,
    FAILURE_CAUSE,
    HEADER_PREFIX,
    HeaderSource,
)
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.scratch import materialize, new_scratch_folder
from devicetrail.sinks.envelopes import with_payload_fields
from devicetrail.sinks.files import write_csv
from devicetrail.sources.capability_csv import read_capability_csv
from devicetrail.sources.tables import read_table, read_tables

STORED_CAPABILITIES = normalize_capability_names(DEFAULT_CAPABILITIES)

_LOG_POSITION_COLUMNS = ("input_kind", "source_name", "source_position")


def access_log_first_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the full access log into a new store and read the records back."""
    raw_log, catalog = read_tables(spark, data_dir, "access_log", "agent_catalog")
    store = _create_scratch_log_store(spark)
    migrate_access_log(raw_log, catalog, store)
    fields = (*ACCESS_FIELDS, *STORED_CAPABILITIES)
    return unpack_access_records(store.records.read().drop("host"), *fields).select(
        "record_id",
        "index_name",
        *fields,
        col("source").alias("envelope_source"),
        "sourcetype",
    )


def access_log_incremental_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the migration from saved progress, using the latest index time as the current time."""
    raw_log, progress, catalog = read_tables(
        spark, data_dir, "access_log", "ingest_progress", "agent_catalog"
    )
    store = _create_scratch_log_store(spark).create(progress)
    migrate_access_log(
        raw_log, catalog, store, clock=raw_log.agg(F.max("index_time")).first()[0]
    )
    fields = ("request", "status", "useragent", *STORED_CAPABILITIES)
    return unpack_access_records(store.records_with_progress(INDEXES), *fields).select(
        "record_id", "index_name", "index_time", "host", *fields, "new_position"
    )


def access_log_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify failed user agents by rule, retry, and return the recovered access records."""
    raw_log, catalog, rules = read_tables(
        spark, data_dir, "access_log", "agent_catalog", "detection_rules"
    )
    store = _create_scratch_log_store(spark)
    migrate_access_log(raw_log, catalog, store)

    catalog_store = CatalogStore(
        spark, new_scratch_folder(spark, "catalog").path
    ).start_from(catalog)
    resolve_failed_again(catalog_store, partial(classify_agents, rules=RuleSet(rules)))
    run_no = retry_failed_lookups(catalog_store.read(), store)

    recovered = store.records.read_numbered().filter(col("run_no") == run_no)
    fields = ("useragent", "device_id", "form_factor")
    return unpack_access_records(recovered, *fields).select(
        "record_id", "index_name", *fields
    )


def forensic_table_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingesting each forensic log in a collector's table from its saved line count."""
    lines, progress, catalog = read_tables(
        spark, data_dir, "forensic_log", "ingest_progress", "agent_catalog"
    )
    store = _create_scratch_log_store(spark).create(progress)
    ingest_forensic_log(lines, catalog, store)
    return forensic_log.read_stored_requests(store)


def enriched_log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access and forensic logs into one store and summarize their payloads."""
    raw_log, lines, catalog = read_tables(
        spark, data_dir, "access_log", "forensic_log", "agent_catalog"
    )
    store = _create_scratch_log_store(spark)
    migrate_access_log(raw_log, catalog, store)
    ingest_forensic_log(lines, catalog, store)
    return summarize_records(store.records.read())


def log_ingest_resolving_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both logs, classify unknown user agents, and report where each agent was first seen."""
    raw_log, lines, catalog, rules = read_tables(
        spark,
        data_dir,
        "access_log",
        "forensic_log",
        "agent_catalog",
        "detection_rules",
    )
    catalog_store = CatalogStore(
        spark, new_scratch_folder(spark, "catalog").path
    ).start_from(catalog)
    refreshing_catalog = AutoRefreshCatalog(
        catalog_store, partial(classify_agents, rules=RuleSet(rules))
    )
    store = _create_scratch_log_store(spark)
    migrate_access_log(raw_log, refreshing_catalog, store)
    (last_access_addition,) = (
        catalog_store.read_with_additions().agg(F.max("addition")).first()
    )
    ingest_forensic_log(lines, refreshing_catalog, store)

    addition = col("addition")
    origin = when(addition == 0, "catalog").when(
        addition <= last_access_addition, "access"
    )
    origins = catalog_store.read_with_additions().select(
        "user_agent", origin.otherwise("forensic")
    )
    records = join_lookup(
        _unpack_stored_records(store, "device_agent", *STORED_CAPABILITIES),
        origins.toDF("device_agent", "answer_origin"),
        "device_agent",
        before_shuffle=materialize,
    )
    return records.select(*_LOG_POSITION_COLUMNS, "answer_origin", *STORED_CAPABILITIES)


def enriched_log_capability_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both logs, then backfill three new capabilities and drop ``is_tablet``."""
    raw_log, lines, catalog = read_tables(
        spark, data_dir, "access_log", "forensic_log", "agent_catalog"
    )
    store = _create_scratch_log_store(spark)
    migrate_access_log(raw_log, catalog, store)
    ingest_forensic_log(lines, catalog, store)

    new_capabilities = ("model_name", "is_robot", "resolution_width")
    retained_capabilities = (
        name for name in DEFAULT_CAPABILITIES if name != "is_tablet"
    )
    backfill_capabilities(catalog, store, [*retained_capabilities, *new_capabilities])
    fields = (
        "host",
        "request",
        "device_id",
        "brand_name",
        *new_capabilities,
        "is_tablet",
    )
    return _unpack_stored_records(store, *fields)


def attribute_enrichment_by_header_list(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Route flow records using a list of proxy headers, and report which header was used."""
    header_names = (
        "X-Original-User-Agent",
        "X-UCBrowser-Device-UA",
        "X-OperaMini-Phone-UA",
        "User-Agent",
    )
    fields = ("device_id", "brand_name", "form_factor")
    routed = _route_flow_records(
        spark, data_dir, HeaderSource(HEADER_PREFIX, names=header_names), fields
    )
    return routed.select("record_id", "route", "detection.*").select(
        "record_id", "agent_header", "device_agent", "route", "failure_cause", *fields
    )


def attribute_enrichment_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flow records using headers matched by prefix, and return one row per attribute."""
    routed = _route_flow_records(spark, data_dir, HeaderSource(prefix=HEADER_PREFIX))
    return routed.select(
        "record_id", "route", explode("attrs").alias("attr_name", "attr_value")
    )


def attribute_enrichment_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flow records using a single user agent attribute, and summarize each record."""
    headers = HeaderSource(attribute_name=f"{HEADER_PREFIX}User-Agent")
    attrs = col("attrs")
    return _route_flow_records(spark, data_dir, headers).select(
        "record_id",
        "route",
        *(
            attrs[DEVICE_PREFIX + name].alias(name)
            for name in ("device_id", "brand_name")
        ),
        attrs[FAILURE_CAUSE].alias("failure_cause"),
        size(attrs).alias("attr_count"),
        length("payload").alias("payload_bytes"),
    )


def capability_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the capability records to CSV and read them back with typed columns."""
    path = new_scratch_folder(spark, "capability-csv").path
    write_csv(
        repartition_small_input(read_table(spark, data_dir, "capability_records")), path
    )
    records = read_capability_csv(spark, path)
    return records.withColumn("record_id", col("record_id").cast("bigint"))


def rejected_input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log lines, forensic log lines and messages that fail format validation."""
    inputs = read_tables(
        spark, data_dir, "access_log", "forensic_log", "event_messages"
    )
    _, quarantined = split_malformed(
        *inputs, new_scratch_folder(spark, "checked-input").path
    )
    return quarantined


def reenrich_changed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched playback events, apply the catalog updates, and return the changes."""
    events, catalog, updates = read_tables(
        spark, data_dir, "video_events", "agent_catalog", "catalog_updates"
    )
    event_store = EnrichedEvents(
        spark, new_scratch_folder(spark, "enriched-events").path
    )
    return event_store.add(events, catalog).backfill(updates)


def _create_scratch_log_store(spark: SparkSession) -> LogStore:
    return LogStore(spark, new_scratch_folder(spark, "log-store").path)


def _unpack_stored_records(store: LogStore, *names: str) -> DataFrame:
    """Return both logs' records with their source, position and the given fields or capabilities."""
    log_dfs = []
    for kind, log_module, position_col in (
        ("access", access_log, "record_id"),
        ("forensic", forensic_log, "position"),
    ):
        records = store.records.read().filter(
            col("sourcetype") == log_module.SOURCETYPE
        )
        parsed = log_module.reopen_payloads(
            records.withColumn("envelope_host", col("host"))
        )
        parsed = parsed.withColumn("host", col("envelope_host"))
        unpacked = with_payload_fields(
            parsed, *(name for name in names if name not in parsed.columns)
        )
        log_dfs.append(unpacked.select(lit(kind), "origin", position_col, *names))
    return DataFrame.union(*log_dfs).toDF(*_LOG_POSITION_COLUMNS, *names)


def _route_flow_records(
    spark: SparkSession, data_dir: str, headers: HeaderSource, shown: Sequence[str] = ()
) -> DataFrame:
    records, catalog = read_tables(spark, data_dir, "flow_records", "agent_catalog")
    output_path = new_scratch_folder(spark, "routed").path
    return route_attribute_records(records, catalog, headers, output_path, shown)
