"""Incremental migration of stored access log lines to enriched records in envelopes."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from devicetrail.catalog.maintenance import AutoRefreshCatalog, lookup_parsed
from devicetrail.functions.capabilities import DEFAULT_CAPABILITIES
from devicetrail.functions.events import MAX_ARRIVAL_DELAY_SECONDS
from devicetrail.functions.logs import ACCESS_FIELDS
from devicetrail.jobs.log_store import INDEXES, LogStore, Revision, RunOutput
from devicetrail.operators.logs import parse_access_log
from devicetrail.operators.policies import apply_error_policy
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.scratch import materialize, materialize_with_metrics
from devicetrail.sinks.envelopes import (
    REJECTED,
    wrap_in_envelopes,
    resolve_payload_capabilities,
    rejection_reason,
    with_payload_fields,
)
from devicetrail.sinks.files import json_object
from devicetrail.sources.tables import string_columns_ddl

# Default envelope metadata for access log records.
SOURCE = "apache_test"
SOURCETYPE = "enriched_access_combined"

_PAYLOAD_FIELDS = ("record_id", "index_name", "index_time", *ACCESS_FIELDS, "outcome")


def migrate_access_log(
    raw_log: DataFrame,
    catalog: DataFrame | AutoRefreshCatalog,
    store: LogStore,
    *,
    clock: int | None = None,
    delay: int = MAX_ARRIVAL_DELAY_SECONDS,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    source: str = SOURCE,
    stop_on_failure: bool = False,
    run_no: int | None = None,
) -> int:
    """Enrich and write pending records, and return the run number.

    If the destination does not exist yet, all records are loaded. Later runs load records indexed
    after their index's checkpoint and more than ``delay`` seconds before ``clock`` (epoch seconds,
    defaulting to now). Only written records advance a checkpoint.

    Malformed lines and failed lookups go to ``rejected``, once each. With ``stop_on_failure``, a
    failed lookup raises ``LookupFailedError`` instead and nothing is written. Nothing is written
    either if an ``AutoRefreshCatalog`` cannot resolve the run's unknown user agents.
    """
    if delay < 0:
        raise ValueError("the arrival delay cannot be negative")
    capabilities = resolve_payload_capabilities(capabilities, _PAYLOAD_FIELDS)
    cutoff = (int(time.time()) if clock is None else clock) - delay

    def prepare_run(progress: DataFrame) -> RunOutput:
        if is_incremental := store.exists():
            pending = _get_pending_records(raw_log, store, progress, cutoff)
        else:
            pending = raw_log.withColumn("was_set_aside", lit(False))
        lines = parse_access_log(pending, keep_malformed=True)
        enriched = apply_error_policy(
            lookup_parsed(lines, catalog, "useragent", capabilities),
            "fail" if stop_on_failure else "keep",
        )
        is_valid = rejection_reason(is_malformed=isnull("host")).isNull()
        to_write = enriched.filter(is_valid | ~col("was_set_aside"))
        recovered = enriched.filter(is_valid & col("was_set_aside"))
        revisions = (
            _build_rejected_revisions(store, recovered) if is_incremental else {}
        )
        return RunOutput(
            _build_envelopes(to_write, capabilities, source),
            _compute_progress,
            revisions,
        )

    return store.run(INDEXES, prepare_run, run_no)


def retry_failed_lookups(
    catalog: DataFrame,
    store: LogStore,
    *,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    run_no: int | None = None,
) -> int:
    """Write rejected access records whose lookup no longer fails, and return the run number.

    Each is removed from ``rejected`` and written exactly once across retries and migrations.
    """
    capabilities = resolve_payload_capabilities(capabilities, _PAYLOAD_FIELDS)

    def retry_lookup(failed: DataFrame) -> DataFrame:
        lines = parse_access_log(unpack_access_records(failed))
        return lookup_parsed(lines, catalog, "useragent", capabilities)

    def wrap_recovered(recovered: DataFrame) -> DataFrame:
        return _build_envelopes(recovered, capabilities, col("source"))

    return store.retry(INDEXES, SOURCETYPE, retry_lookup, wrap_recovered, run_no)


def payload_of(capabilities: Sequence[str]) -> Column:
    """Serialize an enriched line's fields and the given capabilities as flat JSON."""
    return json_object(
        *_PAYLOAD_FIELDS, *resolve_payload_capabilities(capabilities, _PAYLOAD_FIELDS)
    )


def reopen_payloads(records: DataFrame) -> DataFrame:
    """Parse each stored ``payload`` back into its source fields and add ``device_agent``."""
    schema = f"record_id long, index_time long, {string_columns_ddl('index_name', *ACCESS_FIELDS)}"
    parsed = records.drop("host").select(
        "*", inline(array(from_json("payload", schema)))
    )
    return parsed.withColumn("device_agent", col("useragent"))


def unpack_access_records(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Filter envelopes to access records and extract their ID, index and the given fields."""
    access_envelopes = envelopes.filter(col("sourcetype") == SOURCETYPE)
    return (
        with_payload_fields(access_envelopes, "record_id", *fields)
        .withColumn("record_id", col("record_id").cast("bigint"))
        .selectExpr("*", "origin AS index_name", "position AS index_time")
    )


def _build_envelopes(
    lines: DataFrame, capabilities: Sequence[str], source: Column | str
) -> DataFrame:
    return wrap_in_envelopes(
        lines,
        payload_of(capabilities),
        is_malformed=isnull("host"),
        identity="record_id",
        host=col("host"),
        source=lit(source),
        sourcetype=lit(SOURCETYPE),
        origin=col("index_name"),
        position=col("index_time"),
    )


def _get_pending_records(
    raw_log: DataFrame, store: LogStore, progress: DataFrame, cutoff: int
) -> DataFrame:
    """Return unwritten records between checkpoint and cutoff; ``was_set_aside`` flags past rejects.

    A scan of two narrow columns finds the earliest pending time. That lower bound is pushed down
    to the log and destination scans, so older data is not read.
    """
    index_time = col("index_time")
    checkpoints = progress.select(
        col("source_name").alias("index_name"), "saved_position"
    )

    def filter_to_pending_range(records: DataFrame) -> DataFrame:
        with_checkpoint = join_lookup(
            records.filter(index_time < cutoff), checkpoints, "index_name"
        )
        return with_checkpoint.filter(index_time > zeroifnull("saved_position"))

    (min_index_time,) = filter_to_pending_range(raw_log).agg(F.min(index_time)).first()
    # Past a checkpoint, the store holds only rejected records and those recovered by a retry.
    stored, rejected = (
        unpack_access_records(table.read().filter(col("position") >= min_index_time))
        .select("record_id", "index_name", "index_time")
        .withColumn("was_stored", lit(table is store.records))
        for table in (store.records, store.rejected)
    )
    processed = (
        filter_to_pending_range(stored.union(rejected))
        .groupBy("record_id")
        .agg(bool_or("was_stored"))
    )
    processed = materialize(processed.toDF("record_id", "was_stored"))
    candidates = filter_to_pending_range(
        repartition_small_input(raw_log.filter(index_time >= min_index_time))
    )
    return (
        join_lookup(candidates, processed, "record_id", skewed=False)
        .filter("was_stored IS NOT TRUE")
        .withColumn("was_set_aside", isnotnull("was_stored"))
    )


def _build_rejected_revisions(
    store: LogStore, recovered: DataFrame
) -> dict[str, Revision]:
    """Build the revisions that remove this run's recovered records from ``rejected``."""
    recovered_ids, metrics = materialize_with_metrics(
        recovered.select("record_id", "index_time"), earliest=F.min("index_time")
    )
    if metrics["earliest"] is None:
        return {}
    recent_rejects = store.rejected.read_numbered().filter(
        col("position") >= metrics["earliest"]
    )
    to_remove = materialize(
        unpack_access_records(recent_rejects).join(
            recovered_ids, "record_id", "left_semi"
        )
    )
    return {REJECTED: store.rejected_without(to_remove)}


def _compute_progress(records: DataFrame, rejected: DataFrame) -> DataFrame:
    written = records.withColumn("written", col("position"))
    return (
        written.unionByName(rejected, allowMissingColumns=True)
        .groupBy(col("origin").alias("source_name"))
        .agg(
            F.max("written").alias("saved_position"),
            F.max("position").alias("read_until"),
        )
    )
