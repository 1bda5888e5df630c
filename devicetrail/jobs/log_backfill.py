"""Backfill of stored log records with a new capability list, without reading the source logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    json_tuple,
    lit,
    struct,
    when,
    xxhash64,
)

from devicetrail.catalog.maintenance import lookup_parsed
from devicetrail.functions.capabilities import normalize_capability_names
from devicetrail.jobs import access_log, forensic_log
from devicetrail.jobs.log_store import INDEXES, LogStore, Revision, RunOutput
from devicetrail.operators.lookup import has_lookup_error
from devicetrail.sinks.envelopes import RECORDS

_TRIAL_SAMPLE_MODULUS = 1_000


def backfill_capabilities(
    catalog: DataFrame,
    store: LogStore,
    capabilities: Sequence[str],
    run_no: int | None = None,
) -> int:
    """Rebuild payloads as if newly ingested with ``capabilities``, and return the run number.

    Records whose lookup now fails keep their existing values. Envelopes and progress are unchanged.
    Only runs with a changed payload are rewritten, so repeating a backfill writes nothing. If the
    backfill is interrupted, the next run on the destination completes it.
    """
    store.records.location.require()
    payloads = {
        log_module: log_module.payload_of(capabilities)
        for log_module in (access_log, forensic_log)
    }
    lookup_fields = ("outcome", *normalize_capability_names(capabilities))
    old_aliases = {name: f"_old{index}" for index, name in enumerate(lookup_fields)}
    values = {
        name: when(has_lookup_error(), col(old_aliases[name])).otherwise(col(name))
        for name in old_aliases
    }

    def rebuild_payloads(records: DataFrame, *excluded_columns: str) -> DataFrame:
        """Add the rebuilt payload as ``new``, dropping ``excluded_columns`` before the lookup."""
        results = []
        stored_row = struct(*records.drop(*excluded_columns).columns).alias("stored")
        old_values = json_tuple("payload", *old_aliases).alias(*old_aliases.values())
        for log_module, payload in payloads.items():
            log_records = records.filter(col("sourcetype") == log_module.SOURCETYPE)
            parsed = log_module.reopen_payloads(
                log_records.select("payload", stored_row, old_values)
            ).drop("payload")
            enriched = lookup_parsed(parsed, catalog, "device_agent", capabilities)
            results.append(
                enriched.withColumns(values).select("stored.*", payload.alias("new"))
            )
        return DataFrame.union(*results)

    def find_changed_runs(records: DataFrame) -> list[int]:
        return (
            rebuild_payloads(records)
            .filter("new != payload")
            .agg(collect_set("run_no"))
            .first()[0]
        )

    def prepare_run(progress: DataFrame) -> RunOutput:
        records = store.records.read_numbered()
        run_column = col("run_no")
        # Sample first: one changed record marks its run for rewrite. Compare other runs in full.
        changed_runs = find_changed_runs(
            records.filter(xxhash64("position") % _TRIAL_SAMPLE_MODULUS == 0)
        )
        if remaining_runs := sorted(set(store.records.numbers()) - set(changed_runs)):
            changed_runs += find_changed_runs(
                records.filter(run_column.isin(remaining_runs))
            )
        updated = rebuild_payloads(
            records.filter(run_column.isin(changed_runs)), "payload"
        )
        updated = updated.withColumnRenamed("new", "payload").select(records.columns)
        return RunOutput(
            store.records.read().limit(0).withColumn("route", lit(RECORDS)),
            lambda *_: progress.limit(0),
            {RECORDS: Revision(changed_runs, updated)},
        )

    return store.run(INDEXES, prepare_run, run_no)
