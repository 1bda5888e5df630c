"""Incremental ingestion of growing forensic logs as enriched records in envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnull,
    json_object_keys,
    lit,
    map_filter,
    map_from_arrays,
    size,
    to_json,
    transform,
)

from devicetrail.catalog.maintenance import AutoRefreshCatalog, lookup_parsed
from devicetrail.filesystem import Location
from devicetrail.functions.capabilities import (
    DEFAULT_CAPABILITIES,
    normalize_capability_names,
)
from devicetrail.jobs.log_store import FILES, LogStore, RunOutput
from devicetrail.operators.headers import drop_repeated_headers, with_device_agent
from devicetrail.operators.logs import parse_forensic_log
from devicetrail.operators.policies import apply_error_policy
from devicetrail.sinks.envelopes import (
    wrap_in_envelopes,
    resolve_payload_capabilities,
    with_payload_fields,
)
from devicetrail.sources.log_files import read_line_table, read_log_files

SOURCETYPE = "mod_log_forensic"

# Header names are prefixed in the payload so that clients cannot spoof a field or capability.
HEADER_FIELD_PREFIX = "header."

_PAYLOAD_FIELDS = ("forensic_id", "request", "useragent", "raw_line", "outcome")
_RESERVED_NAMES = (*_PAYLOAD_FIELDS, "host", "line_no")


def ingest_forensic_log(
    source: str | DataFrame,
    catalog: DataFrame | AutoRefreshCatalog,
    store: LogStore,
    *,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    closed: bool = False,
    stop_on_failure: bool = False,
    run_no: int | None = None,
) -> int:
    """Enrich and write requests from unprocessed lines, and return the run number.

    ``source`` is a file, a directory, or a table of lines with ``file_path`` and ``byte_offset``.
    A final line without a line feed is deferred unless the files are ``closed``.

    Malformed lines and failed lookups go to ``rejected``. With ``stop_on_failure``, a failed lookup
    raises ``LookupFailedError`` instead and nothing is written. Nothing is written either if an
    ``AutoRefreshCatalog`` cannot resolve the run's unknown user agents.
    """
    spark = store.location.spark
    capabilities = resolve_payload_capabilities(capabilities, _RESERVED_NAMES)
    if not isinstance(source, DataFrame):
        Location(spark, source).require()

    def prepare_run(progress: DataFrame) -> RunOutput:
        if isinstance(source, DataFrame):
            batch = read_line_table(source, progress)
        else:
            batch = read_log_files(spark, source, progress, closed=closed)
        enriched = apply_error_policy(
            lookup_parsed(
                _parse_requests(batch.lines), catalog, "device_agent", capabilities
            ),
            "fail" if stop_on_failure else "keep",
        )
        return RunOutput(
            _build_envelopes(enriched, capabilities), lambda *_: batch.reached
        )

    return store.run(FILES, prepare_run, run_no)


def retry_failed_lookups(
    catalog: DataFrame,
    store: LogStore,
    *,
    capabilities: Sequence[str] = DEFAULT_CAPABILITIES,
    run_no: int | None = None,
) -> int:
    """Write rejected forensic lines whose lookup no longer fails, and return the run number.

    Each is moved out of ``rejected`` exactly once across retries. The log files are not read.
    """
    capabilities = resolve_payload_capabilities(capabilities, _RESERVED_NAMES)

    def retry_lookup(failed: DataFrame) -> DataFrame:
        lines = failed.selectExpr("*", "origin AS file_path", "position AS line_no")
        return lookup_parsed(
            _reparse_stored_lines(lines), catalog, "device_agent", capabilities
        )

    return store.retry(
        FILES,
        SOURCETYPE,
        retry_lookup,
        lambda df: _build_envelopes(df, capabilities),
        run_no,
    )


def read_stored_requests(store: LogStore) -> DataFrame:
    """Read stored requests with the default capabilities and each file's consumed line count."""
    records = store.records_with_progress(FILES).filter(col("sourcetype") == SOURCETYPE)
    fields = (
        "forensic_id",
        "request",
        "useragent",
        *normalize_capability_names(DEFAULT_CAPABILITIES),
    )
    return with_payload_fields(records, *fields).select(
        col("origin").alias("file_path"),
        col("position").alias("line_no"),
        *(*fields[:2], "host", *fields[2:], "new_position"),
    )


def reopen_payloads(records: DataFrame) -> DataFrame:
    """Parse each stored ``payload`` back into its source fields and add ``device_agent``."""
    return _reparse_stored_lines(with_payload_fields(records, "raw_line"))


def header_count() -> Column:
    """Count the headers in a stored record's payload."""
    keys = json_object_keys("payload")
    return size(F.filter(keys, lambda key: key.startswith(HEADER_FIELD_PREFIX)))


def payload_of(capabilities: Sequence[str]) -> Column:
    """Serialize an enriched request's fields, headers and the given capabilities as flat JSON."""
    fields = [
        *_PAYLOAD_FIELDS,
        *resolve_payload_capabilities(capabilities, _RESERVED_NAMES),
    ]
    header_fields = transform(
        "headers.header_name", lambda name: concat(lit(HEADER_FIELD_PREFIX), name)
    )
    keys = concat(lit(fields), header_fields)
    values = concat(array(*fields), "headers.header_value")
    return to_json(
        map_filter(map_from_arrays(keys, values), lambda _, v: v.isNotNull())
    )


def _parse_requests(lines: DataFrame) -> DataFrame:
    return drop_repeated_headers(
        with_device_agent(parse_forensic_log(lines, keep_malformed=True))
    )


def _reparse_stored_lines(lines: DataFrame) -> DataFrame:
    """Reparse stored lines, appending a carriage return so that they are not stripped twice."""
    return _parse_requests(lines.withColumn("raw_line", concat("raw_line", lit("\r"))))


def _build_envelopes(requests: DataFrame, capabilities: Sequence[str]) -> DataFrame:
    return wrap_in_envelopes(
        requests,
        payload_of(capabilities),
        is_malformed=isnull("request"),
        identity="line_no",
        host=col("host"),
        source=col("file_path"),
        sourcetype=lit(SOURCETYPE),
        origin=col("file_path"),
        position=col("line_no"),
    )
