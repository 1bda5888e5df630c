"""Format log records for search indexing as a flat JSON ``payload`` in a metadata envelope.

The envelope holds the record's ``host``, ``source`` and ``sourcetype``. ``origin`` and ``position``
identify where it was read from: an index and index time, or a file and line number.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import json_tuple, when

from devicetrail.functions.capabilities import normalize_capability_names
from devicetrail.functions.expressions import alias_columns
from devicetrail.operators.lookup import has_lookup_error
from devicetrail.sinks.files import json_object

ENVELOPE_SCHEMA = "payload string, host string, source string, sourcetype string, origin string, position bigint"
RECORDS, REJECTED = "records", "rejected"
MALFORMED = "malformed"
LOOKUP_FAILED = "lookup_failed"


def resolve_payload_capabilities(
    names: Iterable[str], fields: Iterable[str]
) -> list[str]:
    """Normalize payload capability names, raising if any collides with a record field."""
    names = normalize_capability_names(names)
    if conflicts := sorted(
        set(names) & {*fields, "raw_line", "outcome", "lookup_error"}
    ):
        raise ValueError(
            f"these names are fields of the record, not capabilities: {conflicts}"
        )
    return names


def rejection_reason(is_malformed: Column) -> Column:
    """Return ``malformed`` or ``lookup_failed`` if an enriched row is rejected, otherwise null."""
    return when(is_malformed, MALFORMED).when(has_lookup_error(), LOOKUP_FAILED)


def wrap_in_envelopes(
    df: DataFrame,
    payload: Column,
    is_malformed: Column,
    identity: str,
    **envelope_cols: Column,
) -> DataFrame:
    """Wrap enriched log lines in envelopes and route them to ``RECORDS`` or ``REJECTED``.

    A rejected line's payload contains its ``identity`` column, the rejection reason, any lookup
    error and the raw line.
    """
    reason = rejection_reason(is_malformed)
    error_payload = json_object(
        identity, reason.alias("reason"), "lookup_error", "raw_line"
    )
    return df.select(
        when(reason.isNull(), RECORDS).otherwise(REJECTED).alias("route"),
        when(reason.isNull(), payload).otherwise(error_payload).alias("payload"),
        *alias_columns(**envelope_cols),
    )


def with_payload_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Extract the given fields from the JSON payload and add them as string columns."""
    return records.select("*", json_tuple("payload", *field_names).alias(*field_names))
