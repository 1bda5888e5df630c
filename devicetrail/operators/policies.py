"""Error-handling policies for rows whose lookup failed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrail.operators.lookup import has_lookup_error
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize

POLICIES = ("keep", "drop", "drop_message", "fail")


class LookupFailedError(RuntimeError):
    """Raised when a lookup fails under the ``fail`` policy. The message is the ``lookup_error``."""


def apply_error_policy(df: DataFrame, policy: str) -> DataFrame:
    """Apply an error policy to the rows that have a ``lookup_error``.

    ``keep`` retains them with null device columns. ``drop`` removes them. ``drop_message`` also
    removes all rows with the same ``message_id``. ``fail`` checks for errors eagerly and raises
    ``LookupFailedError`` before anything is written.
    """
    if policy not in POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose one of {', '.join(POLICIES)}"
        )
    if policy == "drop":
        return df.filter(~has_lookup_error())
    if policy == "drop_message":
        return drop_messages(df, find_failed_messages(df))
    if policy == "fail" and (
        failed_row := df.filter(has_lookup_error()).select("lookup_error").first()
    ):
        raise LookupFailedError(failed_row.lookup_error)
    return df


def find_failed_messages(df: DataFrame) -> DataFrame:
    """The ``message_id`` of each message with a failed lookup, and the least of its errors."""
    failures_by_message = df.filter(has_lookup_error()).groupBy("message_id")
    return materialize(
        failures_by_message.agg(F.min("lookup_error").alias("lookup_error"))
    )


def drop_messages(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Remove the rows whose ``message_id`` appears in ``messages``."""
    return join_lookup(
        df, messages.select("message_id"), "message_id", "left_anti", skewed=False
    )
