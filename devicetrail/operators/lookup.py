"""Detect devices by joining rows to the catalog on the exact user agent string.

A catalog has one row per ``user_agent``, with its ``capabilities`` and a ``lookup_error``. The
``outcome`` of a lookup is ``matched`` on success, ``failed`` if the catalog row has an error (all
capabilities are null), or ``generic`` if no catalog row matches (the generic device is used).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from devicetrail.functions.capabilities import (
    DEFAULT_CAPABILITIES,
    GENERIC_DEVICE,
    capability_columns,
    generic_capabilities,
    is_handset,
    os_label,
    cast_capability,
    normalize_capability_names,
)
from devicetrail.functions.expressions import as_column, alias_columns
from devicetrail.functions.headers import DEVICE_HEADERS
from devicetrail.functions.text import non_empty
from devicetrail.operators.headers import with_device_agent
from devicetrail.plans.joins import join_lookup
from devicetrail.plans.scratch import materialize

MATCHED = "matched"
GENERIC = "generic"
FAILED = "failed"

# Pass this instead of a list of names to get a single ``capabilities`` map column.
ALL_CAPABILITIES = None

# Device summary columns mapped to their source capabilities.
_SUMMARY_SOURCES = {
    "device_name": "complete_device_name",
    "device_make": "brand_name",
    "device_model": "model_name",
    "device_form_factor": "form_factor",
}
SUMMARY_COLUMNS = (*_SUMMARY_SOURCES, "device_os_label")
SUMMARY_CAPABILITIES = (*_SUMMARY_SOURCES.values(), "device_os", "device_os_version")


def has_lookup_error() -> Column:
    """Return whether a catalog or enriched row has a non-null, non-empty ``lookup_error``."""
    return coalesce("lookup_error", lit("")) != ""


def lookup_result_columns(
    capabilities: Sequence[str] | None, typed: bool = False
) -> dict[str, Column]:
    """Build the ``outcome``, ``lookup_error`` and capability columns for a catalog row."""
    has_error = has_lookup_error()
    valid_capabilities = when(~has_error, col("capabilities"))
    result_columns = {
        "outcome": when(has_error, FAILED).otherwise(MATCHED),
        "lookup_error": non_empty("lookup_error"),
    }
    if capabilities is ALL_CAPABILITIES:
        return result_columns | {"capabilities": valid_capabilities}
    return result_columns | capability_columns(valid_capabilities, capabilities, typed)


def default_to_generic(
    rows: DataFrame, capabilities: Sequence[str] | None, typed: bool = False
) -> DataFrame:
    """Fill in the generic device defaults for rows with a null ``outcome``."""
    if capabilities is ALL_CAPABILITIES:
        defaults = {"capabilities": generic_capabilities()}
    else:
        defaults = {
            name: lit(GENERIC_DEVICE.get(name))
            for name in normalize_capability_names(capabilities)
        }
        if typed:
            defaults = {
                name: cast_capability(name, text) for name, text in defaults.items()
            }
    defaults["outcome"] = lit(GENERIC)
    is_unmatched = isnull("outcome")
    return rows.withColumns(
        {
            name: when(is_unmatched, value).otherwise(col(name))
            for name, value in defaults.items()
        }
    )


def lookup_user_agent(
    rows: DataFrame,
    catalog: DataFrame,
    agent: Column | str,
    capabilities: Sequence[str] | None = DEFAULT_CAPABILITIES,
    *,
    typed: bool = False,
    derived: Mapping[str, Column] | None = None,
    **join_options,
) -> DataFrame:
    """Add ``outcome``, ``lookup_error``, ``device_id`` and the named capabilities to every row.

    Existing columns with these names are replaced. ``typed`` casts flags to booleans and
    resolutions to integers. ``derived`` adds expressions over the catalog's columns, computed per
    user agent instead of per row. ``join_options`` are passed to ``join_lookup``.
    """
    result_columns = lookup_result_columns(capabilities, typed) | dict(derived or {})
    lookup_df = catalog.select(
        col("user_agent").alias("_agent"), *alias_columns(**result_columns)
    )
    keyed_df = rows.withColumn("_agent", as_column(agent)).drop(*result_columns)
    joined = join_lookup(keyed_df, lookup_df, "_agent", **join_options).drop("_agent")
    return default_to_generic(joined, capabilities, typed)


def lookup_headers(
    rows: DataFrame,
    catalog: DataFrame,
    capabilities: Sequence[str] | None = DEFAULT_CAPABILITIES,
    precedence: Sequence[str] = DEVICE_HEADERS,
) -> DataFrame:
    """Apply ``lookup_user_agent`` to each row's top-priority device header and drop ``headers``.

    The headers are parsed and searched once, regardless of catalog size.
    """
    rows = with_device_agent(rows, precedence).drop("headers")
    return lookup_user_agent(
        rows, catalog, "device_agent", capabilities, before_shuffle=materialize
    )


def sum_by_device(
    rows: DataFrame,
    catalog: DataFrame,
    agent: Column | str,
    device_columns: Sequence[str],
    by: Sequence[str] = (),
    typed: bool = False,
    **measures: Column,
) -> DataFrame:
    """Sum each of the ``measures``, grouped by the columns in ``by`` and ``device_columns``.

    ``device_columns`` may name capabilities, ``outcome`` or ``lookup_error``. Boolean measures
    count as 1 when true. If the catalog is too large to broadcast, the measures are pre-aggregated
    per user agent before the lookup, so the raw rows are still read only once and not shuffled.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    numeric_measures = {
        name: zeroifnull(measure.cast("bigint")) for name, measure in measures.items()
    }
    enriched = lookup_user_agent(
        rows.withColumns(numeric_measures),
        catalog,
        agent,
        [name for name in device_columns if name not in ("outcome", "lookup_error")],
        typed=typed,
        before_shuffle=lambda df: materialize(df.groupBy(*by, "_agent").agg(*sums)),
    )
    return enriched.groupBy(*by, *device_columns).agg(*sums)


def select_capabilities(
    rows: DataFrame, names: Sequence[str], typed: bool = False
) -> DataFrame:
    """Add ``device_id`` and the named entries of a ``capabilities`` map as columns."""
    return rows.withColumns(capability_columns(col("capabilities"), names, typed))


def add_device_summary(rows: DataFrame) -> DataFrame:
    """Add the five ``SUMMARY_COLUMNS`` to rows that have the ``SUMMARY_CAPABILITIES``."""
    summary = {column: col(source) for column, source in _SUMMARY_SOURCES.items()}
    return rows.withColumns(summary | {"device_os_label": os_label()})


def filter_device_class(rows: DataFrame, device_class: str) -> DataFrame:
    """Filter rows to ``handset``, ``phone`` or ``tablet`` devices using their typed flags.

    Handsets include tablets that are flagged as mobile; phones do not.
    """
    if device_class == "tablet":
        return rows.filter("is_tablet")
    if device_class in ("handset", "phone"):
        return rows.filter(is_handset(exclude_tablets=device_class == "phone"))
    raise ValueError(
        f"unknown device class {device_class!r}; choose handset, phone or tablet"
    )
