"""HTTP header names and column expressions for header lists.

A header list is an ``array<struct<header_name, header_value>>`` in request order. Unlike a map,
it allows duplicate names, which occur in real requests; the last value takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from devicetrail.functions.expressions import evaluate_once

HEADER_LIST_TYPE = "array<struct<header_name: string, header_value: string>>"

# Headers that identify a device, in priority order. Proxy browsers send their own User-Agent and
# forward the device's in a separate header.
DEVICE_HEADERS = (
    "Device-Stock-UA",
    "X-OperaMini-Phone-UA",
    "X-UCBrowser-Device-UA",
    "User-Agent",
)

# Headers that may be passed to device detection.
SHORT_ALLOW_LIST = ("Accept", "User-Agent", "X-Ucbrowser-Ua", "X-Ucbrowser-Device-Ua")
LONG_ALLOW_LIST = (
    *SHORT_ALLOW_LIST,
    "X-Forwarded-For",
    "Accept-Charset",
    "Accept-Encoding",
    "X-Operamini-Features",
    "X-Operamini-Phone",
    "X-Operamini-Phone-Ua",
)


def make_header(name: Column, value: Column) -> Column:
    """Build a header list entry."""
    return struct(name.alias("header_name"), value.alias("header_value"))


def deduplicate_headers(headers: Column) -> Column:
    """Deduplicate headers by name, keeping the last value."""

    def deduplicate(entries: Column) -> Column:
        merged = transform(
            _merge_duplicate_headers(entries),
            lambda entry: entry.dropFields("times_sent"),
        )
        return when(_has_duplicate_names(entries), merged).otherwise(entries)

    return evaluate_once(headers, deduplicate)


def deduplicate_headers_with_counts(headers: Column) -> Column:
    """Deduplicate as in ``deduplicate_headers``, adding each name's count as ``times_sent``."""

    def deduplicate_and_count(entries: Column) -> Column:
        with_unit_counts = transform(
            entries, lambda entry: entry.withField("times_sent", lit(1))
        )
        return when(
            _has_duplicate_names(entries), _merge_duplicate_headers(entries)
        ).otherwise(with_unit_counts)

    return evaluate_once(headers, deduplicate_and_count)


def _has_duplicate_names(headers: Column) -> Column:
    return size(array_distinct(headers["header_name"])) < size(headers)


def _merge_duplicate_headers(headers: Column) -> Column:
    """Sort by name and keep each group's last entry; efficient even for thousands of headers."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        return struct(entry["header_name"].alias("name"), index, entry.alias("entry"))

    def keep_last_per_name(sorted_headers: Column) -> Column:
        def is_group_end(index: Column) -> Column:
            return ~sorted_headers[index]["name"].eqNullSafe(
                get(sorted_headers, index + 1)["name"]
            )

        def build_entries(group_ends: Column) -> Column:
            def build_entry(end: Column, group_index: Column) -> Column:
                previous_end = coalesce(get(group_ends, group_index - 1), lit(-1))
                return sorted_headers[end]["entry"].withField(
                    "times_sent", end - previous_end
                )

            return transform(group_ends, build_entry)

        return evaluate_once(
            F.filter(sequence(lit(0), size(sorted_headers) - 1), is_group_end),
            build_entries,
        )

    return evaluate_once(
        sort_array(transform(headers, add_sort_key)), keep_last_per_name
    )
