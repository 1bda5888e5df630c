"""Device enrichment for dataflow tool records that store their headers in an ``attrs`` map."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
)

from devicetrail.functions.expressions import evaluate_once
from devicetrail.functions.headers import DEVICE_HEADERS, make_header
from devicetrail.functions.text import contains_ignoring_case
from devicetrail.operators.lookup import (
    ALL_CAPABILITIES,
    has_lookup_error,
    lookup_headers,
)
from devicetrail.plans.layout import repartition_small_input

SUCCESS, FAILURE = "success", "failure"

# Default prefix of the input attributes, followed by the prefix and name of the output attributes.
HEADER_PREFIX = "http.headers."
DEVICE_PREFIX = "device."
FAILURE_CAUSE = "failure.cause"

DETECTION_FIELDS = ("agent_header", "device_agent", "failure_cause")


@dataclass(frozen=True)
class HeaderSource:
    """Where to read headers: prefixed attributes or, if no prefix is set, a single attribute.

    ``names`` lists the prefixed headers that can identify the device, in order of precedence.
    """

    prefix: str = ""
    attribute_name: str = ""
    names: Sequence[str] = DEVICE_HEADERS

    def __post_init__(self):
        if not (self.prefix.strip() or self.attribute_name.strip()):
            raise ValueError(
                "set a header prefix or the name of the user-agent attribute"
            )
        if not self.names or not all(
            name.strip() and name.isascii() for name in self.names
        ):
            raise ValueError(
                "list at least one device header, each with a name in ASCII"
            )

    @property
    def precedence(self) -> Sequence[str]:
        return self.names if self.prefix.strip() else ["User-Agent"]

    def with_headers(self, records: DataFrame) -> DataFrame:
        if self.prefix.strip():
            return headers_from_prefix(records, self.prefix, self.names)
        return headers_from_attribute(records, self.attribute_name)


def headers_from_prefix(
    records: DataFrame, prefix: str, names: Sequence[str] = DEVICE_HEADERS
) -> DataFrame:
    """Add a ``headers`` column from the attributes that start with ``prefix`` (case-sensitive).

    Each header in ``names`` takes the value of the attribute whose key contains it, ignoring case.
    If several keys match, the shortest is used, with ties broken lexicographically.
    """
    candidates = F.filter(
        map_entries("attrs"),
        lambda entry: entry.key.startswith(prefix)
        & contains_ignoring_case(entry.key, *names),
    )
    with_length = transform(
        candidates, lambda entry: struct(length(entry.key), entry.alias("entry"))
    )

    def get_header_value(entries: Column, name: str) -> Column:
        matches = F.filter(
            entries, lambda entry: contains_ignoring_case(entry.key, name)
        )
        return get(matches, 0).value

    def build_headers(entries: Column) -> Column:
        return array(
            *(make_header(lit(name), get_header_value(entries, name)) for name in names)
        )

    return records.withColumn(
        "headers", evaluate_once(sort_array(with_length).entry, build_headers)
    )


def headers_from_attribute(records: DataFrame, name: str) -> DataFrame:
    """Add a ``headers`` column that uses attribute ``name`` (exact match) as the user agent."""
    return records.withColumn(
        "headers", array(make_header(lit("User-Agent"), col("attrs")[name]))
    )


def merge_capabilities(records: DataFrame, prefix: str = DEVICE_PREFIX) -> DataFrame:
    """Merge the device capabilities, or the failure cause if the lookup failed, into ``attrs``.

    New attributes overwrite existing ones with the same key; all others are preserved.
    """
    failure_attrs = create_map(lit(FAILURE_CAUSE), col("lookup_error"))
    device_attrs = transform_keys(
        "capabilities", lambda name, _: concat(lit(prefix), name)
    )
    empty_map = create_map().cast("map<string, string>")

    def upsert_attrs(new_attrs: Column) -> Column:
        preserved_attrs = map_filter(
            "attrs", lambda name, _: ~map_contains_key(new_attrs, name)
        )
        return map_concat(coalesce(preserved_attrs, empty_map), new_attrs)

    new_attrs = when(has_lookup_error(), failure_attrs).otherwise(
        coalesce(device_attrs, empty_map)
    )
    return records.withColumn("attrs", evaluate_once(new_attrs, upsert_attrs))


def route_by_outcome(records: DataFrame) -> DataFrame:
    """Add a ``route`` column based on the lookup outcome. An unknown device counts as a success."""
    return records.withColumn(
        "route", when(has_lookup_error(), FAILURE).otherwise(SUCCESS)
    )


def enrich_attributes(
    records: DataFrame,
    catalog: DataFrame,
    source: HeaderSource,
    detection_capabilities: Sequence[str] = (),
) -> DataFrame:
    """Merge device capabilities into ``attrs`` and add ``route``. Other columns are unchanged.

    ``attrs`` may contain stale values from earlier lookups. To get this lookup's results
    separately, pass ``detection_capabilities``, which adds a ``detection`` struct column with
    ``DETECTION_FIELDS`` followed by those capabilities.
    """
    new_columns = {"route": col("route")} | (
        {"detection": _detection_struct(source, detection_capabilities)}
        if detection_capabilities
        else {}
    )
    if conflicts := sorted(new_columns.keys() & records.columns):
        raise ValueError(f"the records already have a column named {conflicts[0]}")
    # Pack the input columns into a struct to avoid name collisions with columns added by the lookup.
    passthrough = struct("*").withField("attrs", lit(0))
    packed = source.with_headers(
        repartition_small_input(records).select("attrs", passthrough.alias("record"))
    )
    enriched = lookup_headers(packed, catalog, ALL_CAPABILITIES, source.precedence)
    routed = route_by_outcome(merge_capabilities(enriched))
    columns = {name: col("record")[name] for name in records.columns} | {
        "attrs": col("attrs")
    }
    return routed.select(
        *(value.alias(name) for name, value in (columns | new_columns).items())
    )


def _detection_struct(source: HeaderSource, capabilities: Sequence[str]) -> Column:
    header_names = (
        when(col("agent_header") == name.lower(), name) for name in source.precedence
    )
    values = (coalesce(*header_names), col("device_agent"), col("lookup_error"))
    return struct(
        *(
            value.alias(name)
            for value, name in zip(values, DETECTION_FIELDS, strict=True)
        ),
        *(col("capabilities")[name].alias(name) for name in capabilities),
    )
