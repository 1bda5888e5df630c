"""Filter, normalize and extract the entries of a ``headers`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    inline_outer,
    reverse,
    transform,
    when,
)

from devicetrail.functions.headers import (
    DEVICE_HEADERS,
    make_header,
    deduplicate_headers,
    deduplicate_headers_with_counts,
)
from devicetrail.functions.text import (
    ascii_lower,
    equals_ignoring_case,
    first_non_empty,
)


def normalize_headers(df: DataFrame, counted: bool = False) -> DataFrame:
    """Lowercase header names and keep the last value of each. Add ``times_sent`` if ``counted``."""
    named_headers = F.filter(
        "headers", lambda header: header["header_name"].isNotNull()
    )
    lowercased = transform(
        named_headers,
        lambda header: make_header(
            ascii_lower(header["header_name"]), header["header_value"]
        ),
    )
    return df.withColumn(
        "headers",
        (
            deduplicate_headers_with_counts(lowercased)
            if counted
            else deduplicate_headers(lowercased)
        ),
    )


def select_headers(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the headers in ``names`` (case-sensitive), each with its last value."""
    selected = F.filter("headers", lambda header: header["header_name"].isin(*names))
    return df.withColumn("headers", deduplicate_headers(selected))


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Deduplicate headers by case-sensitive name, keeping the last value."""
    return df.withColumn("headers", deduplicate_headers(col("headers")))


def explode_headers(df: DataFrame) -> DataFrame:
    """Explode ``headers`` into one row per header, dropping those with a null name."""
    # A plain inline would make Catalyst build the array two more times to check if it is empty.
    exploded = df.select("*", inline_outer("headers")).drop("headers")
    return exploded.filter(col("header_name").isNotNull())


def with_header_values(
    df: DataFrame, column_to_header: Mapping[str, str], ignore_case: bool = False
) -> DataFrame:
    """Add a column for each ``column: header name`` pair, holding that header's last value."""
    headers = col("headers")
    if ignore_case:
        headers = F.filter(
            headers,
            lambda header: equals_ignoring_case(
                header["header_name"], *column_to_header.values()
            ),
        )
    names = col("_sent.header_name")
    reversed_columns = {
        "_names": reverse(transform(names, ascii_lower) if ignore_case else names),
        "_values": reverse("_sent.header_value"),
    }
    reversed_names, reversed_values = map(col, reversed_columns)

    def get_last_value(name: str) -> Column:
        position = array_position(reversed_names, name.lower() if ignore_case else name)
        return get(reversed_values, position.cast("int") - 1)

    return (
        df.withColumn("_sent", headers)
        .withColumns(reversed_columns)
        .withColumns(
            {column: get_last_value(name) for column, name in column_to_header.items()}
        )
        .drop("_sent", *reversed_columns)
    )


def with_device_agent(
    df: DataFrame, precedence: Sequence[str] = DEVICE_HEADERS
) -> DataFrame:
    """Add ``device_agent`` and ``agent_header``: the value and name of the first non-empty header.

    Headers are checked in ``precedence`` order and matched case-insensitively. Both columns are
    null if none of them has a value.
    """
    candidates = {
        f"_candidate_{index}": name.lower() for index, name in enumerate(precedence)
    }
    agent_columns = {
        "agent_header": coalesce(
            *(when(col(column) != "", name) for column, name in candidates.items())
        ),
        "device_agent": first_non_empty(*candidates),
    }
    with_candidates = with_header_values(df, candidates, ignore_case=True)
    return with_candidates.withColumns(agent_columns).drop(*candidates)
