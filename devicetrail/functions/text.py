"""String expressions shared by the parsers and reports.

Case-insensitive matching covers only A to Z, as in HTTP. Spark's ``lower`` also converts non-ASCII.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    length,
    lit,
    replace,
    split,
    substr,
    translate,
    when,
    zip_with,
)

from devicetrail.functions.expressions import as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return when(text != "", text)


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*map(non_empty, columns))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def equals_ignoring_case(text: Column | str, *terms: str) -> Column:
    """Check whether the text equals any of the terms, ignoring case."""
    return as_column(text).rlike(rf"\A{_build_alternation_regex(terms)}\z")


def contains_ignoring_case(text: Column | str, *terms: str) -> Column:
    """Check whether the text contains any of the terms, ignoring case."""
    return as_column(text).rlike(_build_alternation_regex(terms))


def _build_alternation_regex(terms: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(map(re.escape, terms))})"


def digits_to_int(text: Column | str) -> Column:
    """Cast 1 to 9 ASCII digits to int; null for signs, spaces, fractions or any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def digits_to_long(text: Column | str) -> Column:
    """Cast 1 to 18 ASCII digits to bigint; null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def strip_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present."""
    return when(
        text.endswith(suffix), F.left(text, length(text) - len(suffix))
    ).otherwise(text)


def escape_line_breaks(text: Column | str) -> Column:
    r"""Escape line breaks as literal ``\r`` and ``\n``."""
    return replace(replace(text, lit("\r"), lit(r"\r")), lit("\n"), lit(r"\n"))


def common_prefix_length(left: Column | str, right: Column | str) -> Column:
    """Return the common prefix length in code points; null if either input is null."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(array_append(char_matches, False), False)
    return length(F.left(left, (first_mismatch - 1).cast("int")))


def tokenize_agent(user_agent: Column | str) -> Column:
    """Split a user agent into distinct lowercase tokens on spaces, semicolons and parentheses."""
    normalized = translate(
        user_agent, string.ascii_uppercase + ";()", string.ascii_lowercase + "   "
    )
    return array_distinct(array_remove(split(normalized, " "), ""))
