"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
