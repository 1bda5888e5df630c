"""Registry of built-in queries by name. Each takes a SparkSession and a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from devicetrail.catalog import queries as catalog
from devicetrail.jobs import queries as jobs
from devicetrail.models import queries as models
from devicetrail.operators import queries as operators
from devicetrail.reports import queries as reports
from devicetrail.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (catalog, jobs, models, operators, reports, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
