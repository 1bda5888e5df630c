"""Run a custom detection client on the executors, once per distinct agent or header set."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif, xxhash64

from devicetrail.catalog.agents import get_distinct_agents
from devicetrail.functions.headers import DEVICE_HEADERS
from devicetrail.functions.text import non_empty
from devicetrail.operators.headers import with_header_values
from devicetrail.operators.lookup import ALL_CAPABILITIES, lookup_user_agent
from devicetrail.plans.layout import core_count
from devicetrail.plans.scratch import materialize
from devicetrail.sinks.files import json_object
from devicetrail.sources.tables import SCHEMAS

# A resolver takes an agent, or a dict of headers, and returns the capabilities or raises.
Resolver = Callable[[Any], Mapping[str, Any]]
ResolverFactory = Callable[[], Resolver]

# Allowlist of headers relevant to device detection. No other headers leave the cluster.
DETECTION_HEADERS = (*DEVICE_HEADERS, "X-UCBrowser-UA", "X-OperaMini-Phone")

_RESULT_ARROW_SCHEMA = pa.schema(
    [
        ("user_agent", pa.string()),
        ("capabilities", pa.map_(pa.string(), pa.string())),
        ("lookup_error", pa.string()),
    ]
)


class ServiceUnavailableError(Exception):
    """Raised by a resolver that cannot serve any requests.

    It fails the task, so that an outage does not fill the catalog with failed rows.
    """

    stops_job = True


def resolve_agents(
    agents: DataFrame,
    factory: ResolverFactory,
    tasks: int | None = None,
    clients_per_task: int = 1,
) -> DataFrame:
    """Build a catalog by calling a resolver for each distinct non-null ``user_agent``.

    ``factory`` runs on the executors. Each thread reuses one resolver for the whole task, which is
    then closed if it has a ``close`` method. Exceptions are recorded in the agent's
    ``lookup_error``. At most ``tasks * clients_per_task`` requests are in flight at once; ``tasks``
    defaults to one per core. Results are materialized so that reuse does not repeat the requests.
    """
    return _resolve_keys(
        get_distinct_agents(agents), factory, str, tasks, clients_per_task
    )


def resolve_headers(
    requests: DataFrame,
    factory: ResolverFactory,
    header_names: Sequence[str] = DETECTION_HEADERS,
    tasks: int | None = None,
    clients_per_task: int = 1,
) -> DataFrame:
    """Add ``outcome``, ``lookup_error`` and ``capabilities`` to requests using a resolver.

    The resolver runs as in ``resolve_agents``, once per distinct combination of values for
    ``header_names``. Requests with none of these headers get the generic device.
    """
    header_cols = {f"_header_{index}": name for index, name in enumerate(header_names)}
    header_set = json_object(
        *(non_empty(column).alias(name) for column, name in header_cols.items())
    )
    keyed_df = (
        with_header_values(requests, header_cols, ignore_case=True)
        .withColumn("_header_set", nullif(header_set, lit("{}")))
        .drop(*header_cols)
    )
    lookup_keys = get_distinct_agents(keyed_df, "_header_set")
    results = _resolve_keys(lookup_keys, factory, json.loads, tasks, clients_per_task)
    return lookup_user_agent(keyed_df, results, "_header_set", ALL_CAPABILITIES).drop(
        "_header_set"
    )


def _resolve_keys(
    keys: DataFrame,
    factory: ResolverFactory,
    question: Callable[[str], Any],
    tasks: int | None,
    clients: int,
) -> DataFrame:
    resolve_batches = partial(
        _resolve_partition, factory=factory, question=question, clients=clients
    )
    repartitioned_df = keys.repartition(
        tasks or core_count(keys), xxhash64("user_agent")
    )
    return materialize(
        repartitioned_df.mapInArrow(resolve_batches, SCHEMAS["agent_catalog"])
    )


def _resolve_partition(
    batches: Iterator[pa.RecordBatch],
    factory: ResolverFactory,
    question: Callable[[str], Any],
    clients: int,
) -> Iterator[pa.RecordBatch]:
    thread_local = threading.local()

    def resolve_key(key: str) -> dict:
        if not hasattr(thread_local, "resolver"):
            thread_local.resolver = factory()
            if hasattr(thread_local.resolver, "close"):
                exit_stack.callback(thread_local.resolver.close)
        return {"user_agent": key} | _call_resolver(
            thread_local.resolver, question(key)
        )

    with ExitStack() as exit_stack, ThreadPoolExecutor(clients) as pool:
        map_fn = pool.map if clients > 1 else map
        for batch in batches:
            results = list(map_fn(resolve_key, batch["user_agent"].to_pylist()))
            yield pa.RecordBatch.from_pylist(results, _RESULT_ARROW_SCHEMA)


def _call_resolver(resolver: Resolver, question: Any) -> dict:
    try:
        capabilities = resolver(question)
        return {
            "capabilities": {
                str(name): _serialize_value(value)
                for name, value in capabilities.items()
            }
        }
    except Exception as error:
        # Check a marker attribute rather than the type: the exception class is pickled by value,
        # so the task's copy is not the class that user code imports.
        if getattr(error, "stops_job", False):
            raise
        return {"lookup_error": str(error) or type(error).__name__}


def _serialize_value(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
