"""Run the cases of a slow, parametrized test concurrently.

Small Spark jobs are dominated by single-threaded query planning, so this is several times faster.
"""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = min(6, os.cpu_count() or 1)


def run_cases_concurrently(
    request: pytest.FixtureRequest, check_case: Callable
) -> Iterator[Callable[..., None]]:
    """Run ``check_case`` in a thread pool for each selected test in the module that uses the fixture.

    Call this from a fixture with ``yield from``. ``check_case`` receives the test's parameters,
    matched by name. The yielded function takes the same arguments, waits for that case to finish,
    and re-raises any exception it raised.
    """
    param_names = inspect.signature(check_case).parameters
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        tuple(test.callspec.params[name] for name in param_names)
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_WORKERS) as executor:
        futures: dict[tuple, Future] = {
            case: executor.submit(check_case, *case) for case in cases
        }
        yield lambda *case: futures[case].result()
        executor.shutdown(cancel_futures=True)
