"""Test resolvers on Spark executors and the HTTP client against a mock connection."""

import json
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from devicetrail.catalog.resolvers import (
    ServiceUnavailableError,
    resolve_agents,
    resolve_headers,
)
from devicetrail.catalog.service import ServiceClient
from devicetrail.functions.headers import HEADER_LIST_TYPE
from tests.samples import make_df, read_output_lines, collect_tuples


def make_recording_resolver_factory(output_dir):
    """Return a factory for resolvers that each write their lookup requests to a file on close."""

    class RecordingResolver:
        def __init__(self):
            self.asked = []

        def __call__(self, request):
            self.asked.append(json.dumps(request))
            if request == "7":
                raise KeyError
            return {
                "asked": self.asked[-1],
                "is_robot": False,
                "width": 5,
                "absent": None,
            }

        def close(self):
            (output_dir / f"part-{uuid.uuid4()}").write_text("\n".join(self.asked))

    return RecordingResolver


@pytest.mark.parametrize("clients_per_task", [1, 3])
def test_resolves_each_agent_once_with_bounded_client_count(
    spark, tmp_path, clients_per_task
):
    agents = make_df(
        spark, "user_agent string", [(str(n % 50),) for n in range(500)] + [(None,)]
    )
    resolved = resolve_agents(
        agents, make_recording_resolver_factory(tmp_path), 2, clients_per_task
    )

    assert collect_tuples(resolved.filter("lookup_error IS NOT NULL")) == [
        ("7", None, "KeyError")
    ]
    expected = {"asked": '"8"', "is_robot": "false", "width": "5", "absent": None}
    assert collect_tuples(resolved.filter("user_agent = '8'")) == [
        ("8", expected, None)
    ]
    assert sorted(read_output_lines(tmp_path)) == sorted(f'"{n}"' for n in range(50))
    assert len(list(tmp_path.iterdir())) <= 2 * clients_per_task


def test_sends_only_device_headers_and_deduplicates_requests(spark, tmp_path):
    # The cookies are dummy values.
    header_lists = [
        [("user-agent", "a"), ("Cookie", "secret=1"), ("Device-Stock-Ua", "b")],
        [("DEVICE-STOCK-UA", "b"), ("User-Agent", "old"), ("User-Agent", "a")],
        [("Cookie", "secret=2"), ("User-Agent", "")],
    ]
    requests = make_df(
        spark, f"id int, headers {HEADER_LIST_TYPE}", list(enumerate(header_lists))
    )
    resolved = resolve_headers(requests, make_recording_resolver_factory(tmp_path))
    assert collect_tuples(resolved, "id", "outcome") == [
        (0, "matched"),
        (1, "matched"),
        (2, "generic"),
    ]
    assert read_output_lines(tmp_path) == [
        '{"Device-Stock-UA": "b", "User-Agent": "a"}'
    ]


def test_service_outage_fails_the_job(spark):
    def raise_unavailable(_):
        raise ServiceUnavailableError("down")

    with pytest.raises(PythonException, match="down"):
        resolve_agents(
            make_df(spark, "user_agent string", [("a",)]), lambda: raise_unavailable
        )


class ScriptedConnection:
    """Mock connection that returns ``(status, body)`` responses or raises exceptions in order."""

    def __init__(self, *script):
        self.script, self.requests = list(script), []

    def request(self, method, target, body, headers):
        self.requests.append((method, target, json.loads(body)))

    def getresponse(self):
        response = self.script.pop(0)
        if isinstance(response, Exception):
            raise response
        status, body = response
        content = body if isinstance(body, bytes) else json.dumps(body).encode()
        return SimpleNamespace(status=status, read=lambda: content)

    def close(self):
        pass


def make_scripted_client(*script) -> ServiceClient:
    client = ServiceClient(
        "https://detection.example/v1/lookup?full=1", attempts=3, first_pause=0
    )
    client.connection = ScriptedConnection(*script)
    return client


def test_client_retries_transient_errors():
    response_body = {"capabilities": {"device_id": "x"}, "error": ""}
    client = make_scripted_client(
        ConnectionResetError(), (503, None), (200, response_body)
    )
    assert client("agent") == {"device_id": "x"}
    expected_request = (
        "POST",
        "/v1/lookup?full=1",
        {"headers": {"User-Agent": "agent"}},
    )
    assert client.connection.requests == [expected_request] * 3


@pytest.mark.parametrize(
    ("script", "error", "text"),
    [
        ([(200, {"error": "No such device"})], LookupError, "No such device"),
        ([(413, None)], LookupError, "HTTP 413"),
        ([(401, None)] * 3, ServiceUnavailableError, "HTTP 401"),
        ([(200, b"<html>")] * 3, ServiceUnavailableError, "JSONDecodeError"),
        ([TimeoutError()] * 3, ServiceUnavailableError, "TimeoutError"),
    ],
)
def test_client_distinguishes_bad_request_from_outage(script, error, text):
    with pytest.raises(error, match=text):
        make_scripted_client(*script)({"User-Agent": "agent"})


@pytest.mark.parametrize(
    "answer", [{}, [], None, {"status": "maintenance"}, {"capabilities": []}]
)
def test_invalid_response_schema_is_treated_as_outage(answer):
    with pytest.raises(
        ServiceUnavailableError, match="neither capabilities nor an error"
    ):
        make_scripted_client(*[(200, answer)] * 3)("agent")


def test_client_requires_http_url():
    with pytest.raises(ValueError, match="no HTTP address"):
        ServiceClient("detection.example")
