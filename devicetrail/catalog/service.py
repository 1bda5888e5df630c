"""Resolvers: an HTTP client for a device detection service, and an offline stub for dry runs."""

import http.client
import json
import time
from collections.abc import Mapping
from http import HTTPStatus
from urllib.parse import urlsplit

from devicetrail.catalog.resolvers import ServiceUnavailableError
from devicetrail.functions.headers import DEVICE_HEADERS

_CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}

# Statuses that indicate an invalid request. Any other non-200 status is a service failure.
_BAD_REQUEST_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)


def _to_request_headers(question: str | Mapping[str, str]) -> Mapping[str, str]:
    return {"User-Agent": question} if isinstance(question, str) else question


def _validate_response(payload: object) -> dict:
    """Return the payload if it is a lookup result; reject others, such as maintenance notices."""
    match payload:
        case {"error": str(error)} if error:
            return payload
        case {"capabilities": dict()} if not payload.get("error"):
            return payload
    raise ValueError("the answer has neither capabilities nor an error")


class ServiceClient:
    """Detection service client with one keep-alive connection and exponential backoff retries.

    Posts ``{"headers": {...}}`` and expects ``{"capabilities": {...}, "error": "..."}``, where
    the error may be empty or absent. Implement a custom resolver for other protocols.
    """

    def __init__(
        self, url: str, timeout: float = 10, attempts: int = 4, first_pause: float = 0.5
    ):
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in _CONNECTION_CLASSES or not parsed_url.hostname:
            raise ValueError(f"{url!r} is no HTTP address")
        connection_class = _CONNECTION_CLASSES[parsed_url.scheme]
        self.connection = connection_class(
            parsed_url.hostname, parsed_url.port, timeout=timeout
        )
        self._target = parsed_url._replace(scheme="", netloc="").geturl() or "/"
        self._pauses = [0, *(first_pause * 2**retry for retry in range(attempts - 1))]

    def __call__(self, question: str | Mapping[str, str]) -> Mapping[str, str]:
        payload = self._post(json.dumps({"headers": _to_request_headers(question)}))
        if payload.get("error"):
            raise LookupError(payload["error"])
        return payload["capabilities"]

    def close(self) -> None:
        self.connection.close()

    def _post(self, body: str) -> dict:
        for delay in self._pauses:
            time.sleep(delay)
            try:
                self.connection.request(
                    "POST", self._target, body, {"Content-Type": "application/json"}
                )
                response = self.connection.getresponse()
                content, failure_reason = response.read(), f"HTTP {response.status}"
                if response.status == HTTPStatus.OK:
                    return _validate_response(json.loads(content))
            except (OSError, ValueError, http.client.HTTPException) as error:
                self.connection.close()
                failure_reason = repr(error)
                continue
            if response.status in _BAD_REQUEST_STATUSES:
                raise LookupError(
                    f"The service refused the request with {failure_reason}"
                )
        raise ServiceUnavailableError(
            f"the detection service does not answer: {failure_reason}"
        )


class OfflineResolver:
    """Stub resolver for running a pipeline without a detection service.

    Performs no device detection. Extracts ``product`` from before the user agent's first slash and
    ``platform`` from its first parentheses, and raises ``LookupError`` if there are no parentheses.
    """

    def __call__(self, question: str | Mapping[str, str]) -> Mapping[str, str]:
        headers = _to_request_headers(question)
        agent = next(
            (headers[name] for name in DEVICE_HEADERS if headers.get(name)), ""
        )
        platform, closing_paren, _ = agent.partition("(")[2].partition(")")
        if not closing_paren:
            raise LookupError("Detection failed")
        return {"product": agent.partition("/")[0], "platform": platform}
