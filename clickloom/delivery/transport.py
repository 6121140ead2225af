"""Collector configuration, and the transport and clock interfaces used by sender tasks."""

import re
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from typing import NamedTuple, Protocol
from urllib.parse import unquote, urlsplit

# The headers that collectors require on every request.
STANDARD_HEADERS = {"accept": "*/*", "content-type": "application/json"}

# Optional headers that tell the collector a request's run id, its attempt number, and the number of
# concurrent senders.
RUN_HEADER = "x-run-id"
ATTEMPT_HEADER = "x-attempt"
SENDERS_HEADER = "x-senders"

# Headers whose values are treated as credentials, unless a collector overrides the list.
SECRET_HEADERS = ("authorization", "proxy-authorization", "cookie", "x-api-key")

_REDACTED = "[redacted]"
_MIN_BARE_KEY_LENGTH = 12
_HEADER_VALUE_PATTERN = re.compile(r"([!-~][\t -~]*)?")


class Request(NamedTuple):
    """A POST request, with its start time on the sender's clock."""

    method: str
    url: str
    headers: Mapping[str, str]
    body: bytes
    timeout_s: float
    sent_ms: int


class Reply(NamedTuple):
    """Any HTTP response, error statuses included."""

    status: int
    text: str


class Transport(Protocol):
    """A per-task connection to a collector."""

    def send(self, request: Request) -> Reply:
        """Send the request and return the response. Raise ``ConnectionError`` or ``TimeoutError`` if there is none."""

    def close(self) -> None:
        """Release the connection."""


class Clock(Protocol):
    """A per-lane time source."""

    def now_ms(self) -> int:
        """Return the current time in milliseconds."""

    def sleep_ms(self, duration: int) -> None:
        """Sleep for ``duration`` milliseconds."""


class SystemClock:
    """Wall-clock time, in milliseconds since the epoch."""

    def now_ms(self) -> int:
        return time.time_ns() // 1_000_000

    def sleep_ms(self, duration: int) -> None:
        time.sleep(duration / 1000)


class HttpTransport:
    """HTTP transport that reuses connections for the lifetime of the task."""

    def __init__(self) -> None:
        try:
            import requests
        except ImportError as error:
            raise ImportError(
                "sending over HTTP needs the 'requests' package on every executor"
            ) from error
        self.session = requests.Session()
        self._errors = requests.exceptions

    def send(self, request: Request) -> Reply:
        errors = self._errors
        connection_errors = (
            errors.ConnectionError,
            errors.ChunkedEncodingError,
            errors.ContentDecodingError,
        )
        try:
            response = self.session.request(
                request.method,
                request.url,
                data=request.body,
                headers=request.headers,
                timeout=request.timeout_s,
            )
        except errors.Timeout as error:
            raise TimeoutError(str(error)) from error
        except (*connection_errors, errors.TooManyRedirects) as error:
            raise ConnectionError(str(error)) from error
        return Reply(response.status_code, response.text)

    def close(self) -> None:
        self.session.close()


@dataclass(frozen=True)
class Collector:
    """Connection settings for a collector endpoint. Credentials never appear in its ``repr`` or in receipts.

    :param url: the endpoint; optional if every event has its own URL.
    :param headers: sent with every request, in addition to the standard headers.
    :param token: sent as a bearer token.
    :param secret_headers: the headers whose values are redacted from responses. Other headers are not redacted.
    :param idempotency_header: if set, the name of a header that carries an idempotency key. The key is the same
        each time an event is resent, so that the collector can deduplicate.
    :param transport: a factory that creates one connection per task.
    :param clock: a factory that creates one clock per lane.
    """

    url: str | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    token: str | None = field(default=None, repr=False)
    timeout_s: float = 30.0
    secret_headers: Collection[str] = SECRET_HEADERS
    idempotency_header: str | None = None
    transport: Callable[[], Transport] = HttpTransport
    clock: Callable[[], Clock] = SystemClock

    def __post_init__(self) -> None:
        # An HTTP client would reject these too, but its error message would include the value, which may be a secret.
        malformed = [
            name
            for name, value in self.request_headers().items()
            if not _HEADER_VALUE_PATTERN.fullmatch(value)
        ]
        if malformed:
            raise ValueError(
                f"these headers must be printable ASCII on one line: {malformed}"
            )

    def request_headers(self) -> dict[str, str]:
        """Return all request headers, with lower-case names."""
        auth_header = {"authorization": f"Bearer {self.token}"} if self.token else {}
        return (
            STANDARD_HEADERS
            | {name.lower(): value for name, value in self.headers.items()}
            | auth_header
        )

    def secrets(self, url: str | None) -> list[tuple[str, str]]:
        """Return the ``(secret, replacement)`` pairs used to redact responses and errors for a request to ``url``.

        These cover the secret header values and the URL's password and query string. The password and query are only
        matched with their delimiters, or on their own when a value is too long to be an ordinary word.
        """
        secret_names = {"authorization", *map(str.lower, self.secret_headers)}
        values = [
            value
            for name, value in self.request_headers().items()
            if name in secret_names and value
        ]
        values += [value.split(maxsplit=1)[-1] for value in values]
        url_parts = urlsplit(url or "")
        url_secrets = [
            url_parts.password or "",
            *(pair.partition("=")[2] for pair in url_parts.query.split("&")),
        ]
        values += [
            value
            for value in (*url_secrets, *map(unquote, url_secrets))
            if len(value) >= _MIN_BARE_KEY_LENGTH
        ]
        url_redactions = (
            [(f"?{url_parts.query}", f"?{_REDACTED}")] if url_parts.query else []
        )
        url_redactions += (
            [(f":{url_parts.password}@", f":{_REDACTED}@")]
            if url_parts.password
            else []
        )
        return url_redactions + [(value, _REDACTED) for value in dict.fromkeys(values)]

    def fingerprint(self) -> str:
        """Return a hash of the endpoint, transport and clock. Rotating credentials does not change it."""
        url_parts = urlsplit(self.url or "")
        factories = (
            getattr(factory, "func", factory)
            for factory in (self.transport, self.clock)
        )
        names = [
            getattr(factory, "__qualname__", type(factory).__qualname__)
            for factory in factories
        ]
        return sha256(
            repr(
                [
                    url_parts.scheme,
                    url_parts.hostname,
                    url_parts.port,
                    url_parts.path,
                    *names,
                ]
            ).encode()
        ).hexdigest()
