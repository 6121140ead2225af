"""Fake transports and a fake clock for full-scale dry runs without network calls or sleeping."""

import json
import re
import secrets
from collections.abc import Callable, Mapping

from pyarrow.fs import FileSystem

from clickloom.delivery.transport import (
    ATTEMPT_HEADER,
    RUN_HEADER,
    SENDERS_HEADER,
    Collector,
    Reply,
    Request,
    Transport,
)

# These quotes would be escaped inside a JSON string, so the pattern finds the event ID without parsing the body.
_WELL_FORMED_ID = re.compile(rb'"eventId": ?"event-([0-9a-f]{6})"')
_OK = Reply(200, "ok")
_SERVER_ERROR = Reply(500, "server error")
_UNAUTHORIZED = Reply(401, "unauthorized")


class DryRunClock:
    """Fake clock that starts at 0 and advances only when ``sleep_ms`` is called."""

    def __init__(self) -> None:
        self._now = 0

    def now_ms(self) -> int:
        return self._now

    def sleep_ms(self, duration: int) -> None:
        self._now += duration


class AcceptingTransport:
    """Transport that returns HTTP 200 for every request."""

    def send(self, request: Request) -> Reply:
        return _OK

    def close(self) -> None:
        """Do nothing, as there is no connection to close."""


class FlakyTransport(AcceptingTransport):
    """Transport that deterministically fails three in ten events.

    A well-formed event ID modulo 10 selects the failure: 0 raises a connection error, 1 returns 500 and 2 returns 401.
    """

    def send(self, request: Request) -> Reply:
        match = _WELL_FORMED_ID.search(request.body)
        remainder = int(match[1], 16) % 10 if match else None
        if remainder == 0:
            raise ConnectionError("refused")
        return {1: _SERVER_ERROR, 2: _UNAUTHORIZED}.get(remainder, _OK)


class RecoveringTransport(FlakyTransport):
    """Flaky transport whose HTTP 500 errors are transient: those events succeed from the third attempt on."""

    def send(self, request: Request) -> Reply:
        reply = super().send(request)
        return (
            _OK
            if reply == _SERVER_ERROR and int(request.headers[ATTEMPT_HEADER]) >= 3
            else reply
        )


class ThrottlingTransport(AcceptingTransport):
    """Transport that accepts ``per_second`` events per second across all senders and returns HTTP 429 for the rest.

    Like a fair-share rate limiter, it divides the limit equally by the sender count in the request header and
    allows each connection only a short burst above its share.
    """

    _BURST_MS = 20

    def __init__(self, per_second: float) -> None:
        self._per_second = per_second
        self._busy_until_ms = 0.0

    def send(self, request: Request) -> Reply:
        if (
            not self._per_second
            or self._busy_until_ms > request.sent_ms + self._BURST_MS
        ):
            return Reply(429, "too many requests")
        service_ms = (
            1000 * int(request.headers.get(SENDERS_HEADER, 1)) / self._per_second
        )
        self._busy_until_ms = max(self._busy_until_ms, request.sent_ms) + service_ms
        return _OK


class EchoTransport(AcceptingTransport):
    """Transport that echoes request details as JSON matching ``SCHEMA``.

    Like a real collector, it keeps per-run request counts across connections. The counts are persisted in the
    shared folder at ``state_uri``.
    """

    SCHEMA = (
        "http_method string, url string, accept string, content_type string, api_version string, "
        "has_bearer boolean, echoed_event_id string, echoed_description string, arrival_no bigint"
    )

    def __init__(self, token: str, state_uri: str) -> None:
        self._bearer = f"Bearer {token}"
        self._files, self._folder = FileSystem.from_uri(state_uri)
        self._arrivals: dict[str, int] = {}

    def close(self) -> None:
        """Persist the request counts for the next connection."""
        self._files.create_dir(self._folder)
        for path, count in self._arrivals.items():
            with self._files.open_output_stream(path) as file:
                file.write(b"%d" % count)

    def _count_arrival(self, run_id: str | None) -> int:
        path = f"{self._folder}/run-{run_id}"
        if path not in self._arrivals and self._files.get_file_info(path).is_file:
            with self._files.open_input_stream(path) as file:
                self._arrivals[path] = int(file.read())
        self._arrivals[path] = self._arrivals.get(path, 0) + 1
        return self._arrivals[path]

    def send(self, request: Request) -> Reply:
        event = json.loads(request.body)
        headers = request.headers
        echo = {
            "http_method": request.method,
            "url": request.url,
            "accept": headers.get("accept"),
            "content_type": headers.get("content-type"),
            "api_version": headers.get("x-api-version"),
            "has_bearer": headers.get("authorization") == self._bearer,
            "echoed_event_id": (event.get("eventInformation") or {}).get("eventId"),
            "echoed_description": (event.get("payload") or {}).get("description"),
            "arrival_no": self._count_arrival(headers.get(RUN_HEADER)),
        }
        return Reply(200, json.dumps(echo))


def create_dry_run_collector(
    transport: Callable[[], Transport] = FlakyTransport,
    headers: Mapping[str, str] | None = None,
    token: str | None = None,
) -> Collector:
    """Create a collector with an unresolvable URL, a fake clock and, by default, a random token."""
    return Collector(
        "https://collector.invalid/events",
        headers or {},
        token or secrets.token_hex(),
        transport=transport,
        clock=DryRunClock,
    )
