"""A test collector that records requests so tests can assert on what was actually sent."""

import json
import time
from collections import Counter
from functools import partial
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle

import tests
from clickloom.delivery.dry_run import FlakyTransport, create_dry_run_collector
from clickloom.delivery.transport import Collector, Reply, Request

cloudpickle.register_pickle_by_value(tests)

# Dummy credential for tests only.
TOKEN = "made-up-token"


class RecordingTransport:
    """Logs each request to a file and delegates to another transport. Raises if the attempt has a failure marker."""

    def __init__(self, folder: Path, delegate_cls: type) -> None:
        self._folder = folder
        self._answering = delegate_cls()
        self._file = (folder / f"{uuid4().hex}.requests").open("w")

    def send(self, request: Request) -> Reply:
        body = json.loads(request.body)
        event_id = (body["eventInformation"] or {}).get("eventId")
        if (
            self._folder
            / f"break-at-{event_id}-{request.headers.get('x-attempt', '1')}"
        ).exists():
            raise RuntimeError("broke down")
        log_fields = {"at": time.monotonic_ns(), "id": event_id, "body": body}
        print(json.dumps(request._asdict() | log_fields), file=self._file, flush=True)
        return self._answering.send(request)

    def close(self) -> None:
        self._file.close()


class Recorder:
    """Driver-side helper for inspecting :class:`RecordingTransport` requests and injecting failures."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder

    def collector(self, delegate_cls: type = FlakyTransport) -> Collector:
        """Create a dry-run collector whose requests are captured by this recorder."""
        return create_dry_run_collector(
            partial(RecordingTransport, self._folder, delegate_cls),
            {"X-Api-Version": "7"},
            TOKEN,
        )

    def requests(self) -> list[dict[str, Any]]:
        """Return all recorded requests, ordered by send time."""
        lines = (
            line
            for file in self._folder.glob("*.requests")
            for line in file.read_text().splitlines()
        )
        return sorted(map(json.loads, lines), key=lambda request: request["at"])

    def connections(self) -> int:
        """Return the number of connections opened."""
        return len(list(self._folder.glob("*.requests")))

    def ids(self) -> Counter:
        """Return the request count for each event ID."""
        return Counter(request["id"] for request in self.requests())

    def break_at(self, event_id: str, attempt: int = 1) -> Path:
        """Make the sender task fail on this event and attempt until the returned marker file is deleted."""
        marker = self._folder / f"break-at-{event_id}-{attempt}"
        marker.touch()
        return marker
