"""Post each partition's rows in order. This is the only delivery step that runs outside the JVM."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from functools import lru_cache
from types import MappingProxyType
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from clickloom.delivery.transport import Clock, Collector, Request
from clickloom.functions.logic import is_success
from clickloom.functions.nesting import leaf, to_wire_json
from clickloom.session import ship_library_with_tasks

# A lane is a group of consecutive rows that are sent sequentially and share a clock.
LANE = "lane"
# Earliest time, on its lane's clock, at which a row may be sent.
NOT_BEFORE_MS = "_not_before_ms"
# Scheduled send time, if any. This column is retained on the receipt.
DUE_MS = "due_ms"
# Optional per-row override of the collector's URL.
URL = "_url"
# How long the lane pauses after sending the row.
PAUSE_MS = "_pause_ms"

# Status recorded when no response was received. The transport_error column distinguishes it from a real 500.
NO_REPLY_STATUS = 500

# Receipt columns that describe the attempt. free_ms is the lane's clock time after the subsequent pause.
OUTCOME_SCHEMA = "status int, message string, transport_error boolean, sent_ms bigint, elapsed_ms int, free_ms bigint"

_REQUEST_COLUMNS = (LANE, NOT_BEFORE_MS, URL, "_body", PAUSE_MS)
# Prefix of columns that hold header values. The rest of the column name is the header name.
_HEADER_PREFIX = "_header_"
# Marker column. If present, the receipts of undelivered requests retain the request body.
_KEEP_FAILED = "_keep_failed"


class Route(NamedTuple):
    """Options for posting events. Column values are expressions evaluated against each event row.

    :param addresses: a lookup table of ``run_id`` and ``collector_url`` that overrides the collector's URL. It is
        joined only when a batch is sent, so that credentials in a URL are never persisted.
    :param due_ms: the event's scheduled send time, relative to the start of the delivery.
    :param lead_ms: the time allowed for a scheduled batch to start its senders before its first event is due.
    :param pause_ms: how long the lane pauses after each attempt, whether or not it succeeded.
    :param headers: additional headers. A null value omits the header.
    :param keep_failed: whether the receipts of undelivered events include their ``json_text``.
    :param pauses: a lookup table of ``run_id`` and ``pause_ms`` that overrides the pause, unless null or negative.
        It is joined when a batch is sent, and receipts record the looked-up value as ``pause_ms``.
    """

    addresses: DataFrame | None = None
    due_ms: Column | None = None
    lead_ms: int = 5_000
    pause_ms: Column | int | None = None
    headers: Mapping[str, Column] = MappingProxyType({})
    keep_failed: bool = False
    pauses: DataFrame | None = None


def prepare_requests(
    events: DataFrame, lane: Column | int = 0, route: Route = Route()
) -> DataFrame:
    """Prepare events for :func:`post_requests`. They must have a nested ``body`` or a serialized ``json_text``.

    A nested body is not serialized until it is posted, because the struct takes far less storage than its JSON.
    """
    if route.pauses is not None:
        events = events.withColumn(
            "pause_ms", F.lit(None).cast(route.pauses.schema["pause_ms"].dataType)
        )
    scheduling_columns = {LANE: lane, NOT_BEFORE_MS: 0, PAUSE_MS: route.pause_ms}
    if route.due_ms is not None:
        scheduling_columns[DUE_MS] = route.due_ms
    routed = events.withColumns(
        {
            name: F.coalesce(F.lit(value), F.lit(0)).cast("long")
            for name, value in scheduling_columns.items()
        }
        | {
            _HEADER_PREFIX + name.lower(): value.cast("string")
            for name, value in route.headers.items()
        }
        | {URL: F.lit(None).cast("string")}
        | ({_KEEP_FAILED: F.lit(True)} if route.keep_failed else {})
    )
    if "body" in events.columns:
        return routed.withColumns(
            {"event_id": leaf("event_id"), "_body": F.col("body")}
        ).drop("body", "json_text")
    return routed.withColumn("_body", F.col("json_text").cast("binary")).drop(
        "json_text"
    )


def post_requests(
    requests: DataFrame, collector: Collector, key_columns: Sequence[str]
) -> DataFrame:
    """Post each request and return its receipt: the event's passthrough columns and the outcome of the attempt.

    ``key_columns`` identify an event. The result is lazy, and every action on it resends the requests: write it to
    a table once and read from there.
    """
    ship_library_with_tasks()
    keep_failed, requests = _KEEP_FAILED in requests.columns, requests.drop(
        _KEEP_FAILED
    )
    if requests.schema["_body"].dataType != BinaryType():
        requests = requests.withColumn("_body", to_wire_json("_body").cast("binary"))
    if collector.idempotency_header:
        idempotency_key = F.concat_ws("-", *key_columns, F.hex(F.xxhash64("_body")))
        requests = requests.withColumn(
            _HEADER_PREFIX + collector.idempotency_header.lower(), idempotency_key
        )
    header_columns = [
        name for name in requests.columns if name.startswith(_HEADER_PREFIX)
    ]
    input_columns = [*_REQUEST_COLUMNS, *header_columns]
    dropped_columns = set(input_columns) - ({LANE, "_body"} if keep_failed else {LANE})
    passthrough_fields = [
        field for field in requests.schema if field.name not in dropped_columns
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    outcome_schema = StructType.fromDDL(OUTCOME_SCHEMA)
    output_columns = passthrough_columns + outcome_schema.names
    outcome_types = to_arrow_schema(outcome_schema).types

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(
            _Sender(
                collector,
                [name.removeprefix(_HEADER_PREFIX) for name in header_columns],
            )
        ) as sender:
            for batch in filter(len, batches):
                columns = (
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in input_columns
                )
                outcomes = map(sender.attempt, *columns)
                outcome_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*outcomes), outcome_types)
                ]
                yield pa.record_batch(
                    batch.select(passthrough_columns).columns + outcome_arrays,
                    output_columns,
                )

    receipts = requests.mapInArrow(
        post_partition, StructType(passthrough_fields + outcome_schema.fields)
    )
    if keep_failed:
        return receipts.withColumn(
            "json_text", F.when(~is_success(), F.col("_body").cast("string"))
        ).drop("_body")
    return receipts


class _Sender:
    """Per-task sender that holds the connection and the current lane's clock."""

    def __init__(self, collector: Collector, row_header_names: Sequence[str]) -> None:
        self._collector = collector
        self._own_headers = row_header_names
        self._headers = collector.request_headers()
        self._secrets = lru_cache(maxsize=64)(collector.secrets)
        self._transport = collector.transport()
        self._lane: int | None = None
        self._clock: Clock = collector.clock()

    def attempt(
        self,
        lane: int,
        not_before_ms: int,
        url: str | None,
        body: bytes,
        pause_ms: int,
        *header_values: str | None,
    ) -> tuple[int, str, bool, int, int, int]:
        """Wait until ``not_before_ms``, post one event, then pause for ``pause_ms``."""
        if lane != self._lane:
            self._lane, self._clock = lane, self._collector.clock()
        wait_ms = not_before_ms - self._clock.now_ms()
        if wait_ms > 0:
            self._clock.sleep_ms(wait_ms)
        headers = self._headers
        if header_values:
            row_headers = zip(self._own_headers, header_values)
            headers = headers | {
                name: value for name, value in row_headers if value is not None
            }
        sent_ms = self._clock.now_ms()
        request = Request(
            "POST",
            url or self._collector.url,
            headers,
            body,
            self._collector.timeout_s,
            sent_ms,
        )
        try:
            (status, message), is_transport_error = self._transport.send(request), False
        except (ConnectionError, TimeoutError) as error:
            status, message, is_transport_error = NO_REPLY_STATUS, str(error), True
        elapsed_ms = self._clock.now_ms() - sent_ms
        for secret, replacement in self._secrets(request.url):
            message = message.replace(secret, replacement)
        if pause_ms > 0:
            self._clock.sleep_ms(pause_ms)
        return (
            status,
            message,
            is_transport_error,
            sent_ms,
            elapsed_ms,
            self._clock.now_ms(),
        )

    def close(self) -> None:
        """Release the connection."""
        self._transport.close()
