"""Web archives stored as seekable Zstandard bundles, with an index from record id to frame and offset.

An archive is a folder containing ``bundles/*.warc.zst`` and a Parquet table ``index``. Any Zstandard decoder can
decompress a bundle into a plain WARC 1.1 file. With the index, fetching a record requires reading only one frame.
"""

import hashlib
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.documents import to_utf8_bytes
from clickloom.llm.seekable import FrameReader, write_frames
from clickloom.llm.tasks import SLICE_BYTES, iter_slices
from clickloom.operators.skew import skew_join
from clickloom.session import ship_library_with_tasks, get_task_count
from clickloom.sources.files import to_arrow_uri, escape_glob
from clickloom.sources.workspace import materialize

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = """
    record_id string, page_id long, url string, record_type string, refers_to_record string,
    payload_digest string, payload binary
"""

# The WARC 1.1 profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed sizes at which frames and bundles roll over, and the compression level."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and
    the duplicates get revisit records that refer to it. Tasks write bundles directly to the folder. Each bundle is
    renamed to its final, content-derived name only once it is complete, so task retries are safe.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and characters not allowed in a URI are
    percent-encoded. Null ids sort last, and ties between equal ids are broken by record id. Rows that match in all
    three columns produce identical records with the same record id. A record larger than a frame is not split.
    Other columns are ignored, and empty input produces an archive with no bundles.
    """
    ship_library_with_tasks()
    payloads = pages.select(
        F.col("page_id").cast("long"), to_utf8_bytes("url"), to_utf8_bytes("html")
    )
    hashed = payloads.toDF("page_id", "url", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )
    records = hashed.withColumn(
        "record_id", _make_record_id("page_id", "url", "digest")
    )

    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    originals = materialize(duplicates.drop("pages"), "originals")
    resolved = skew_join(
        records, originals, ["digest"], spread_by=["record_id"], how="left"
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles_uri = to_arrow_uri(pages.sparkSession, f"{folder}/bundles")
    write_partition = partial(
        _write_bundles, bundles_uri, date, layout, _ddl_to_arrow_schema(INDEX_SCHEMA)
    )
    # A deterministic order makes a retried task write identical bundles, and pages from one site compress well together.
    resolved.sortWithinPartitions("url", "record_id").mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which gives each record's bundle, frame, and offset and length in the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{escape_glob(folder)}/index")


def read_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch and parse the records referenced by ``index_entries``, decompressing only the frames that contain them.

    Revisit records have a null payload. A checksum mismatch in a frame or payload fails the job.
    """
    ship_library_with_tasks()
    spark = index_entries.sparkSession
    partitioned = index_entries.repartition(
        get_task_count(spark), "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    locations = partitioned.sortWithinPartitions("bundle", "frame", "offset").select(
        "bundle", "frame", "offset", "length"
    )
    read_partition = partial(
        _read_frames,
        to_arrow_uri(spark, f"{folder}/bundles"),
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return locations.mapInArrow(read_partition, RECORD_SCHEMA)


def summarize_records(records: DataFrame) -> DataFrame:
    """Return the size and digest of each record's full payload and, for a revisit, the page it refers to."""
    sized = materialize(
        records.withColumn("payload", F.length("payload").cast("long")), "records"
    )
    responses = sized.where("record_type = 'response'").withColumnRenamed(
        "payload", "payload_bytes"
    )
    targets = responses.selectExpr(
        "record_id as refers_to_record", "page_id as refers_to", "payload_bytes"
    ).distinct()
    revisits = skew_join(
        sized.where("record_type = 'revisit'"),
        targets,
        ["refers_to_record"],
        ["record_id"],
        "left",
    )
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )


def _make_record_id(*columns: str) -> Column:
    """Build a name-based UUID, so a page's record id is stable across runs."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _write_bundles(
    uri: str,
    date: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    for bundle_index, records in groupby(
        _assign_record_locations(batches, date, layout), key=itemgetter("bundle")
    ):
        file_system.create_dir(folder)
        temp_path, index_entries, hasher = (
            f"{folder}/_draft-{task_context.taskAttemptId()}-{bundle_index}",
            [],
            hashlib.sha256(),
        )

        def iter_frames() -> Iterator[bytes]:
            for _, frame_records in groupby(records, key=itemgetter("frame")):
                frame_records = list(frame_records)
                frame = b"".join(record.pop("data") for record in frame_records)
                index_entries.extend(frame_records)
                hasher.update(frame)
                yield frame

        with file_system.open_output_stream(temp_path) as file:
            write_frames(file, iter_frames(), layout.level)
        bundle_name = f"part-{task_context.partitionId():05d}-{bundle_index}-{hasher.hexdigest()[:16]}.warc.zst"
        file_system.move(temp_path, f"{folder}/{bundle_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"bundle": bundle_name} for entry in index_entries], schema
        )


def _assign_record_locations(
    batches: Iterable[pa.RecordBatch], date: str, layout: ArchiveLayout
) -> Iterator[dict[str, Any]]:
    """Serialize each page and assign it a bundle, frame and offset."""
    bundle = frame = offset = bundle_size = 0
    chunks = (
        batch.slice(*row_range)
        for batch in batches
        for row_range in iter_slices(batch["payload"], SLICE_BYTES)
    )
    for page in (page for chunk in chunks for page in chunk.to_pylist()):
        data = _serialize_record(page, date)
        location = {
            "bundle": bundle,
            "frame": frame,
            "offset": offset,
            "length": len(data),
        }
        yield {
            "record_id": page["record_id"],
            "page_id": page["page_id"],
            "data": data,
            **location,
        }
        offset = offset + len(data)
        bundle_size = bundle_size + len(data)
        if bundle_size >= layout.bundle_bytes:
            bundle = bundle + 1
            frame = 0
            offset = 0
            bundle_size = 0
        elif offset >= layout.frame_bytes:
            frame, offset = frame + 1, 0


def _serialize_record(page: dict[str, Any], date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["record_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['original']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _read_frames(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(index_entries, key=itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, key=itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("the index does not point at the start of a record")
    fields = dict(line.split(": ", 1) for line in lines)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }
