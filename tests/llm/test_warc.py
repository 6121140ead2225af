"""Tests that archives store standard WARC records in seekable zstd frames and round-trip their input."""

import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from clickloom.llm.seekable import FrameReader, write_frames
from clickloom.llm.warc import (
    ArchiveLayout,
    read_records,
    summarize_records,
    write_archive,
)
from clickloom.session import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_rows

CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
SMALL_LAYOUT = ArchiveLayout(frame_bytes=2_000, bundle_bytes=9_000)


def pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def decompress(data):
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


def test_frames_support_random_access_and_streaming_reads():
    frames = [b"first" * 99, b"", b"third"]
    buffer = io.BytesIO()
    write_frames(buffer, frames)
    reader = FrameReader(buffer)
    assert [reader.frame(i) for i in reversed(range(len(reader)))] == frames[::-1]
    assert decompress(buffer.getvalue()) == b"".join(frames)
    assert buffer.getvalue().endswith(b"\x03\0\0\0\0\xb1\xea\x92\x8f")
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "crawl [1]")
    pages_df = documents(
        spark, make_edge_case_rows(), clashing=True
    ).withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})
    records_df = read_records(
        write_archive(pages_df, archive_dir, CAPTURED_AT, layout=SMALL_LAYOUT),
        archive_dir,
    )
    rows = collect_rows(records_df)
    payloads = {row["record_id"]: row["payload"] for row in rows}
    assert Counter(
        (row["page_id"], payloads[row["refers_to_record"] or row["record_id"]])
        for row in rows
    ) == Counter(
        (page_id, (html or "").encode()) for page_id, html in make_edge_case_rows()
    )
    assert Counter(
        (row["page_id"], row["payload_digest"])
        for row in collect_rows(summarize_records(records_df))
    ) == Counter(
        (page_id, hashlib.sha256((html or "").encode()).hexdigest())
        for page_id, html in make_edge_case_rows()
    )


def test_only_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    rows = [
        (5, None, "é" * 50),
        (2, None, "é" * 50),
        (None, None, "é" * 50),
        (3, None, "x" * 99),
        (4, None, "x" * 99),
    ]
    index_df = write_archive(pages(spark, rows), str(tmp_path), CAPTURED_AT)
    summary = collect_rows(summarize_records(read_records(index_df, str(tmp_path))))
    assert {
        row["page_id"]: (row["record_type"], row["refers_to"], row["payload_bytes"])
        for row in summary
    } == {
        2: ("response", None, 100),
        5: ("revisit", 2, 100),
        None: ("revisit", 2, 100),
        3: ("response", None, 99),
        4: ("response", None, 99),
    }


def test_url_and_payload_cannot_inject_headers_or_records(spark, tmp_path):
    # The URL and payload are crafted to look like parts of a WARC record.
    html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    index_df = write_archive(
        pages(spark, [(1, "http://a/é b\r\nPage-ID: 9", html)]),
        str(tmp_path),
        CAPTURED_AT,
    )
    [record] = collect_rows(read_records(index_df, str(tmp_path)))
    assert (record["page_id"], record["payload"]) == (1, html.encode())
    [bundle_path] = (tmp_path / "bundles").iterdir()
    assert decompress(bundle_path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )


def test_corrupt_frame_affects_only_its_own_records(spark, tmp_path):
    rows = [(i, None, f"page {i} " * 300) for i in range(3)]
    index_df = write_archive(
        pages(spark, rows).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
        layout=ArchiveLayout(frame_bytes=1),
    )
    [bundle_path] = (tmp_path / "bundles").iterdir()
    bundle_path.write_bytes(bytes(40) + bundle_path.read_bytes()[40:])
    assert read_records(index_df.filter("frame > 0"), str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="ZstdError"):
        read_records(index_df, str(tmp_path)).count()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    index_df = write_archive(pages(spark, []), str(tmp_path), CAPTURED_AT)
    assert summarize_records(read_records(index_df, str(tmp_path))).collect() == []
