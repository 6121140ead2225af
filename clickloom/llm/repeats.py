"""Exact substring deduplication: remove long passages that occur earlier anywhere in the corpus.

An index of the whole corpus does not fit on one machine, so the corpus is sharded by content (see
:mod:`clickloom.llm.repeat_routing`). Each shard builds a run-length index and streams its passages through it.
A window is marked as a duplicate when it has a full-length match whose first occurrence is at an earlier position.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    run_start_mask,
    to_list_array,
    merge_spans_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mask_to_spans,
)
from clickloom.llm.documents import (
    DOC_KEY,
    SPANS_TYPE,
    join_results,
    key_columns,
    bind_once,
    to_utf8_bytes,
    remove_spans,
)
from clickloom.llm.repeat_routing import INDEXED, ROUTE_AGAIN, STREAMED, WindowRouter
from clickloom.llm.run_length_index import SEPARATOR_BYTE, RunLengthIndex
from clickloom.llm.tasks import (
    SLICE_BYTES,
    iter_slices,
    whole_groups,
    drop_consecutive_duplicates,
)
from clickloom.session import ship_library_with_tasks, get_task_count
from clickloom.sources.workspace import materialize

_SEGMENT_SCHEMA = "doc long, twin long, start int, data binary, cell long, role byte"

# Long enough that unrelated texts rarely share an anchor, short enough that one anchor covers many windows.
_ANCHOR_BYTES = 32


def remove_repeated_substrings(
    docs_df: DataFrame,
    window: int = 100,
    shard_bytes: int = SLICE_BYTES,
    **router_limits: int,
) -> DataFrame:
    """Remove substrings of ``window`` bytes that also occur earlier, adding ``spans`` and ``kept_bytes``.

    An occurrence is earlier if it starts in a document with a smaller id, or at a lower offset in the same
    document. Occurrences may overlap but never cross documents. ``spans`` holds the duplicated byte ranges, and
    ``kept_bytes`` is the UTF-8 text without them. It is binary because a span may end inside a character.
    ``shard_bytes`` and ``router_limits`` (see :class:`WindowRouter`) tune execution but do not affect the result.

    Null, empty and short texts have no spans. Rows with the same id and text count as one document and are not
    deduplicated against each other. Different texts with the same id are ordered by hash, and null ids sort last.
    A very long text is distributed across many shards. Input columns with the same name as an output column are
    overwritten, and empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two bytes")
    ship_library_with_tasks()
    texts_df = docs_df.select("doc_id", "text")
    num_tasks = get_task_count(docs_df.sparkSession)
    router = WindowRouter(window, min(window, _ANCHOR_BYTES), **router_limits)

    full_texts_df = texts_df.select(
        *key_columns(), F.lit(0).alias("start"), to_utf8_bytes().alias("data")
    )
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    requests_df = materialize(
        router.requests(full_texts_df, corpus_bytes, num_tasks), "repeat-requests"
    )

    skewed_df = requests_df.filter(F.col("role") == ROUTE_AGAIN)
    if num_skewed_windows := skewed_df.agg(
        F.sum(F.col("end") - F.col("start"))
    ).first()[0]:
        skewed_segments_df = _explode_requests(
            _join_requests(texts_df, skewed_df), window
        )
        # With the whole window as the anchor, all fragments of an anchor are equal, so none needs rerouting again.
        rerouted_df = replace(router, anchor=window).requests(
            skewed_segments_df, num_skewed_windows, num_tasks
        )
        requests_df = requests_df.filter(F.col("role") != ROUTE_AGAIN).unionByName(
            rerouted_df
        )

    segments_df = _join_requests(texts_df, requests_df).mapInArrow(
        partial(_extract_segments, window), _SEGMENT_SCHEMA
    )
    by_cell_df = segments_df.repartition(num_tasks, "cell").sortWithinPartitions("cell")
    repeats_df = by_cell_df.mapInArrow(
        partial(_find_repeats_in_shards, window, shard_bytes),
        "doc long, twin long, start int, end int",
    )
    by_doc_df = (
        repeats_df.repartition(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
        .withColumn("group", F.xxhash64(*DOC_KEY))
    )
    spans_df = by_doc_df.mapInArrow(
        _merge_document_spans, f"doc long, twin long, spans {SPANS_TYPE}"
    )
    annotated_df = join_results(docs_df, spans_df).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return annotated_df.withColumn(
        "kept_bytes", remove_spans(to_utf8_bytes(), F.col("spans"))
    )


def _join_requests(texts_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Inner-join document bytes with their collected requests. A document has at most a few requests per window."""
    grouped_df = (
        requests_df.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "end", "cell", "role")))
    )
    joined_df = join_results(texts_df, grouped_df.toDF(*DOC_KEY, "requests"), "inner")
    return joined_df.select(*key_columns(), to_utf8_bytes().alias("data"), "requests")


def _explode_requests(doc_requests_df: DataFrame, window: int) -> DataFrame:
    """Return one row per request, with the ``start`` and ``data`` of its segment."""

    def extract_segment(data: Column, request: Column) -> Column:
        segment = F.substring(
            data, request["start"] + 1, request["end"] - request["start"] + window - 1
        )
        return F.struct(request["start"].alias("start"), segment.alias("data"))

    segments = bind_once(
        F.col("data"),
        lambda data: F.transform(
            "requests", lambda request: extract_segment(data, request)
        ),
    )
    return doc_requests_df.select(*DOC_KEY, F.inline(segments))


def _extract_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's requested segments, merging overlapping ones with the same cell and role."""
    deduplicated = (drop_consecutive_duplicates(batch, *DOC_KEY) for batch in batches)
    for docs in (
        batch.slice(*bounds)
        for batch in deduplicated
        for bounds in iter_slices(batch["data"], SLICE_BYTES)
    ):
        doc_indices = lengths_to_segment_ids(
            docs["requests"].value_lengths().to_numpy()
        )
        starts, ends, cells, roles = (
            field.to_numpy() for field in docs["requests"].flatten().flatten()
        )
        order = np.lexsort([roles, cells, doc_indices])
        is_group_start = run_start_mask(doc_indices[order], cells[order], roles[order])
        group_ids, starts, ends = merge_spans_by_group(
            np.cumsum(is_group_start) - 1, starts[order], ends[order] + window - 1
        )

        first_requests, texts = (
            order[is_group_start][group_ids],
            docs["data"].to_pylist(),
        )
        segment_bounds = zip(
            doc_indices[first_requests].tolist(), starts.tolist(), ends.tolist()
        )
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_indices[first_requests])
                    for name in DOC_KEY
                },
                "start": starts.astype(np.int32),
                "data": pa.array(
                    [
                        texts[doc_index][start:end]
                        for doc_index, start, end in segment_bounds
                    ],
                    pa.binary(),
                ),
                "cell": cells[first_requests],
                "role": roles[first_requests],
            }
        )


def _find_repeats_in_shards(
    window: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group complete cells into shards and yield the spans of windows that occur earlier in each shard."""
    for cells in whole_groups(batches, "cell", shard_bytes):
        shard = cells.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        is_doc_start = run_start_mask(*(shard[name].to_numpy() for name in DOC_KEY))
        # Positions preserve corpus order: document rank within the shard in the high bits, byte offset in the low bits.
        positions = (np.cumsum(is_doc_start) - 1) << 32 | shard["start"].to_numpy()
        roles = shard["role"].to_numpy()
        indexed = np.flatnonzero(roles & INDEXED)
        streamed = np.flatnonzero(roles & STREAMED)

        starts, ends = _find_repeated_windows(
            window,
            shard["data"].take(indexed),
            positions[indexed],
            shard["data"].take(streamed),
            positions[streamed],
        )
        doc_ranks, starts, ends = merge_spans_by_group(
            starts >> 32, starts & 0xFFFFFFFF, (ends & 0xFFFFFFFF) + window - 1
        )
        keys = {
            name: shard[name].take(np.flatnonzero(is_doc_start)[doc_ranks])
            for name in DOC_KEY
        }
        yield pa.record_batch(
            {**keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        )


def _find_repeated_windows(
    window: int,
    indexed: pa.Array,
    indexed_positions: np.ndarray,
    streamed: pa.Array,
    streamed_positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of start positions of streamed windows that occur earlier in the indexed segments."""
    text = bytes([SEPARATOR_BYTE]).join([*indexed.to_pylist(), b""])
    index = RunLengthIndex(np.frombuffer(text, np.uint8), window)
    offset_to_position = ranges(
        indexed_positions, pc.binary_length(indexed).to_numpy() + 1
    )

    sizes = pc.binary_length(streamed).to_numpy()
    patterns = np.frombuffer(b"".join(streamed.to_pylist()), np.uint8)
    lengths, pointers = index.matching_statistics(patterns, lengths_to_offsets(sizes))

    positions = ranges(streamed_positions, sizes)
    is_repeat = lengths >= window
    is_repeat[is_repeat] = (
        offset_to_position[index.first_occurrence(pointers[is_repeat])]
        < positions[is_repeat]
    )
    starts, ends = mask_to_spans(is_repeat)
    return positions[starts], positions[ends - 1] + 1


def _merge_document_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with the union of its duplicate spans."""
    for repeats in whole_groups(batches, "group", SLICE_BYTES):
        is_doc_start = run_start_mask(*(repeats[name].to_numpy() for name in DOC_KEY))
        doc_indices, *bounds = merge_spans_by_group(
            np.cumsum(is_doc_start) - 1,
            repeats["start"].to_numpy(),
            repeats["end"].to_numpy(),
        )
        spans = pa.StructArray.from_arrays(
            [bound.astype(np.int32) for bound in bounds], ["start", "end"]
        )
        keys = {name: repeats[name].filter(is_doc_start) for name in DOC_KEY}
        yield pa.record_batch(
            {
                **keys,
                "spans": to_list_array(doc_indices, int(is_doc_start.sum()), spans),
            }
        )
