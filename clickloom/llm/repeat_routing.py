"""Route corpus segments to indexes so that every repeated window is found.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Equal windows therefore have
equal anchors. Consecutive windows with the same anchor form a *fragment*. Only fragments are shuffled, as compact
records without text, and the fragments of each anchor are converted into *requests* for text segments:

- A fragment with the same content hash as an earlier one is streamed against an index of the earlier fragment.
- The remaining fragments are distinct but may still share windows, so they are indexed and streamed together.
- If there are too many for one index, the anchor is flagged as skewed (``crowded``) and its fragments are rerouted
  with longer anchors.
- A fragment that is the only one with its anchor, and contains that anchor only once, cannot repeat and is skipped.

Requests with the same ``cell`` must reach the same index. This module only selects candidates; it does not verify
that a window repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    to_binary_array,
    combine_hashes,
    run_start_mask,
    lengths_to_offsets,
    ranges,
    runs,
    segment_sums,
    rolling_hashes,
    rolling_min,
)
from clickloom.llm.tasks import iter_slices, drop_consecutive_duplicates

REQUEST_SCHEMA = "doc long, twin long, start int, end int, cell long, role byte"

# Request roles. INDEXED and STREAMED are bit flags, so a segment can have both.
ROUTE_AGAIN, INDEXED, STREAMED = 0, 1, 2

_FRAGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("content", "<u8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("periodic", "?"),
        ("crowded", "?"),
        ("doc", "<i8"),
        ("twin", "<i8"),
    ]
)

_CHUNK_WINDOWS = 1 << 15
_BATCH_FRAGMENTS = 1 << 18
_SOURCE_BLOCK_BITS = 16


@dataclass(frozen=True)
class WindowRouter:
    """Routes windows of ``window`` bytes using anchors of ``anchor`` bytes.

    :param max_rivals: maximum number of distinct fragments per anchor in a single index.
    :param max_copies: maximum number of fragments streamed against one earlier fragment, and maximum number of
        records that one batch of text sends to a single anchor's bucket.
    :param bucket_fragments: target number of fragments to route at a time.
    """

    window: int
    anchor: int
    max_rivals: int = 2048
    max_copies: int = 128
    bucket_fragments: int = 500_000

    def requests(
        self, segments_df: DataFrame, total_bytes: int, num_tasks: int
    ) -> DataFrame:
        """Build requests for text segments (``doc``, ``twin``, ``start``, ``data``) totaling ``total_bytes``.

        Anchors are hashed into buckets that fit in memory, and each task processes its buckets sequentially.
        """
        num_buckets = num_tasks * (
            total_bytes
            // (num_tasks * self._windows_per_fragment * self.bucket_fragments)
            + 1
        )
        # Both steps depend on row order, so sort their input to keep task retries deterministic.
        sorted_df = segments_df.sortWithinPartitions(
            "doc", "twin", "start", F.length("data")
        )
        packed_df = sorted_df.mapInArrow(
            partial(self._parcels, buckets=num_buckets), "bucket int, fragments binary"
        )
        shuffled_df = packed_df.repartitionById(
            num_tasks, F.col("bucket") % num_tasks
        ).withColumn("order", F.xxhash64("fragments"))
        return shuffled_df.sortWithinPartitions("bucket", "order").mapInArrow(
            self._route, REQUEST_SCHEMA
        )

    @property
    def _windows_per_fragment(self) -> int:
        return (self.window - self.anchor + 2) // 2

    def _parcels(
        self, batches: Iterable[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Split text into fragments and pack them into one row per destination bucket."""
        for batch in (
            drop_consecutive_duplicates(batch, "doc", "twin", "start", "data")
            for batch in batches
        ):
            for start, length in iter_slices(
                batch["data"], _BATCH_FRAGMENTS * self._windows_per_fragment
            ):
                fragments = self._spread_heavy_anchors(
                    self._fragments(batch.slice(start, length))
                )
                bucket_ids = (
                    combine_hashes(fragments["anchor"], 0) % np.uint64(buckets)
                ).astype(np.int32)
                order = np.argsort(bucket_ids, kind="stable")
                bucket_starts, counts = runs(bucket_ids[order])
                packed = to_binary_array(
                    fragments.take(order).tobytes(),
                    lengths_to_offsets(counts) * _FRAGMENT_DTYPE.itemsize,
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[order[bucket_starts]],
                        "fragments": packed.cast(pa.binary()),
                    }
                )

    def _fragments(self, segments: pa.RecordBatch) -> np.ndarray:
        texts = segments["data"].to_pylist()
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        data = np.frombuffer(b"".join([*texts, bytes(self.window + 8)]), np.uint8)
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = is_boundary[window_ends] = True

        chunks = [
            self._cut(
                data[chunk_start:],
                is_boundary[chunk_start : chunk_start + _CHUNK_WINDOWS],
                chunk_start,
            )
            for chunk_start in range(0, len(is_boundary), _CHUNK_WINDOWS)
        ]
        fragments = _concat_fragments(*chunks)
        segment_ids = (
            np.searchsorted(offsets[:-1], fragments["start"], side="right") - 1
        )
        in_bounds = fragments["start"] < window_ends[segment_ids]
        fragments["start"] += (segments["start"].to_numpy() - offsets[:-1])[segment_ids]
        fragments["doc"], fragments["twin"] = (
            segments["doc"].to_numpy()[segment_ids],
            segments["twin"].to_numpy()[segment_ids],
        )
        return fragments.compress(in_bounds)

    def _cut(
        self, data: np.ndarray, is_boundary: np.ndarray, chunk_start: int
    ) -> np.ndarray:
        """Group the first ``len(is_boundary)`` windows of ``data`` into fragments."""
        width = min(8, self.anchor)
        leading_bytes = (
            np.ndarray(len(is_boundary) + self.window - width, "<u8", data, strides=1)
            << 64 - 8 * width
        )
        substring_hashes = rolling_hashes(leading_bytes, self.anchor, covered=width)
        anchors = rolling_min(substring_hashes, self.window - self.anchor + 1)
        is_fragment_start = run_start_mask(anchors) | is_boundary
        starts = np.flatnonzero(is_fragment_start)
        # If the anchor slides out of the window but the fragment continues, it must occur again in the fragment.
        anchor_repeats = (substring_hashes[: len(anchors)] == anchors) & ~np.roll(
            is_fragment_start, -1
        )

        fragments = np.zeros(len(starts), _FRAGMENT_DTYPE)
        fragments["anchor"], fragments["start"] = anchors[starts], chunk_start + starts
        fragments["windows"] = np.diff(starts, append=len(anchors))
        window_hashes = rolling_hashes(
            substring_hashes, self.window, covered=self.anchor
        )
        # When the anchor spans the whole window, a fragment contains one distinct window, so its count is ignored.
        fragments["content"] = (
            window_hashes[starts]
            if self.anchor == self.window
            else np.add.reduceat(window_hashes, starts)
        )
        fragments["periodic"] = np.logical_or.reduceat(anchor_repeats, starts)
        return fragments

    def _spread_heavy_anchors(self, fragments: np.ndarray) -> np.ndarray:
        """Reduce skew by re-keying most fragments of each anchor that is frequent in this batch."""
        infrequent, frequent = _split_by_frequency(fragments, self.max_copies)
        starts, counts = runs(frequent["anchor"], frequent["content"])
        distinct = frequent.take(starts)

        # Re-key duplicates with their first occurrence, which also keeps its original anchor to match other batches.
        position_hashes = combine_hashes(
            distinct["doc"].astype(np.uint64), distinct["start"].astype(np.uint64)
        )
        frequent["anchor"] = np.repeat(
            combine_hashes(position_hashes, distinct["content"]), counts
        )

        # If an anchor has too many distinct fragments, one keeps the anchor to report the skew to its bucket.
        _, distinct_counts = runs(distinct["anchor"])
        distinct["crowded"] = np.repeat(
            distinct_counts > self.max_copies, distinct_counts
        )
        should_rekey = distinct["crowded"] & ~run_start_mask(distinct["anchor"])
        distinct["anchor"][should_rekey] = distinct["content"][should_rekey]
        return _concat_fragments(
            infrequent, frequent.compress(np.repeat(counts > 1, counts)), distinct
        )

    def _route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket in groupby(_unpack_by_bucket(batches), key=itemgetter(0)):
            yield from self._route_bucket(
                _iter_fragment_chunks(
                    bucket, 2 * self.bucket_fragments * _FRAGMENT_DTYPE.itemsize
                )
            )

    def _route_bucket(self, chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Route a bucket chunk by chunk, carrying over only the first occurrence of each distinct fragment."""
        singletons = distinct = np.zeros(0, _FRAGMENT_DTYPE)
        for chunk in chunks:
            singletons, shared = _split_by_frequency(
                _concat_fragments(singletons, distinct, chunk), 1
            )
            starts, counts = runs(shared["anchor"], shared["content"])
            yield from self._pair_copies(shared, starts, counts)

            distinct = shared.take(starts)
            anchor_starts, sizes = runs(distinct["anchor"])
            is_flagged = (
                segment_sums(
                    shared["crowded"], np.append(starts[anchor_starts], len(shared))
                )
                > 0
            )
            distinct["crowded"] = np.repeat(
                is_flagged | (sizes > self.max_rivals), sizes
            )
            skewed = distinct.compress(distinct["crowded"])
            yield _build_requests(skewed, np.zeros(len(skewed), np.uint64), ROUTE_AGAIN)
            distinct = distinct.compress(
                ~distinct["crowded"] | run_start_mask(distinct["anchor"])
            )

        _, sizes = runs(distinct["anchor"])
        is_candidate = (np.repeat(sizes > 1, sizes) | distinct["periodic"]) & ~distinct[
            "crowded"
        ]
        candidates = _concat_fragments(
            distinct.compress(is_candidate),
            singletons.compress(singletons["periodic"] & ~singletons["crowded"]),
        )
        skewed = singletons.compress(singletons["crowded"])
        yield _build_requests(candidates, candidates["anchor"], INDEXED | STREAMED)
        yield _build_requests(skewed, np.zeros(len(skewed), np.uint64), ROUTE_AGAIN)

    def _pair_copies(
        self, fragments: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Route each duplicate in a run of equal fragments to the cell of an earlier occurrence."""
        run_offsets = ranges(0, counts - 1)
        run_starts = np.repeat(starts, counts - 1)
        source_indices = run_starts + run_offsets // self.max_copies * self.max_copies
        sources = fragments.take(source_indices)
        # Adjacent fragments share a cell so that a duplicated passage is indexed and streamed as one segment.
        doc_hashes = combine_hashes(
            sources["doc"].astype(np.uint64), sources["twin"].astype(np.uint64)
        )
        cells = combine_hashes(
            doc_hashes, (sources["start"] >> _SOURCE_BLOCK_BITS).astype(np.uint64)
        )
        is_new_source = run_start_mask(source_indices)
        yield _build_requests(
            sources.compress(is_new_source), cells[is_new_source], INDEXED
        )
        yield _build_requests(
            fragments.take(run_starts + run_offsets + 1), cells, STREAMED
        )


def _concat_fragments(*parts: np.ndarray) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(_FRAGMENT_DTYPE)


def _unpack_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield the bucket id and concatenated fragment bytes for each bucket in each batch."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, count in zip(*runs(buckets)):
            yield buckets[start], b"".join(
                batch["fragments"].slice(start, count).to_numpy(zero_copy_only=False)
            )


def _iter_fragment_chunks(
    payloads: Iterable[tuple[int, bytes]], chunk_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's fragments in arrays of roughly ``chunk_bytes`` bytes."""
    buffer = bytearray()
    for _, data in payloads:
        buffer += data
        if len(buffer) >= chunk_bytes:
            yield np.frombuffer(buffer, _FRAGMENT_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _FRAGMENT_DTYPE)


def _split_by_frequency(
    fragments: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fragments whose anchor occurs at most ``max_count`` times, and the rest sorted and deduplicated."""
    anchor_ids = (
        pa.array(np.ascontiguousarray(fragments["anchor"]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_frequent = np.bincount(anchor_ids)[anchor_ids] > max_count
    frequent = fragments.compress(is_frequent)
    fields = ("crowded", "start", "twin", "doc", "content", "anchor")
    ordered = frequent.take(np.lexsort([frequent[field] for field in fields]))
    return fragments.compress(~is_frequent), ordered.compress(
        run_start_mask(*(ordered[field] for field in fields))
    )


def _build_requests(
    fragments: np.ndarray, cells: np.ndarray, role: int
) -> pa.RecordBatch:
    """Build one request per fragment, covering the windows that start in ``[start, end)``."""
    return pa.record_batch(
        {
            **{
                field: np.ascontiguousarray(fragments[field])
                for field in ("doc", "twin", "start")
            },
            "end": fragments["start"] + fragments["windows"],
            "cell": cells.astype(np.int64),
            "role": np.full(len(fragments), role, np.int8),
        }
    )
