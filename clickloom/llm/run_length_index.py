"""A run-length compressed Burrows-Wheeler transform (BWT) index for streaming matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at both ends of each run (Gagie, Navarro and
Prezza, 2018). Matching statistics are computed in one backward pass over a pattern (Boucher et al., 2021): a match
is extended while the BWT allows it. On a mismatch, it jumps to whichever of the two nearest run boundaries with
the required byte gives the longer match.
"""

import numpy as np

from clickloom.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
)
from clickloom.llm.suffixes import RankBitVector, build_suffix_array

# Terminates each indexed segment. No match can cross it, since this byte never occurs in UTF-8.
SEPARATOR_BYTE = 0xFF

# Patterns are split into lanes of this many bytes, which are processed in lockstep.
_LANE_BYTES = 384
_WORDS_PER_BATCH = 2048


class RunLengthIndex:
    """An index over ``text`` for matches of up to ``window`` bytes. The text must end with a separator."""

    def __init__(self, text: np.ndarray, window: int):
        self._window = window
        padded = np.concatenate([text, np.full(window + 16, SEPARATOR_BYTE, np.uint8)])
        self._eight_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

        suffix_array = build_suffix_array(text).astype(np.int32)
        bwt = text[suffix_array - 1]
        self._first_rows, run_lengths = runs(bwt)
        self._last_rows = self._first_rows + run_lengths - 1
        self._first_samples, self._last_samples = (
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )
        self._run_ends = RankBitVector(np.roll(run_start_mask(bwt), -1))
        self._heads = bwt[self._first_rows]

        head_order = np.argsort(self._heads, kind="stable")
        self._runs_by_head = self._heads[head_order].astype(np.int64) << 32 | head_order
        # The LF mapping shifts every row of a run by the same distance, so one offset per run is enough.
        self._moves = np.empty(len(head_order), np.int64)
        self._moves[head_order] = (
            lengths_to_offsets(run_lengths[head_order])[:-1]
            - self._first_rows[head_order]
        )

        self._copy_starts, self._copy_distances = self._find_copies(
            padded, suffix_array
        )

    @property
    def run_count(self) -> int:
        """The number of BWT runs. The index size scales with this count."""
        return len(self._heads)

    def matching_statistics(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and text position of the longest match starting at each pattern byte.

        Patterns are delimited by ``offsets``, and a match never extends past the end of its pattern. Lengths are
        exact but capped at the window size.
        """
        is_indexed = np.bincount(self._heads, minlength=256) > 0
        is_indexed[SEPARATOR_BYTE] = False
        lengths = np.zeros(len(patterns), np.int32)
        pointers = np.zeros(len(patterns), np.int32)
        if not is_indexed.any():
            return lengths, pointers
        # A byte that is absent from the text is replaced with one that is present, and the match length is then reset.
        substitutes = np.where(is_indexed, np.arange(256), is_indexed.argmax()).astype(
            np.uint8
        )

        ends, steps = self._lanes(offsets)
        row = np.zeros(len(ends), np.int64)
        length = np.zeros(len(ends), np.int32)
        pointer = np.full(len(ends), self._first_samples[0])
        for step in range(1, int(steps.max(initial=0)) + 1):
            num_active = np.count_nonzero(steps[: len(row)] >= step)
            row = row[:num_active]
            pointer = pointer[:num_active]
            length = length[:num_active]
            positions = ends[:num_active] - step
            symbols = patterns.take(positions)
            self._prepend(substitutes.take(symbols), row, pointer, length)
            length *= is_indexed.take(symbols)
            # Where lanes overlap, the one that has processed more of the pattern writes last.
            lengths[positions], pointers[positions] = length, pointer
        return lengths, pointers

    def first_occurrence(self, positions: np.ndarray) -> np.ndarray:
        """Return the text offset of the first occurrence of the window starting at each position."""
        return (
            positions
            - self._copy_distances[
                np.searchsorted(self._copy_starts, positions, side="right") - 1
            ]
        )

    def _lanes(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's end offset (extended by a window of overlap) and step count, longest lane first."""
        lane_counts = -(-np.diff(offsets) // _LANE_BYTES)
        pattern_ids = lengths_to_segment_ids(lane_counts)
        starts = offsets[pattern_ids] + ranges(0, lane_counts) * _LANE_BYTES
        ends = np.minimum(
            starts + _LANE_BYTES + self._window - 1, offsets[pattern_ids + 1]
        )
        order = np.argsort(starts - ends, kind="stable")
        return ends[order], (ends - starts)[order]

    def _prepend(
        self,
        symbols: np.ndarray,
        row: np.ndarray,
        pointer: np.ndarray,
        length: np.ndarray,
    ) -> None:
        """Extend each lane's match backward by one byte, in place."""
        run = self._run_ends.rank(row)
        mismatches = np.flatnonzero(self._heads[run] != symbols)
        if len(mismatches):
            insertion_points = np.searchsorted(
                self._runs_by_head,
                symbols[mismatches].astype(np.int64) << 32 | run[mismatches],
            )
            nearest_runs = (
                self._runs_by_head.take(
                    [insertion_points - 1, insertion_points], mode="clip"
                )
                & 0xFFFFFFFF
            )
            samples = np.stack(
                [
                    self._last_samples[nearest_runs[0]],
                    self._first_samples[nearest_runs[1]],
                ]
            )
            lcp = self._common_length(
                samples.ravel(),
                np.tile(pointer[mismatches], 2),
                np.tile(length[mismatches], 2),
            )
            lcp = np.where(
                self._heads[nearest_runs] == symbols[mismatches], lcp.reshape(2, -1), -1
            )
            use_previous = lcp[0] >= lcp[1]
            row[mismatches] = np.where(
                use_previous,
                self._last_rows[nearest_runs[0]],
                self._first_rows[nearest_runs[1]],
            )
            run[mismatches], pointer[mismatches] = np.where(
                use_previous, *nearest_runs
            ), np.where(use_previous, *samples)
            length[mismatches] = np.maximum(*lcp)
        row += self._moves[run]
        pointer -= 1
        length += length < self._window

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``limit``."""
        lcp = np.zeros(len(left), np.int64)
        active, depth = np.flatnonzero(limit > 0), 0
        while len(active):
            # Compare more bytes per iteration as fewer pairs remain.
            depths = np.arange(depth, self._window, 8)[
                : 1 + _WORDS_PER_BATCH // len(active), None
            ]
            differences = (
                self._eight_bytes[left[active] + depths]
                ^ self._eight_bytes[right[active] + depths]
            )
            matching_bytes = (
                np.bitwise_count(~differences & (differences - np.uint64(1))) >> 3
            )
            prefix_matches = (
                np.logical_and.accumulate(differences == 0)
                if len(depths) > 1
                else differences == 0
            )
            lcp[active] += matching_bytes[0] + (
                matching_bytes[1:] * prefix_matches[:-1]
            ).sum(axis=0, dtype=np.int64)
            depth += 8 * len(depths)
            active = active[prefix_matches[-1] & (limit[active] > depth)]
        return np.minimum(lcp, limit)

    def _find_copies(
        self, padded: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's distance to its first occurrence, run-length encoded.

        The distance is constant within a duplicated passage.
        """
        last_bytes = padded[suffix_array + self._window - 1]
        rows = np.flatnonzero(last_bytes[1:] == last_bytes[:-1]) + 1
        limit = np.full(len(rows), self._window)
        is_group_start = np.ones(len(suffix_array), bool)
        is_group_start[rows] = (
            self._common_length(suffix_array[rows - 1], suffix_array[rows], limit)
            < limit
        )

        duplicate_rows = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = suffix_array[duplicate_rows]
        group_starts = np.flatnonzero(is_group_start[duplicate_rows])
        first_positions = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        distances = np.zeros(len(suffix_array), np.int32)
        distances[positions] = positions - first_positions
        starts, _ = runs(distances)
        return starts, distances[starts]
