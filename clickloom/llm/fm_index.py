"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized search for many phrases."""

import numpy as np

from clickloom.llm.suffixes import RankBitVector, build_suffix_array


class WaveletTree:
    """A symbol sequence stored as one rank bit vector per symbol bit.

    Uses the wavelet matrix layout, which suits large alphabets: each level's nodes are concatenated with all left
    children first. Symbols are partitioned from the least significant bit up, so the leaves end up in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_bit_set = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(is_bit_set))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's number of occurrences before its position, plus the count of all smaller symbols.

        If ``symbols`` is omitted, the symbol stored at each position is used.
        """
        for level, bits in enumerate(self._levels):
            is_bit_set = (
                bits.get(positions)
                if symbols is None
                else (symbols >> level & 1).astype(bool)
            )
            ones = bits.rank(positions)
            positions = np.where(is_bit_set, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """A phrase index over positive symbols that stores only the Burrows-Wheeler transform and suffix array samples."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_every == 0
        self._rows = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled_rows = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search the given slices of ``symbols`` and return each slice's first row and match count."""
        bounds = np.tile([[0], [self._rows]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - step]
            bounds[:, active] = self._transform.sorted_rank(
                bounds[:, active], next_symbols
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
