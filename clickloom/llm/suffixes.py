"""Suffix array construction and rank bit vectors, shared by both Burrows-Wheeler indexes."""

import numpy as np

from clickloom.llm.arrays import run_start_mask, lengths_to_offsets


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(16 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. A suffix sorts before any longer one it is a prefix of.

    Uses prefix doubling (Manber and Myers, 1993), sorting only the suffixes that are still tied in each pass.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    keys, prefix_length = _pack_prefix_keys(symbols, 63 - position_bits)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    tied, rows = np.arange(size), np.arange(size)
    while len(tied):
        keys, tied = _sort_by_key(keys, tied, position_bits)
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        suffix_array[rows], ranks[tied] = tied, group_ranks
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = group_ranks[still_tied] << position_bits | ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array


def _pack_prefix_keys(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack the longest prefix of each suffix that fits into a sort key, returning the keys and the prefix length."""
    codes = np.cumsum(np.bincount(symbols) > 0)
    bits_per_symbol = int(codes[-1]).bit_length()
    prefix_length = max(1, key_bits // bits_per_symbol)
    padded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)]
    return keys, prefix_length


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one integer use ``np.sort``, which is much faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    pairs = np.sort(keys << value_bits | values)
    return pairs >> value_bits, pairs & ((1 << value_bits) - 1)
