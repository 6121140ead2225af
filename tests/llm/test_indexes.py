"""Tests comparing the suffix array, FM-index and run-length index with brute-force implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import merge_spans, lengths_to_offsets, ranges, mask_to_spans
from clickloom.llm.fm_index import FMIndex
from clickloom.llm.run_length_index import RunLengthIndex
from clickloom.llm.suffixes import RankBitVector, build_suffix_array
from clickloom.llm.tasks import whole_groups
from tests.llm.corpus import prose

hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


def to_uint8_array(data):
    return np.frombuffer(data, np.uint8)


@hypothesis_settings
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 8))
def test_suffix_array_matches_naive_sort(base_symbols, repeats):
    symbols = base_symbols * repeats
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=200))
def test_rank_counts_preceding_set_bits(bits):
    assert (
        RankBitVector(np.array(bits, bool)).rank(np.arange(len(bits) + 1)).tolist()
        == lengths_to_offsets(bits).tolist()
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = np.isin(np.arange(60), ranges(starts, lengths))
    assert np.array_equal(merge_spans(starts, starts + lengths), mask_to_spans(covered))


@hypothesis_settings
@given(
    st.lists(st.integers(0, 30), max_size=120), st.integers(1, 20), st.integers(1, 300)
)
def test_rebatching_never_splits_a_group(keys, batch_rows, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in whole_groups(batches, "key", target_size)
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert all(
        first[-1] != second[0]
        for first, second in zip(keys_per_batch, keys_per_batch[1:])
    )


@hypothesis_settings
@given(
    st.lists(st.integers(1, 3), max_size=80),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [*symbols, 3]
    index = FMIndex(np.array(symbols), sample_every=5)
    rows, counts = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(ranges(rows, counts))) == expected


@hypothesis_settings
@given(
    st.lists(st.text("abé", max_size=50), min_size=1, max_size=4),
    st.lists(st.text("abéz", max_size=50), max_size=4),
    st.integers(2, 12),
)
def test_matching_statistics_return_longest_matches(segments, patterns, window):
    text = b"".join(segment.encode() + b"\xff" for segment in segments)
    patterns = [pattern.encode() for pattern in [*patterns, segments[0] * 20]]
    index = RunLengthIndex(to_uint8_array(text), window)
    lengths, pointers = index.matching_statistics(
        to_uint8_array(b"".join(patterns)), lengths_to_offsets(list(map(len, patterns)))
    )

    substrings = [
        pattern[start : start + window]
        for pattern in patterns
        for start in range(len(pattern))
    ]
    for substring, length, pointer, first_offset in zip(
        substrings, lengths, pointers, index.first_occurrence(pointers), strict=True
    ):
        assert text[pointer : pointer + length] == substring[:length]
        assert length == len(substring) or substring[: length + 1] not in text
        assert length < window or first_offset == text.index(substring)


def test_duplicate_text_barely_increases_run_count():
    segment = prose(0, 200).encode() + b"\xff"
    assert (
        RunLengthIndex(to_uint8_array(segment * 50), 100).run_count
        <= RunLengthIndex(to_uint8_array(segment), 100).run_count + 5
    )
