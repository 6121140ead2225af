"""Rule-based quality filtering: drop non-prose lines, then reject documents that lost too much text."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    to_binary_array,
    combine_hashes,
    distinct_pairs,
    merge_spans_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    rolling_hashes,
)
from clickloom.llm.documents import unpack_rows, pack_rows
from clickloom.llm.tasks import with_text_results
from clickloom.llm.texts import NON_WHITESPACE_TABLE, TextBatch, WordBatch

# Characters typical of leftover markup and spam.
SYMBOLS = b"#*$%&|<>"
# ASCII punctuation that is rare in prose. Excludes periods, commas, quotes, brackets, hyphens and
# characters common in URLs and email addresses.
SPECIAL_CHARS = b"!#$%&*+<=>?\\^`{|}~"
# Separators used in navigation menus and breadcrumbs.
MENU_SEPARATORS = ("|", "||", "/", ">", ">>", "::", "»", "›", "→", "•", "·")
# Matches a word that ends a sentence in Latin, Arabic, Devanagari or East Asian script.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*$|[。！？]"""
# Phrases found in legal footers, consent banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_lines long,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double, cleaned_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line fails the **punctuation** rule if it has no sentence ending, if more than ``max_trailing_words`` words
    follow the last sentence, or if it has at least ``min_loud_marks`` special characters and they exceed
    ``max_loud_share`` of its characters. It is **navigation** if at least two of its words, and more than
    ``max_separator_share`` of them, are menu separators. It is **boilerplate** if it has at most
    ``max_boilerplate_words`` words and contains a ``boilerplate`` phrase, ignoring case. Blank lines never fail.

    A document fails the base check if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them are in duplicate n-grams of length ``repeat_words``. It is also rejected if its failed lines
    contain more than ``max_lost_share`` of its non-whitespace characters.
    """

    max_trailing_words: int = 5
    min_loud_marks: int = 4
    max_loud_share: float = 0.12
    max_separator_share: float = 0.2
    max_boilerplate_words: int = 25
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag, and ``cleaned_text`` containing the lines that passed.

    Words are split on ASCII whitespace. All metrics describe the text before cleaning:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words``, ``base_failed``, ``n_lines``, the number of lines failing each rule, and ``lost_share``.

    Rows are evaluated independently, so IDs may be null or duplicated. A null or empty text counts as one empty
    line and is rejected. A value exactly at a limit passes. Input columns with the same name as an output column
    are overwritten. Empty input gives empty output.
    """
    return with_text_results(docs, partial(_evaluate_batch, rules), _RESULT_SCHEMA)


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with ``text`` cleaned and other columns unchanged."""
    return unpack_rows(
        evaluate_quality(pack_rows(docs, "text"), rules).filter("kept"),
        text="cleaned_text",
    )


def _evaluate_batch(
    rules: QualityRules, batch: list[bytes]
) -> dict[str, np.ndarray | pa.Array]:
    texts = TextBatch(batch)
    words = WordBatch(texts, NON_WHITESPACE_TABLE)
    codes, vocabulary = words.encode()
    vocabulary = vocabulary.cast(pa.large_string())

    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    lines = to_binary_array(texts.data, line_offsets)
    text_line_offsets = np.searchsorted(line_offsets, texts.offsets)
    line_word_offsets = np.searchsorted(words.starts, line_offsets)
    line_chars = segment_sums(
        pc.utf8_length(vocabulary).to_numpy()[codes], line_word_offsets
    )

    special_counts = _count_bytes(texts.data, SPECIAL_CHARS, line_offsets)
    exceeds_special_limit = (special_counts >= rules.min_loud_marks) & (
        special_counts > rules.max_loud_share * line_chars
    )
    fails_punctuation = exceeds_special_limit | _lacks_end_punctuation(
        rules, codes, vocabulary, line_word_offsets
    )
    is_navigation = _is_navigation(rules, codes, vocabulary, line_word_offsets)
    is_boilerplate = _is_boilerplate(rules, lines, np.diff(line_word_offsets))
    line_failed = fails_punctuation | is_navigation | is_boilerplate

    word_chars = segment_sums(line_chars, text_line_offsets)
    lost_share = segment_sums(line_chars * line_failed, text_line_offsets) / np.maximum(
        word_chars, 1
    )
    repeat_words = _count_repeat_words(words, codes, rules.repeat_words)
    base_failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": _count_bytes(texts.data, SYMBOLS, texts.offsets),
        "n_dup_lines": _count_duplicate_lines(lines, line_chars > 0, text_line_offsets),
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_lines": np.diff(text_line_offsets),
        "n_punctuation_lines": segment_sums(fails_punctuation, text_line_offsets),
        "n_navigation_lines": segment_sums(is_navigation, text_line_offsets),
        "n_boilerplate_lines": segment_sums(is_boilerplate, text_line_offsets),
        "lost_share": lost_share,
        "cleaned_text": _join_lines(lines, ~line_failed, text_line_offsets),
    }


def _count_bytes(data: bytes, charset: bytes, offsets: np.ndarray) -> np.ndarray:
    is_match = np.frombuffer(
        data.translate(bytes(byte in charset for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def _lacks_end_punctuation(
    rules: QualityRules, codes: np.ndarray, vocabulary: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    is_sentence_end = pc.match_substring_regex(
        vocabulary, SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    sentence_cumsum = lengths_to_offsets(is_sentence_end[codes])
    starts, ends = offsets[:-1], offsets[1:]
    tail_starts = np.maximum(starts, ends - rules.max_trailing_words - 1)
    return (ends > starts) & (sentence_cumsum[ends] == sentence_cumsum[tail_starts])


def _is_navigation(
    rules: QualityRules, codes: np.ndarray, vocabulary: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    is_separator = pc.is_in(vocabulary, pa.array(MENU_SEPARATORS)).to_numpy(
        zero_copy_only=False
    )
    separator_counts = segment_sums(is_separator[codes], offsets)
    return (separator_counts >= 2) & (
        separator_counts > rules.max_separator_share * np.diff(offsets)
    )


def _is_boilerplate(
    rules: QualityRules, lines: pa.Array, word_counts: np.ndarray
) -> np.ndarray:
    is_match = np.zeros(len(lines), bool)
    if rules.boilerplate:
        short_indices = np.flatnonzero(word_counts <= rules.max_boilerplate_words)
        pattern = "|".join(map(re.escape, rules.boilerplate))
        is_match[short_indices] = pc.match_substring_regex(
            lines.take(short_indices).cast(pa.large_string()), pattern, ignore_case=True
        )
    return is_match


def _count_duplicate_lines(
    lines: pa.Array, has_word: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    codes = lines.dictionary_encode().indices.to_numpy()
    text_ids, _ = distinct_pairs(
        lengths_to_segment_ids(np.diff(offsets))[has_word], codes[has_word]
    )
    return segment_sums(has_word, offsets) - np.bincount(
        text_ids, minlength=len(offsets) - 1
    )


def _count_repeat_words(
    words: WordBatch, codes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    text_ids = words.owners()
    hashes = rolling_hashes(
        combine_hashes(text_ids.astype(np.uint64), codes.astype(np.uint64)), ngram_size
    )
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[ngram_size - 1 :])
    sorted_hashes = np.sort(hashes[starts])
    has_duplicate_hash = pc.is_in(
        hashes[starts],
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    candidates = starts[has_duplicate_hash.to_numpy(zero_copy_only=False)]

    # Compare the candidates' actual words to rule out hash collisions.
    ngram_keys = np.column_stack(
        [text_ids[candidates], codes[candidates[:, None] + np.arange(ngram_size)]]
    ).astype(np.int32)
    ngram_ids = to_binary_array(
        ngram_keys.tobytes(), np.arange(len(candidates) + 1) * 4 * (ngram_size + 1)
    ).dictionary_encode()
    ngram_ids = ngram_ids.indices.to_numpy()
    duplicate_starts = candidates[np.bincount(ngram_ids)[ngram_ids] > 1]
    span_text_ids, starts, ends = merge_spans_by_group(
        text_ids[duplicate_starts], duplicate_starts, duplicate_starts + ngram_size
    )
    return segment_sums(
        ends - starts, np.searchsorted(span_text_ids, np.arange(len(words.offsets)))
    )


def _join_lines(
    lines: pa.Array, keep_mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate each text's kept lines and strip the trailing newline."""
    kept_lines = lines.filter(keep_mask)
    lengths = pc.binary_length(lines).to_numpy() * keep_mask
    return pc.binary_slice(
        to_binary_array(kept_lines.buffers()[2], lengths_to_offsets(lengths)[offsets]),
        0,
        -1,
    )
