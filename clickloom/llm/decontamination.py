"""Benchmark decontamination: find benchmark passages in training documents using one FM-index per corpus shard."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    to_binary_array,
    distinct_pairs,
    to_list_array,
    merge_spans_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)
from clickloom.llm.documents import (
    SPANS_TYPE,
    unpack_rows,
    pack_rows,
    to_utf8_bytes,
    remove_spans,
)
from clickloom.llm.fm_index import FMIndex
from clickloom.llm.tasks import SLICE_BYTES, share, with_text_results
from clickloom.llm.texts import ALPHANUMERIC_TABLE, TextBatch, WordBatch
from clickloom.sources.workspace import materialize

_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"

# Separator appended to each document in a shard's symbol sequence. Word symbols are numbered above it.
_DOCUMENT_END = 1


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases are its
    n-grams of ``window`` words, or the whole item if it is shorter. The added columns are ``n_words``, ``n_hit``
    (words covered by any phrase match), ``contaminated``, ``item_ids`` (as sorted strings), ``spans`` (merged
    byte spans of the matched words) and ``cleaned_text`` (the text with those spans removed).

    Documents are not shuffled: each task indexes its own in shards of about ``shard_bytes``. The benchmark is
    broadcast in blocks of at most ``block_bytes`` (or a single item), with one pass over the corpus per block.

    Texts without words, including nulls, have no matches and no phrases. Rows are searched independently, so document
    ids may be null or duplicated. Duplicate item ids are listed once; an item with a null id still matches but is not
    listed. An empty benchmark matches nothing. Result columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("a phrase needs at least one word")
    marked_df = docs_df.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(SPANS_TYPE),
        }
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        if block_index:
            marked_df = materialize(marked_df, "contamination")
        search_fn = partial(
            _search_shard, share(docs_df.sparkSession, _PhraseTable(items, window))
        )
        marked_df = with_text_results(
            marked_df,
            search_fn,
            _RESULT_SCHEMA,
            F.col("item_ids"),
            F.col("spans"),
            slice_bytes=shard_bytes,
        )
    return marked_df.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.col("n_hit") > 0,
            "cleaned_text": remove_spans(to_utf8_bytes(), F.col("spans")).cast(
                "string"
            ),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`mark_contamination` and return the rest unchanged.

    The whole document is dropped because the text around a quoted test item often leaks its answer.
    """
    return unpack_rows(
        mark_contamination(pack_rows(docs_df, "text"), benchmark_df, window).filter(
            "not contaminated"
        )
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the benchmark items in blocks of bounded size. At least one block is always yielded."""
    block, current_bytes = [], 0
    for item_id, text in benchmark_df.select(
        F.col("item_id").cast("string"), to_utf8_bytes()
    ).toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, bytes(text)))
        current_bytes += item_bytes
    yield block


class _PhraseTable:
    """The distinct phrases in a benchmark block, as slices of ``codes``, with an inverted index to their items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = WordBatch(
            TextBatch([text for _, text in items]), ALPHANUMERIC_TABLE, lower=True
        )
        self.codes, self.vocabulary = words.encode()

        widths = np.minimum(words.counts, window)
        phrase_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        starts = ranges(words.offsets[:-1], phrase_counts)
        item_indices = lengths_to_segment_ids(phrase_counts)
        padded_codes = np.full((len(starts), window), -1, np.int32)
        for position in range(window):
            in_bounds = widths[item_indices] > position
            padded_codes[in_bounds, position] = self.codes[starts[in_bounds] + position]
        _, first_indices, phrase_ids = np.unique(
            padded_codes, axis=0, return_index=True, return_inverse=True
        )

        self.starts = starts[first_indices]
        self.lengths = widths[item_indices[first_indices]]
        phrase_ids, self._holders = distinct_pairs(phrase_ids.ravel(), item_indices)
        self._holder_offsets = np.searchsorted(
            phrase_ids, np.arange(len(first_indices) + 1)
        )

        # Phrases with the same item set share a representative, so a passage lists its items once, not once per word.
        item_sets = to_binary_array(
            self._holders.tobytes(), self._holder_offsets * self._holders.itemsize
        )
        item_set_ids = item_sets.dictionary_encode().indices.to_numpy()
        self._stand_ins = np.unique(item_set_ids, return_index=True)[1][item_set_ids]

    def items_of(
        self, doc_indices: np.ndarray, phrase_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (document, phrase) pairs to distinct (document, item id) pairs."""
        doc_indices, phrase_ids = distinct_pairs(
            doc_indices, self._stand_ins[phrase_ids]
        )
        item_counts = (
            self._holder_offsets[phrase_ids + 1] - self._holder_offsets[phrase_ids]
        )
        item_indices = self._holders[
            ranges(self._holder_offsets[phrase_ids], item_counts)
        ]
        doc_indices, item_indices = distinct_pairs(
            np.repeat(doc_indices, item_counts), item_indices
        )
        return doc_indices, self.item_ids.take(item_indices)


def _search_shard(
    block: Callable[[], _PhraseTable],
    shard: list[bytes],
    earlier_items: pa.Array,
    earlier_spans: pa.Array,
) -> dict[str, np.ndarray | pa.Array]:
    """Search a shard for one block's phrases and merge the matches with those from earlier blocks."""
    phrases, texts = block(), TextBatch(shard)
    words = WordBatch(texts, ALPHANUMERIC_TABLE, lower=True)
    doc_indices, match_starts, phrase_ids = _find_occurrences(words, phrases)

    item_docs, item_ids = phrases.items_of(doc_indices, phrase_ids)
    item_docs = np.concatenate(
        [item_docs, lengths_to_segment_ids(earlier_items.value_lengths().to_numpy())]
    )
    item_ids = pa.concat_arrays([item_ids, earlier_items.flatten().cast(pa.string())])
    doc_order = np.argsort(item_docs)

    span_docs = lengths_to_segment_ids(earlier_spans.value_lengths().to_numpy())
    spans = earlier_spans.flatten()
    word_bounds = (
        np.searchsorted(words.starts, texts.offsets[span_docs] + bound.to_numpy())
        for bound in spans.flatten()
    )
    matches = zip(
        (doc_indices, match_starts, match_starts + phrases.lengths[phrase_ids]),
        (span_docs, *word_bounds),
    )
    doc_indices, starts, ends = merge_spans_by_group(*map(np.concatenate, matches))
    byte_bounds = [
        words.starts[starts] - texts.offsets[doc_indices],
        words.ends[ends - 1] - texts.offsets[doc_indices],
    ]
    return {
        "n_words": words.counts,
        "n_hit": segment_sums(
            ends - starts, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        ),
        "item_ids": to_list_array(
            item_docs[doc_order], len(texts), item_ids.take(doc_order)
        ),
        "spans": to_list_array(
            doc_indices,
            len(texts),
            pa.StructArray.from_arrays(byte_bounds, ["start", "end"]),
        ),
    }


def _find_occurrences(
    words: WordBatch, phrases: _PhraseTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, first word index and phrase id of every phrase match in the shard."""
    codes, vocabulary = words.encode()
    index = FMIndex(
        np.insert(codes + _DOCUMENT_END + 1, words.offsets[1:], _DOCUMENT_END)
    )

    shard_codes = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.codes]
    )
    unknown_cumsum = lengths_to_offsets(shard_codes < 0)
    candidates = np.flatnonzero(
        unknown_cumsum[phrases.starts + phrases.lengths]
        == unknown_cumsum[phrases.starts]
    )
    first_rows, counts = index.search(
        shard_codes + _DOCUMENT_END + 1,
        phrases.starts[candidates],
        phrases.lengths[candidates],
    )

    positions = index.locate(ranges(first_rows, counts))
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, side="right"
        )
        - 1
    )
    return doc_indices, positions - doc_indices, np.repeat(candidates, counts)
