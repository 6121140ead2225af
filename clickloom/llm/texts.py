"""Batches of texts and their words, backed by a single UTF-8 buffer for vectorized processing inside a task."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mask_to_spans,
)

# Lookup tables marking which byte values are part of a word. The first matches everything except ASCII
# whitespace; the second matches ASCII letters and digits plus all non-ASCII bytes.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class TextBatch:
    """Texts concatenated in ``data``, each terminated by a newline. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([*texts, b""])
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1


class WordBatch:
    """A batch of texts tokenized into words.

    ``starts`` and ``ends`` are byte offsets into the batch's buffer. Text ``i`` contains the words from
    ``offsets[i]`` up to ``offsets[i + 1]``. If ``lower`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: TextBatch, word_byte_table: bytes, lower: bool = False):
        self.data = np.frombuffer(texts.data.lower() if lower else texts.data, np.uint8)
        self.in_word = np.frombuffer(texts.data.translate(word_byte_table), bool)
        self.starts, self.ends = mask_to_spans(self.in_word)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the vocabulary of distinct words."""
        encoded = to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the offset of each word in it."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )
