"""Exact token counting that runs a tokenizer's merge step only on the words that need it."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickloom.llm.arrays import to_binary_array, lengths_to_offsets, segment_sums
from clickloom.llm.documents import to_utf8_bytes
from clickloom.llm.tasks import with_text_results

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Concatenated protobuf messages are merged. This is a normalizer_spec with an empty precompiled_charsmap and with
# add_dummy_prefix and remove_extra_whitespaces off, so appending it to a model disables normalization.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Sentinel pre-token for any added token. It cannot collide with text, since this byte never occurs in UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"

# Each distinct word is merged once per slice, so slices larger than the default reduce repeated work.
_SLICE_BYTES = 8 << 20


class TokenizerBackend(Protocol):
    """A tokenizer exposed as two steps: pre-tokenization, and subword merging within each pre-token."""

    def strings(self) -> list[str]:
        """Return every vocabulary token as it would appear in a pre-token."""

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and each text's start offset. The final offset is the total count."""

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens that each pre-token encodes to."""


class SentencePieceBackend:
    """Backend for SentencePiece models in which no piece contains a space after a non-space character.

    In such a model no token crosses the start of a run of spaces, so normalized text can be split there into
    pre-tokens that are encoded independently. Other models are rejected. Control token strings count as plain text.
    """

    def __init__(self, model: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._merger = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        pieces = self.strings()
        if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "this model's tokens can span several words, so words cannot be counted alone"
            )

    def strings(self) -> list[str]:
        """Return every piece, with space markers replaced by plain spaces."""
        return [
            piece.replace(_SPACE_MARKER, " ")
            for piece in self._merger.id_to_piece([*range(len(self._merger))])
        ]

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Normalize the texts and split them before each run of spaces."""
        normalized = [
            self._normalizer.normalize(text.decode())
            .replace(_SPACE_MARKER, " ")
            .encode()
            for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Count the tokens in each pre-token without normalizing it again."""
        return [*map(len, self._merger.encode(pre_tokens, num_threads=1))]


class HuggingFaceBackend:
    """Backend for Hugging Face ``tokenizers`` files, using the file's own normalizer and pre-tokenizer.

    An added token's string counts as one token, as it does in the library. Tokenizers whose count for a pre-token
    is nondeterministic or context-dependent are rejected.
    """

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        added_tokens = spec["added_tokens"]
        unsupported_flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if spec["normalizer"] else []),
        ]
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "this tokenizer's added tokens are not found by their strings alone"
            )
        if spec["model"].get("dropout") or "Metaspace" in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError(
                "this tokenizer does not encode a word alike wherever it stands"
            )
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def strings(self) -> list[str]:
        """Return every token in the model's vocabulary, with any end-of-word suffix removed."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        return sorted(
            {
                token.removesuffix(suffix)
                for token in self._tokenizer.get_vocab(with_added_tokens=False)
            }
        )

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split on added tokens, then normalize and pre-tokenize the segments between them."""
        pre_tokens_per_text = [[*self._pre_tokens(text.decode())] for text in texts]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens_per_text), np.int64)
        )
        return (
            pa.array(chain.from_iterable(pre_tokens_per_text), pa.large_binary()),
            offsets,
        )

    def merge(self, pre_tokens: list[str]) -> list[int]:
        """Count the tokens in each pre-token by running only the subword model."""
        return [*map(len, map(self._tokenizer.model.tokenize, pre_tokens))]

    def _pre_tokens(self, text: str) -> Iterator[bytes]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        segments = self._added.split(text)
        yield from [_ADDED_TOKEN_MARKER] * (len(segments) - 1)
        for segment in filter(None, segments):
            normalized = (
                segment if normalizer is None else normalizer.normalize_str(segment)
            )
            if pre_tokenizer is None:
                yield normalized.encode()
            else:
                yield from (
                    word.encode()
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


_BACKENDS_BY_EXTENSION = {".model": SentencePieceBackend, ".json": HuggingFaceBackend}


class WholeTokenCounter:
    """Counts tokens exactly as the tokenizer does, while skipping the merge step for most pre-tokens.

    Each vocabulary string is encoded up front to verify that it really merges into a single token. A pre-token
    that matches one of these ``whole_tokens`` counts as 1, and only the rest go through the merge step.
    """

    def __init__(self, backend: TokenizerBackend):
        self._vocabulary = backend
        vocabulary = backend.strings()
        whole_tokens = [
            token.encode()
            for token, n_tokens in zip(vocabulary, backend.merge(vocabulary))
            if n_tokens == 1
        ]
        self.whole_tokens = pa.array(
            [*whole_tokens, _ADDED_TOKEN_MARKER], pa.large_binary()
        )

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "WholeTokenCounter":
        """Load a ``.model`` or ``.json`` file, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _BACKENDS_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file must end in {' or '.join(_BACKENDS_BY_EXTENSION)}"
            )
        return cls(_BACKENDS_BY_EXTENSION[path.suffix](path.read_bytes()))

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each UTF-8 text, without BOS/EOS tokens, truncation or padding."""
        pre_tokens, offsets = self._vocabulary.cut(texts)
        encoded = pre_tokens.dictionary_encode()
        needs_merge = ~pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(needs_merge), np.int64)
        if needs_merge.any():
            unmatched = (
                encoded.dictionary.filter(needs_merge)
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            counts[needs_merge] = self._vocabulary.merge(unmatched.tolist())
        return segment_sums(counts[encoded.indices.to_numpy()], offsets)


def with_token_counts(docs: DataFrame, counter: WholeTokenCounter) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, without truncation.

    Special token strings in a text follow the tokenizer library's default handling. A null or empty text has zero
    tokens. Rows are counted independently, so ids may be null or duplicated. Existing columns with the output
    names are replaced, and empty input produces empty output.
    """
    sized_df = docs.withColumn("n_bytes", F.length(to_utf8_bytes()).cast("long"))
    return with_text_results(
        sized_df,
        partial(_count_tokens, counter),
        "n_tokens long",
        slice_bytes=_SLICE_BYTES,
    )


def _count_tokens(
    counter: WholeTokenCounter, texts: list[bytes]
) -> dict[str, np.ndarray]:
    return {"n_tokens": counter.count(texts)}
