"""Tests that the whole-token fast path returns the same counts as the reference tokenizer."""

import json
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from clickloom.llm.jobs import token_counts
from clickloom.llm.token_counts import (
    HuggingFaceBackend,
    WholeTokenCounter,
    with_token_counts,
)
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows
from tests.support import collect_rows

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "▁",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "the",
    "ing",
    "é",
    "😀",
    "\x00",
    "12",
]
JSON_TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
JSON_EDGE_CASE_FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|end",
    "</w>",
    "'s",
    "ÿ",
    "İ",
    "Σ",
]


@pytest.fixture(scope="module")
def counter():
    return WholeTokenCounter.load(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module", params=JSON_TOKENIZER_FILES)
def json_counters(request):
    """Return the fast-path counter and a Hugging Face reference count function for a tokenizer file."""
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return WholeTokenCounter.load(request.param), lambda text: len(
        hf_tokenizer.encode(text, add_special_tokens=False)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_sentencepiece(counter, tokenizer, texts):
    assert counter.count([text.encode() for text in texts]).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_whole_tokens_include_only_pieces_reachable_by_merges(counter):
    whole_tokens = set(counter.whole_tokens.to_pylist())
    assert {b" the", b"ing", b"    "} <= whole_tokens
    assert not {b"<s>", b"<unk>", b"<0x41>"} & whole_tokens


def test_edge_case_rows_match_sentencepiece(spark, counter, tokenizer):
    result = collect_rows(
        with_token_counts(
            documents(spark, make_edge_case_rows(), clashing=True), counter
        )
    )
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            len(tokenizer.encode(text)),
        )


def test_invalid_utf8_counts_as_replacement_character(spark, counter, tokenizer):
    # The byte sequence is intentionally invalid UTF-8.
    [row] = (
        with_token_counts(spark.sql("select string(x'61ff62') as text"), counter)
        .select("n_tokens")
        .collect()
    )
    assert row.n_tokens == len(tokenizer.encode("a�b"))


def test_empty_input_returns_no_rows(spark, counter):
    assert with_token_counts(documents(spark, []), counter).collect() == []


def test_stored_corpus_matches_sentencepiece(spark, data_dir, tokenizer):
    expected = {
        row["doc_id"]: len(tokenizer.encode(row["text"]))
        for row in read_table_rows(data_dir)
    }
    result = collect_rows(token_counts(spark, data_dir))
    assert {row["doc_id"]: row["n_tokens"] for row in result} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 4096) for row in result)


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(JSON_EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_json_tokenizer(json_counters, texts):
    counter, reference_count = json_counters
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(reference_count, texts)
    )


def test_edge_case_rows_match_json_tokenizer(spark, json_counters):
    counter, reference_count = json_counters
    result = collect_rows(
        with_token_counts(
            documents(spark, make_edge_case_rows(), clashing=True), counter
        )
    )
    assert len(result) == len(make_edge_case_rows())
    assert [row["n_tokens"] for row in result] == [
        reference_count(row["text"] or "") for row in result
    ]


def test_token_unreachable_by_merges_is_not_a_whole_token():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer_json = (
        Tokenizer(BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
        .to_str()
        .encode()
    )
    assert WholeTokenCounter(HuggingFaceBackend(tokenizer_json)).count(
        [b"abc", b"ab", b""]
    ).tolist() == [2, 1, 0]


def test_rejects_unsupported_tokenizers():
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], JSON_TOKENIZER_FILES[0]).read_bytes()
    )
    unsupported_overrides = [
        {"added_tokens": [spec["added_tokens"][0] | {"lstrip": True}]},
        {"model": spec["model"] | {"dropout": 0.1}},
        {
            "pre_tokenizer": {
                "type": "Metaspace",
                "replacement": "▁",
                "prepend_scheme": "first",
            }
        },
    ]
    for override in unsupported_overrides:
        with pytest.raises(ValueError, match="this tokenizer"):
            HuggingFaceBackend(json.dumps(spec | override).encode())
    with pytest.raises(ValueError, match="must end in"):
        WholeTokenCounter.load("byte_bpe_50k.tiktoken")
