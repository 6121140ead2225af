"""Fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_texts, prose


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write corpus tables with unique ids and edge-case texts, and return their directory."""
    texts = make_edge_case_texts()
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids = list(range(len(texts)))
    benchmark_texts = [
        prose("passage", 70)[40:200],
        prose(3),
        "two, WORDS",
        None,
        "...",
        "cd ab cd",
        *map(prose, range(5, 11)),
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [[None, "en"][doc_id % 2] for doc_id in ids],
            "source": [["web", None, "books"][doc_id % 3] for doc_id in ids],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "pages": {
            "page_id": ids,
            "url": [f"https://example.com/{page_id}" for page_id in ids],
            "html": texts,
        },
        "benchmark": {"item_id": range(len(benchmark_texts)), "text": benchmark_texts},
        "labels": {
            "doc_id": ids[:30],
            "quality": [0, 1, None] * 10,
            "toxic": [1, 0, 0, None, 0] * 6,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
