"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from clickloom.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    doc twin row results spans n_words kept score fingerprint size draw origin copies high low line key batch
    n_dropped item_ids digest original payload label ticket data start cell others bucket threshold n_tokens
""".split()

_SYLLABLES = "ka lo mi ne su ta ri do va pe ön ça zu bi ef gu".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(seed, words=60, line_words=20):
    """Generate deterministic text from random pseudo-words, with each line ending in a period."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (
        tokens[start : start + line_words] for start in range(0, words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_texts():
    """Return null, empty, blank, repetitive, very long and multi-byte texts, plus duplicates and shared passages."""
    passage = prose("passage", 70)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c \n",
        "word",
        "Two words",
        "a" * 700,
        "ab cd " * 90,
        "\x00 nul\x1f  no-break  ÉCOLE école İ 😀 漢字。 <s> ▁ " * 9,
        prose("long", 30_000),
        "\n".join([prose("line", 12)] * 6),
        *(prose(i) for i in range(12)),
        *[prose(3)] * 3,
        prose(4).upper(),
        *(
            f"{prose(f'before {i}', 25)}\n{passage}\n{prose(f'after {i}', 25)}"
            for i in range(14)
        ),
    ]


def make_edge_case_rows():
    """Return ``(doc_id, text)`` pairs: edge-case texts, duplicate rows, conflicting texts for one id, and null ids."""
    rows = [(7 * i - 20, text) for i, text in enumerate(make_edge_case_texts())]
    extra_rows = [
        (rows[11][0], prose("twin")),
        (None, prose(5)),
        (None, prose("nameless")),
        (None, None),
    ]
    return rows + [rows[0], rows[12], rows[12], rows[-1]] + extra_rows


def documents(spark, rows, clashing=False):
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` pairs. Other columns include nulls."""
    sources = ["web", "web", "books", None, "Émile", "code"]
    full_rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 6], text and len(text) or None)
        for doc_id, text in rows
    ]
    df = create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)
    return df.selectExpr(
        "*", *(f"'mine' as {name}" for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def read_table_rows(data_dir, table="documents"):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def query(data_dir, sql):
    """Run SQL in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, f'{name}.parquet')}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
