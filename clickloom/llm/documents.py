"""Shared helpers to build document keys, read text and join results back to documents. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite document key: the id, plus a text hash that distinguishes documents with duplicate or null ids.
DOC_KEY = ("doc", "twin")
NULL_ID_SENTINEL = 2**63 - 1

# Sorted, disjoint spans of a text's UTF-8 bytes. Offsets are zero-based and the end is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def key_columns(table_alias: str = "") -> list[Column]:
    """Return the two document key columns, qualified by ``table_alias`` if given."""
    prefix = f"{table_alias}." if table_alias else ""
    doc_id = F.coalesce(F.col(f"{prefix}doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64(f"{prefix}text").alias("twin")]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the text as valid UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), func)[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``data``."""

    def concat_remaining(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "").cast("binary")

    return bind_once(data, concat_remaining)


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join result columns onto ``docs_df``. ``results_df`` must have at most one row per document key."""
    result_columns = [name for name in results_df.columns if name not in DOC_KEY]
    join_condition = [
        key == F.col(f"results.{name}")
        for key, name in zip(key_columns("docs"), DOC_KEY)
    ]
    joined_df = (
        docs_df.drop(*result_columns)
        .alias("docs")
        .join(results_df.alias("results"), join_condition, how)
    )
    return joined_df.select("docs.*", *(f"results.{name}" for name in result_columns))


def pack_rows(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack each full row into a ``row`` struct, so result columns cannot overwrite it."""
    return docs_df.select(*columns, F.struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, text: str | None = None) -> DataFrame:
    """Restore the rows packed by :func:`pack_rows`, taking their text from the column named by ``text`` if given."""
    row = F.col("row").withField("text", F.col(text)) if text else F.col("row")
    return packed_df.select(row.alias("row")).select("row.*")
