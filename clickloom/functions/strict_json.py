"""Reading JSON by the letter of the standard, inside the JVM.

``from_json`` turns numbers into strings, takes single quotes and ignores what follows the first value.
Text is parsed into a variant instead, which keeps the JSON type of every value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from clickloom.functions.logic import evaluate_once, make_arrow_udf
from clickloom.functions.unbounded_json import tame
from clickloom.schema import EVENT_TYPE
from clickloom.session import ship_library_with_tasks
from clickloom.sources.workspace import materialize

DOCUMENT_COLUMN = "document"
NORMALIZED_JSON_COLUMN = "_readable"

# Stores a table and reads it back.
RowFilter = Callable[[DataFrame], DataFrame]

# Within these, a text cannot be nested too deeply for the JVM, or have too long a name or number.
_MAX_BRACKETS = 200
_MAX_PLAIN_LENGTH = 45_000
_MAX_PLAIN_DIGITS = 300

# The JVM's parser refuses a longer string, and only ``from_json`` can be told to take one.
_MAX_STRING_LENGTH = 20_000_000
STRICT_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_UNESCAPED_PATTERN = r'[^"\\\x00-\x1f]*'
_ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_SCALAR_PATTERNS = {
    "string": rf'"{_UNESCAPED_PATTERN}(?:{_ESCAPE_PATTERN}{_UNESCAPED_PATTERN})*+"',
    "long": r"-?(?:0|[1-9][0-9]{0,17}+)",
    "double": r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,30}+)?(?:[eE][-+]?[0-9]{1,2}+)?",
}


def with_parsed_json(
    rows: DataFrame, column: str, keep: RowFilter | None = None
) -> DataFrame:
    """Add ``document``: the text of ``column`` as a variant, or null unless it is exactly one JSON object."""
    return parse_normalized_json(
        with_normalized_json(rows, column, keep), NORMALIZED_JSON_COLUMN
    ).drop(NORMALIZED_JSON_COLUMN)


def with_normalized_json(
    rows: DataFrame, column: str, keep: RowFilter | None = None
) -> DataFrame:
    """Add ``_readable``: the text of ``column``, rewritten if it is valid JSON that the JVM's parser cannot take.

    That parser refuses repeated keys, very deep nesting, and very long numbers and names. This runs a job that
    picks out the few texts which may be such, has Python rewrite them, and stores them with ``keep``. No other
    row ever leaves the JVM.
    """
    text = F.col(column)
    is_huge = (F.length(text) > _MAX_PLAIN_LENGTH) | text.rlike(
        f"[0-9]{{{_MAX_PLAIN_DIGITS}}}"
    )
    # Of the refused texts, only one that a laxer parser can list the keys of may be refused for repeating a key.
    may_be_valid = is_huge | text.rlike(r'\A\s*\{\s*"') & F.isnotnull(
        F.json_object_keys(text)
    )
    is_deep = F.regexp_count(text, F.lit(r"[\[{]")) > _MAX_BRACKETS
    is_beyond = is_deep | F.isnull(F.try_parse_json(text)) & may_be_valid
    is_suspect = F.when(~text.rlike(canonical_event_pattern()), is_beyond).eqNullSafe(
        True
    )
    readable = rows.withColumn(NORMALIZED_JSON_COLUMN, text)
    suspects = rows.filter(is_suspect)
    if suspects.isEmpty():
        return readable
    ship_library_with_tasks()
    rewritten = suspects.withColumn(
        NORMALIZED_JSON_COLUMN, make_arrow_udf(tame, StringType())(text)
    )
    return readable.filter(~is_suspect).union(
        keep(rewritten) if keep else materialize(rewritten, "unusual-json")
    )


def parse_normalized_json(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`with_document`, for text that :func:`with_readable` has been over."""
    # The parser stops after one value. So the text is put in an array, followed by its own hash: that hash
    # comes out as the second element only if nothing trails the first.
    pair = F.concat(F.lit("["), column, F.lit(","), F.xxhash64(column), F.lit("]"))
    with_long_strings = F.from_json(
        F.concat(F.lit("["), pair, F.lit("]")), "array<variant>", STRICT_JSON_OPTIONS
    )
    is_long = F.octet_length(column) > _MAX_STRING_LENGTH
    sealed = F.when(is_long, F.get(with_long_strings, 0)).otherwise(
        F.try_parse_json(pair)
    )
    is_whole = F.try_variant_get("_sealed", "$[1]", "bigint") == F.xxhash64(column)
    is_object = F.col(column).rlike(r"\A[ \t\n\r]*\{")
    document = F.when(is_whole & is_object, F.variant_get("_sealed", "$[0]", "variant"))
    return (
        rows.withColumn("_sealed", sealed)
        .withColumn(DOCUMENT_COLUMN, evaluate_once(document))
        .drop("_sealed")
    )


def canonical_event_pattern() -> str:
    """A regular expression for a whole event as senders write it."""
    return rf"\A(?!null){canonical_pattern(EVENT_TYPE)}\z"


def canonical_pattern(data_type: DataType) -> str:
    """A regular expression for JSON that surely fits a type: every key in order, with a fitting value or null.

    ``from_json`` reads such text correctly, and faster than a check by way of a variant.
    """
    if isinstance(data_type, StructType):
        members = ", ?".join(
            f'"{field.name}": ?{canonical_pattern(field.dataType)}'
            for field in data_type
        )
        return rf"(?:\{{{members}\}}|null)"
    if isinstance(data_type, ArrayType):
        element = canonical_pattern(data_type.elementType)
        return rf"(?:\[(?:{element}(?:, ?{element})*+)?\]|null)"
    return f"(?:{_SCALAR_PATTERNS[data_type.typeName()]}|null)"


def variant_at(path: str) -> str:
    """SQL for the variant at a dotted path of ``document``; null where a key is missing."""
    return f"variant_get({DOCUMENT_COLUMN}, '$.{path}')"


def variant_type_at(path: str) -> str:
    """SQL for the type of that value, such as ``STRING``, ``BIGINT`` or, for a JSON null, ``VOID``."""
    return f"schema_of_variant({variant_at(path)})"


def text_at(path: str) -> Column:
    """The value at a dotted path of ``document`` if it is a JSON string, else null."""
    return F.expr(
        f"if({variant_type_at(path)} = 'STRING', string({variant_at(path)}), null)"
    )
