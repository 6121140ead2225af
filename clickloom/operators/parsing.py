"""Parse events from raw text: JSON bodies logged by collectors, and dumps of Python dict literals."""

import ast
import json
import warnings
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickloom.functions.logic import evaluate_once, make_arrow_udf
from clickloom.functions.strict_json import (
    DOCUMENT_COLUMN,
    NORMALIZED_JSON_COLUMN,
    STRICT_JSON_OPTIONS,
    canonical_event_pattern,
    variant_type_at,
    parse_normalized_json,
    with_normalized_json,
)
from clickloom.functions.unbounded_json import RawNumber, load_object
from clickloom.schema import (
    EVENT_TYPE,
    INTEGER,
    LEAVES,
    LEAF_PATHS,
    REAL,
    STRUCT_PATHS,
    TEXT,
    TEXT_LIST,
)
from clickloom.session import ship_library_with_tasks
from clickloom.sources.workspace import materialize

DUMP_PREFIX = "{'appInfo':"

_CANONICAL_EVENT = canonical_event_pattern()

# Variant types accepted for each leaf type. A JSON null is compatible with all of them.
_COMPATIBLE_TYPE_PREDICATES = {
    TEXT: "in ('VOID', 'STRING')",
    INTEGER: "in ('VOID', 'BIGINT')",
    REAL: "rlike '^(VOID|BIGINT|DOUBLE|DECIMAL)'",
    TEXT_LIST: "in ('VOID', 'ARRAY<VOID>', 'ARRAY<STRING>')",
}

# A simple dump differs from JSON only in its quotes and None: no escapes, no trailing commas, JSON-style numbers.
_SIMPLE_VALUE_PATTERN = r"""(?:'[^'"\\\x00-\x1f]*+'|None|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:e[-+]?[0-9]++)?|\[\]|\{\})"""
_SIMPLE_MEMBER_PATTERN = (
    rf"(?:'[A-Za-z]*+': |[\[{{](?![\]}}]))*+{_SIMPLE_VALUE_PATTERN}[\]}}]*+"
)
_SIMPLE_DUMP_PATTERN = rf"\A{_SIMPLE_MEMBER_PATTERN}(?:, {_SIMPLE_MEMBER_PATTERN})*+\z"
_UNQUOTED_NONE_PATTERN = r"\G((?:[^'N]++|'[^']*+')*+)None"

_JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    RawNumber: "number",
    bool: "boolean",
}


def parse_json_events(lines_df: DataFrame, column: str = "raw_text") -> DataFrame:
    """Parse each line against the event schema. Adds ``verdict``, and ``body`` where the verdict is ``ok``.

    The other verdicts are ``blank``, ``malformed`` (not exactly one JSON object), ``mistyped`` (a known key
    has the wrong JSON type) and ``no_id``. Unknown keys are ignored and missing ones are null.
    """
    verdict = (
        F.when(F.isnull(column) | ~F.col(column).rlike(r"[^ \t\n\r]"), "blank")
        .when(F.isnull("body"), "malformed")
        .when(F.col("mistyped"), "mistyped")
        .when(F.isnull(f"body.{LEAF_PATHS['event_id']}"), "no_id")
        .otherwise("ok")
    )
    validated_df = _with_typed_body(lines_df, column).withColumn("verdict", verdict)
    return validated_df.select(
        *lines_df.columns,
        "verdict",
        F.when(F.col("verdict") == "ok", F.col("body")).alias("body"),
    )


def parse_dumped_events(lines_df: DataFrame, column: str = "raw_text") -> DataFrame:
    """Parse events that were printed as Python dicts. Adds ``parsed``, and ``body`` where it is true.

    The text is only parsed, never executed. Nearly all lines are simple enough to convert to JSON in the JVM;
    only the rest, such as those with escapes, fall back to a Python UDF.
    """
    ship_library_with_tasks()
    is_simple = F.col(column).rlike(_SIMPLE_DUMP_PATTERN).eqNullSafe(True)
    converted_json = F.replace(
        F.regexp_replace(column, _UNQUOTED_NONE_PATTERN, "$1null"),
        F.lit("'"),
        F.lit('"'),
    )
    fallback_df = lines_df.filter(~is_simple).withColumn(
        "_json", make_arrow_udf(_python_literal_to_json, TEXT)(column)
    )
    json_df = (
        lines_df.filter(is_simple)
        .withColumn("_json", converted_json)
        .union(materialize(fallback_df, "unusual-dumps"))
    )
    typed_df = _with_typed_body(json_df, "_json")
    is_parsed = F.isnotnull("body") & ~F.col("mistyped")
    return typed_df.select(
        *lines_df.columns,
        is_parsed.alias("parsed"),
        F.when(is_parsed, F.col("body")).alias("body"),
    )


def _with_typed_body(lines_df: DataFrame, column: str) -> DataFrame:
    """Add ``body``, null unless the text is a single JSON object, and ``mistyped``, which flags type mismatches."""
    parsed_df = _with_fallback_document(
        with_normalized_json(lines_df, column),
        is_usual=F.col(column).rlike(_CANONICAL_EVENT),
    )
    variant_body = F.try_variant_get(DOCUMENT_COLUMN, "$", EVENT_TYPE.simpleString())
    body = F.when(
        F.col("is_usual"), F.from_json(column, EVENT_TYPE, STRICT_JSON_OPTIONS)
    ).otherwise(variant_body)
    struct_mismatches = [
        f"body.{path} is null and {variant_type_at(path)} != 'VOID'"
        for path in STRUCT_PATHS
    ]
    leaf_mismatches = [
        f"not {variant_type_at(leaf.path)} {_COMPATIBLE_TYPE_PREDICATES[leaf.data_type]}"
        for leaf in LEAVES
    ]
    is_mistyped = F.expr(
        f"exists(array({', '.join(struct_mismatches + leaf_mismatches)}), wrong -> wrong is true)"
    )
    return parsed_df.withColumn("body", evaluate_once(body)).withColumn(
        "mistyped", F.isnotnull(DOCUMENT_COLUMN) & is_mistyped
    )


def _with_fallback_document(lines_df: DataFrame, is_usual: Column) -> DataFrame:
    """Add ``is_usual``, and run the expensive parse into a variant ``document`` only where it is false."""
    flagged_df = lines_df.withColumn("is_usual", evaluate_once(is_usual))
    return parse_normalized_json(
        flagged_df.withColumn(
            "_unusual", F.when(~F.col("is_usual"), F.col(NORMALIZED_JSON_COLUMN))
        ),
        "_unusual",
    )


def _python_literal_to_json(text: str | None) -> str | None:
    """Convert a dict literal of dicts, lists, strings, numbers and ``None`` to JSON. Return ``None`` otherwise."""
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(text or "", mode="eval").body
        trailing_bytes = b"\n".join(text.encode().splitlines()[tree.end_lineno - 1 :])[
            tree.end_col_offset :
        ]
        if (
            trailing_bytes.strip()
            or not isinstance(tree, ast.Dict)
            or not all(map(_is_allowed_node, ast.walk(tree)))
        ):
            return None
        return _to_json_text(ast.literal_eval(tree))
    except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
        return None


def _is_allowed_node(node: ast.AST) -> bool:
    if isinstance(node, ast.Constant):
        return node.value is None or type(node.value) in (str, int, float)
    return isinstance(
        node, ast.Dict | ast.List | ast.Load | ast.UnaryOp | ast.UAdd | ast.USub
    )


def _to_json_text(value: Any) -> str:
    if isinstance(value, dict):
        keys = (
            json.dumps(key if isinstance(key, str) else _to_json_text(key))
            for key in value
        )
        return (
            "{"
            + ",".join(
                f"{key}:{_to_json_text(member)}"
                for key, member in zip(keys, value.values())
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    if type(value) in (int, float):
        return repr(value).replace("inf", "1e999")
    return json.dumps(value)


def profile_json_paths(lines_df: DataFrame) -> DataFrame:
    """Profile each JSON Pointer and value type: line count, first and last seen, and whether it is in the schema.

    Lines are first grouped by their inferred schema, so only one example per schema is traversed.
    """
    ship_library_with_tasks()
    deduped_df = with_normalized_json(
        lines_df.select("line_no", "received_at", "raw_text").distinct(), "raw_text"
    )
    # Canonical events without nulls all share one schema, so they form a single group without being parsed.
    is_complete = F.col("raw_text").rlike(_CANONICAL_EVENT) & ~F.col(
        "raw_text"
    ).contains("null")
    objects_df = _with_fallback_document(deduped_df, is_complete).filter(
        F.col("is_usual") | F.isnotnull(DOCUMENT_COLUMN)
    )
    # Normalization may drop keys, so any line it changed is grouped by its raw text instead.
    schema_key = F.when(
        F.col(NORMALIZED_JSON_COLUMN) == F.col("raw_text"),
        F.schema_of_variant(DOCUMENT_COLUMN),
    ).otherwise(F.col("raw_text"))
    schemas_df = objects_df.groupBy(F.sha2(schema_key, 256)).agg(
        F.any_value("raw_text").alias("example"),
        *_occurrence_aggregates(F.lit(1), "received_at", "received_at"),
    )
    extract_paths_udf = make_arrow_udf(
        _extract_json_paths,
        DataType.fromDDL("array<struct<json_path: string, json_kind: string>>"),
    )
    paths_df = schemas_df.select(
        F.inline(extract_paths_udf("example")), "line_count", "first_seen", "last_seen"
    )
    known_paths = [
        "/" + path.replace(".", "/") for path in (*STRUCT_PATHS, *LEAF_PATHS.values())
    ]
    path_stats_df = paths_df.groupBy("json_path", "json_kind").agg(
        *_occurrence_aggregates(F.col("line_count"), "first_seen", "last_seen")
    )
    return path_stats_df.withColumn("in_schema", F.col("json_path").isin(*known_paths))


def _occurrence_aggregates(
    count: Column, first_seen_col: str, last_seen_col: str
) -> list[Column]:
    return [
        F.sum(count).alias("line_count"),
        F.min(first_seen_col).alias("first_seen"),
        F.max(last_seen_col).alias("last_seen"),
    ]


def _extract_json_paths(text: str) -> list[tuple[str, str]]:
    paths, stack = [], [("", load_object(text))]
    while stack:
        parent, members = stack.pop()
        for key, value in members.items():
            pointer = f"{parent}/{key.replace('~', '~0').replace('/', '~1')}"
            paths.append(
                (
                    pointer.encode(errors="replace").decode(),
                    _JSON_KINDS.get(type(value), "null"),
                )
            )
            if isinstance(value, dict):
                stack.append((pointer, value))
    return paths
