"""Convert between flat rows, nested events and JSON strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from clickloom.functions.logic import describe_missing_columns
from clickloom.functions.nesting import (
    leaf,
    leaf_path,
    build_nested_struct,
    null_structs,
    to_wire_json,
)
from clickloom.functions.quoting import identifier, literal
from clickloom.schema import LEAF_PATHS, START_LEAVES, STOP_LEAVES
from clickloom.sources.tables import FLAT_COLUMNS
from clickloom.vocabulary import INTERACTION_TYPE, RECIPES, USER_LABEL_SQL, USER_PREFIX

# IDs are too short to be unique on their own, so events are identified by this composite key.
IDENTITY_KEYS = ("user_no", "session_id", "event_id")


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if a column in ``expected_types`` is missing or has a different type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("; ".join(errors))


def nest_columns(
    df: DataFrame, exprs_by_path: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and a ``body`` struct built from a mapping of paths to columns or SQL expressions."""
    return df.select(*keep, build_nested_struct(exprs_by_path).alias("body"))


def get_flat_mapping() -> dict[str, str]:
    """Map each leaf path of the wire format to its source column or SQL expression in a flat row."""
    derived_exprs = {
        **dict.fromkeys(START_LEAVES, "start_time"),
        **dict.fromkeys(STOP_LEAVES, "stop_time"),
        "gh_type": literal(INTERACTION_TYPE),
        "user_label": USER_LABEL_SQL,
    }
    return {path: derived_exprs.get(name, name) for name, path in LEAF_PATHS.items()}


def nest_flat_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate the schema of flat rows and convert them to nested events."""
    require_columns(df, FLAT_COLUMNS)
    return nest_columns(df, get_flat_mapping(), keep)


def split_by_identity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows with all identity keys and invalid rows, whose ``reason`` lists the missing keys."""
    invalid_df = df.filter(" or ".join(f"{name} is null" for name in IDENTITY_KEYS))
    return filter_not_null(df, *IDENTITY_KEYS), invalid_df.withColumn(
        "reason", describe_missing_columns(IDENTITY_KEYS)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(
        " and ".join(f"{identifier(name)} is not null" for name in columns)
    )


def select_paths(
    events: DataFrame, paths: Mapping[str, str] = LEAF_PATHS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then one column per name in ``paths``, extracted from its dotted path in ``body``."""
    body_type = events.schema["body"].dataType
    unknown_paths = [path for path in paths.values() if not _has_path(body_type, path)]
    if unknown_paths:
        raise ValueError(f"unknown paths: {unknown_paths}")
    select_exprs = (
        f"{identifier('body', *path.split('.'))} as {identifier(name)}"
        for name, path in paths.items()
    )
    return events.selectExpr(*map(identifier, keep), *select_exprs)


def flatten_lossless(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, all leaves, and ``null_structs`` to distinguish null structs from structs of nulls."""
    flat_df = select_paths(
        events.withColumn("null_structs", null_structs()), keep=[*keep, "null_structs"]
    )
    return flat_df.selectExpr(*map(identifier, [*keep, *LEAF_PATHS, "null_structs"]))


def fields(events: DataFrame, *field_names: str) -> DataFrame:
    """Select leaf fields and top-level columns by name. Column pruning ensures that only these are read."""
    return events.selectExpr(
        *(
            f"{leaf_path(name)} as {name}" if name in LEAF_PATHS else name
            for name in field_names
        )
    )


def select_distinct_fields(events: DataFrame, *field_names: str) -> DataFrame:
    """Select ``event_no`` and the given :func:`fields`, dropping duplicate rows."""
    return fields(events, "event_no", *field_names).distinct()


def encode_json(events: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``event_id`` and ``json_text``, the event serialized in the wire format."""
    return events.withColumns(
        {"event_id": leaf("event_id"), "json_text": to_wire_json("body")}
    ).drop("body")


def adapt_foreign_events(df: DataFrame) -> DataFrame:
    """Map external rows with ``event_id``, ``ts``, ``user_id`` and ``event_type`` columns to the event schema.

    The result has a partial ``body`` and the original event ID as ``source_id``. User IDs are 0-based in the
    source and 1-based in the wire format.
    """
    id_format = RECIPES["event_id"]
    padded_hex = (
        f"lpad(hex(event_id), greatest(length(hex(event_id)), {id_format.digits}), '0')"
    )
    leaf_exprs = {
        "event_id": f"concat({literal(id_format.prefix)}, lower({padded_hex}))",
        "event_type": "event_type",
        "gh_type": literal(INTERACTION_TYPE),
        "screen_start_time": "unix_seconds(ts)",
        "user_label": f"concat({literal(USER_PREFIX)}, cast(user_id as decimal(20, 0)) + 1)",
    }
    source_df = df.selectExpr("*", "event_id as source_id")
    return nest_columns(
        source_df,
        {LEAF_PATHS[name]: expr for name, expr in leaf_exprs.items()},
        keep=["source_id"],
    )


def _has_path(data_type: DataType, path: str) -> bool:
    for field_name in path.split("."):
        if not isinstance(data_type, StructType) or field_name not in data_type.names:
            return False
        data_type = data_type[field_name].dataType
    return True
