"""Helpers to build, read and serialize the nested ``body`` column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.quoting import literal
from clickloom.schema import EVENT_TYPE, LEAF_PATHS, STRUCT_PATHS, build_path_tree


def build_nested_struct(exprs_by_path: Mapping[str, str]) -> Column:
    """Build a nested struct from dotted paths mapped to columns or SQL expressions. Its structs are never null."""

    def build_sql(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        fields_sql = ", ".join(
            f"{literal(key)}, {build_sql(child)}" for key, child in node.items()
        )
        return f"named_struct({fields_sql})"

    return F.expr(build_sql(build_path_tree(exprs_by_path)))


def leaf(name: str) -> Column:
    """Return the leaf field of ``body`` for a flattened column name. It is null if any parent struct is null."""
    return F.col(leaf_path(name))


def leaf_path(name: str) -> str:
    """Return the SQL path of the leaf field of ``body`` for a flattened column name."""
    return f"body.{LEAF_PATHS[name]}"


def replace_leaves(
    exprs_by_name: Mapping[str, str], create_structs: bool = False
) -> Column:
    """Return ``body`` with the given leaf fields replaced by SQL expressions.

    A null parent struct stays null unless ``create_structs`` is set. The struct is rebuilt in a single expression
    because chaining ``withField`` calls on deep paths makes the expression grow exponentially.
    """

    def build_sql(path: str, data_type: StructType, updates: dict | str | None) -> str:
        if not isinstance(updates, dict):
            return updates or path
        fields_sql = ", ".join(
            f"'{field.name}', {build_sql(f'{path}.{field.name}', field.dataType, updates.get(field.name))}"
            for field in data_type
        )
        return (
            f"named_struct({fields_sql})"
            if create_structs
            else f"if({path} is null, null, named_struct({fields_sql}))"
        )

    return F.expr(
        build_sql(
            "body",
            EVENT_TYPE,
            build_path_tree(
                {LEAF_PATHS[name]: expr for name, expr in exprs_by_name.items()}
            ),
        )
    )


def null_structs() -> Column:
    """Return the paths of the outermost null structs in ``body``, which flattening would otherwise lose."""
    null_path_exprs = []
    for path in STRUCT_PATHS:
        parent = f"body.{path}".rpartition(".")[0]
        null_path_exprs.append(
            f"if({parent} is not null and body.{path} is null, '{path}', '')"
        )
    return F.expr(
        f"if(body is null, null, array_remove(array({', '.join(null_path_exprs)}), ''))"
    )


def to_wire_json(value: Column | str) -> Column:
    """Serialize a column to single-line JSON, keeping null fields because collectors expect them."""
    return F.to_json(value, {"ignoreNullFields": "false"})
