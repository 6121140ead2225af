"""Helpers to quote identifiers and literals in SQL expression strings.

Expressions that cover a whole event are written as SQL strings. Spark parses a string in a single call, whereas
building the same expression from ``Column`` objects takes thousands of JVM calls.
"""

from collections.abc import Iterable

# The dollar sign is escaped because Spark substitutes ${variables} even inside string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(*keys: str) -> str:
    """Quote a column name or nested field path. The keys may contain any characters."""
    return ".".join("`" + key.replace("`", "``") + "`" for key in keys)


def literal(value: str | int | float | bool) -> str:
    """Format a value as a SQL literal. Floats are cast to double."""
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot write {value!r} as a SQL constant")


def format_literals(values: Iterable[str | int | float | bool]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
