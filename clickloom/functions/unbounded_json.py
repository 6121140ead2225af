"""Fallback parser for rare, valid JSON that exceeds the JVM parser's limits on depth, number length or key length."""

import json
import re
from json.decoder import scanstring
from typing import Any

# Limits on the JSON passed to the JVM parser. No event field is nested this deeply or has a key or number this long.
_MAX_DEPTH = 16
_MAX_CHARACTERS = 500

_TOKEN_PATTERN = re.compile(
    r'[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null|[\[\]{}:,"]|\Z)'
)
_CONSTANTS = {"true": True, "false": False, "null": None}


class RawNumber(str):
    """A JSON number stored as its original source text."""


def load_object(text: str) -> dict[str, Any] | None:
    """Parse a JSON object, or return None for any other input. Duplicate keys keep their last value."""
    try:
        value = _parse_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def tame(text: str) -> str | None:
    """Normalize a JSON object to fit the JVM parser's limits, preserving event data. Return None for other input."""
    parsed = load_object(text)
    return None if parsed is None else _serialize_json(parsed, _MAX_DEPTH)


def _parse_json(text: str) -> Any:
    """Parse JSON iteratively, using a stack of open containers instead of recursion."""
    position = 0

    def next_token(*expected: str) -> str:
        nonlocal position
        match = _TOKEN_PATTERN.match(text, position)
        if not match or expected and match[1] not in expected:
            raise ValueError(f"unexpected text at {position}")
        position = match.end()
        return match[1]

    stack: list[Any] = [[]]
    token = next_token()
    while True:
        if isinstance(stack[-1], dict):
            if token != '"':
                raise ValueError(f"a name is missing at {position}")
            key, position = scanstring(text, position)
            next_token(":")
            token = next_token()
        if token == '"':
            value, position = scanstring(text, position)
        elif token in ("", "]", "}", ":", ","):
            raise ValueError(f"a value is missing at {position}")
        else:
            value = (
                {}
                if token == "{"
                else [] if token == "[" else _CONSTANTS.get(token, RawNumber(token))
            )
        if isinstance(stack[-1], dict):
            stack[-1][key] = value
        else:
            stack[-1].append(value)

        token = next_token()
        if isinstance(value, dict | list):
            stack.append(value)
            if token != _closing_bracket(value):
                continue
        while len(stack) > 1 and token == _closing_bracket(stack[-1]):
            stack.pop()
            token = next_token()
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError(f"unexpected text at {position}")
        if not token:
            return stack[0][0]
        token = next_token()


def _closing_bracket(container: dict | list) -> str:
    return "}" if isinstance(container, dict) else "]"


def _serialize_json(value: Any, max_depth: int) -> str:
    if isinstance(value, dict):
        keys = [key for key in value if max_depth and len(key) <= _MAX_CHARACTERS]
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json(value[key], max_depth - 1)}"
                for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "["
            + ",".join(
                _serialize_json(element, max_depth - 1)
                for element in value
                if max_depth
            )
            + "]"
        )
    if isinstance(value, RawNumber):
        return (
            value
            if len(value) <= _MAX_CHARACTERS
            else repr(float(value)).replace("inf", "1e999")
        )
    return json.dumps(value)
