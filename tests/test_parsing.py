"""Test event parsing against pure-Python reference implementations. All malformed input is synthetic."""

import ast
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from clickloom.functions.strict_json import text_at, with_parsed_json
from clickloom.functions.unbounded_json import tame
from clickloom.operators.parsing import (
    profile_json_paths,
    parse_dumped_events,
    parse_json_events,
)
from clickloom.plans import shaping
from clickloom.schema import EVENT_TYPE
from tests.builders import (
    EDGE_CASE_TEXTS,
    at,
    body,
    flatten_body,
    frame,
    get_value_at_path,
)
from tests.support import assert_same_rows, query, collect_rows

EVENT_ID_FRAGMENT = '"eventInformation": {"eventId": "x"}'

# Object members that are valid JSON but exceed the JVM parser's limits.
DEEPLY_NESTED_ARRAYS = '"unknown": ' + "[" * 20_000 + "]" * 20_000
DEEPLY_NESTED_OBJECTS = '"k": ' + '{"k":' * 1_100 + "1" + "}" * 1_100
LONG_NUMBER = '"unknown": ' + "9" * 5_001
LONG_FIELD_NAME = f'"{"n" * 50_001}": null'


def matches_data_type(value, data_type):
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return type(value) is dict and all(
            matches_data_type(value.get(field.name), field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return type(value) is list and all(
            matches_data_type(element, data_type.elementType) for element in value
        )
    if data_type == LongType():
        return type(value) is int and -(2**63) <= value < 2**63
    return type(value) in {StringType(): [str], DoubleType(): [int, float]}[data_type]


def is_plain(value):
    if type(value) is dict:
        return all(map(is_plain, [*value, *value.values()]))
    return (
        all(map(is_plain, value))
        if type(value) is list
        else type(value) in (str, int, float, type(None))
    )


def refuse(constant):
    raise ValueError(constant)


def reference_parse_json(text):
    if text is None or not text.strip(" \t\r\n"):
        return {"verdict": "blank"} | flatten_body(None)
    try:
        parsed = json.loads(text, parse_constant=refuse)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return {"verdict": "malformed"} | flatten_body(None)
    if not matches_data_type(parsed, EVENT_TYPE):
        return {"verdict": "mistyped"} | flatten_body(None)
    if get_value_at_path(parsed, "eventInformation.eventId") is None:
        return {"verdict": "no_id"} | flatten_body(None)
    return {"verdict": "ok"} | flatten_body(parsed)


def reference_parse_dump(text):
    try:
        parsed = ast.literal_eval(text)
    except (SyntaxError, ValueError, TypeError):
        parsed = None
    is_event = (
        type(parsed) is dict
        and text.rstrip().endswith("}")
        and is_plain(parsed)
        and matches_data_type(parsed, EVENT_TYPE)
    )
    return {"parsed": is_event} | flatten_body(parsed if is_event else None)


def make_collector_lines_df(spark, texts):
    rows = [
        {"line_no": line_no, "received_at": at(line_no), "raw_text": text}
        for line_no, text in enumerate(texts)
    ]
    return frame(spark, "collector_lines", rows)


def generate_mutations(text, fragments, count):
    rng = random.Random(3)
    offsets = (rng.randrange(len(text)) for _ in range(count))
    return [
        text[:offset]
        + rng.choice(fragments)
        + text[offset + rng.choice([0, 0, 1, 2, 9]) :]
        for offset in offsets
    ]


def test_import_event_lines_matches_reference(spark, large_data_dir):
    lines = query(
        large_data_dir, "SELECT DISTINCT line_no, raw_text FROM collector_lines"
    )
    expected = [
        {"line_no": line["line_no"]} | reference_parse_json(line["raw_text"])
        for line in lines
    ]
    assert {row["verdict"] for row in expected} == {
        "blank",
        "malformed",
        "mistyped",
        "no_id",
        "ok",
    }
    assert_same_rows(
        collect_rows(shaping.import_event_lines(spark, large_data_dir)), expected
    )


def test_parse_console_dump_matches_reference(spark, large_data_dir):
    lines = query(
        large_data_dir,
        "SELECT DISTINCT * FROM console_lines WHERE starts_with(raw_text, '{''appInfo'':')",
    )
    expected = [
        {"line_no": line["line_no"], "run_id": line["run_id"]}
        | reference_parse_dump(line["raw_text"])
        for line in lines
    ]
    assert {row["parsed"] for row in expected} == {True, False}
    assert_same_rows(
        collect_rows(shaping.parse_console_dump(spark, large_data_dir)), expected
    )


def test_json_parsing_matches_reference_on_edge_cases(spark):
    valid_json = f"{{{EVENT_ID_FRAGMENT}}}"
    values = [
        "1",
        "-0",
        "1.0",
        "1e2",
        '"1"',
        "true",
        "null",
        "[]",
        "{}",
        "NaN",
        "01",
        "1.",
        "+1",
    ]
    values += ["0.1234567890123456789"]
    values += [
        str(2**63),
        str(-(2**63)),
        '""',
        '["a", null]',
        '["a", 1]',
        '[["a"]]',
        "[null]",
        '"\\x41"',
        '"a\tb"',
    ]
    templates = [
        '"user": %s',
        '"appInfo": %s',
        '"payload": {"tags": %s}',
        '"unknown": %s',
        '"User": %s',
    ]
    templates += [
        '"payload": {"metadata": {"size": %s}}',
        '"payload": {"metadata": {"rating": %s}}',
    ]
    templates += [
        '"payload": {"metadata": {"geo": %s}}',
        '"user": %s, "user": "last"',
        '"payload": {}, "payload": %s',
    ]
    texts = [
        f"{{{EVENT_ID_FRAGMENT}, {template % value}}}"
        for template in templates
        for value in values
    ]
    texts += [
        prefix + valid_json + suffix
        for prefix in ("", " \r\n", "\ufeff", "\f", "[")
        for suffix in ("", "\t", "]", ",1")
    ]
    texts += [None, "", "\n", "\xa0", "null", "{}"]
    texts += [
        valid_json * 2,
        f"{valid_json},{valid_json}",
        valid_json + ",0]",
        valid_json.replace('"', "'"),
    ]
    texts += [
        json.dumps(body(title=text), ensure_ascii=escape)
        for text in EDGE_CASE_TEXTS
        for escape in (True, False)
    ]
    texts += generate_mutations(
        json.dumps(body()),
        ["", '"', "\\", ",", "}", "{", "]", ":", "0", "e", ".", "-", "null"],
        1500,
    )
    for row in collect_rows(parse_json_events(make_collector_lines_df(spark, texts))):
        assert {"verdict": row["verdict"]} | flatten_body(
            row["body"]
        ) == reference_parse_json(row["raw_text"]), row["raw_text"]


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_python_literal_parsing_matches_reference_on_edge_cases(spark):
    values = [
        "None",
        "1",
        "-1",
        "1e-07",
        "1_0",
        "0x1f",
        "+1",
        "01",
        "True",
        "true",
        "null",
        "(1,)",
        "{1}",
    ]
    values += [
        "'None'",
        '"it\'s"',
        r"'\x07\u2028\U0001f600\101\a\N{BULLET}\q'",
        "'a' 'b'",
        "['a', None,]",
        "NoneNone",
    ]
    values += [
        r"'\/'",
        "'a\tb'",
        "'a\nb'",
        "'true'",
        "[None, 'None', None]",
        "'''a'''",
        "1e999",
        "b'x'",
        "1j",
    ]
    templates = [
        "'user': %s",
        "'unknown': %s",
        "'payload': {'tags': %s}",
        "'payload': {'metadata': {'size': %s}}",
    ]
    texts = [
        f"{{'appInfo': None, {template % value}}}"
        for template in templates
        for value in values
    ]
    texts += [
        repr(body(title=text, tags=[text]))
        for text in [*EDGE_CASE_TEXTS, "'\"", "None, 'x': {"]
    ]
    texts += [
        "{'appInfo': {}}" + suffix
        for suffix in (" ", "\n", ",", "}", " # note", "\n{}")
    ]
    texts += generate_mutations(
        repr(body(rating=None)),
        ["", "'", '"', "\\", ",", "}", "]", ":", "0", "e", "-", "None"],
        1500,
    )
    for row in collect_rows(parse_dumped_events(make_collector_lines_df(spark, texts))):
        assert {"parsed": row["parsed"]} | flatten_body(
            row["body"]
        ) == reference_parse_dump(row["raw_text"]), row["raw_text"]


@pytest.mark.parametrize(
    "description", ["plain " * 100_000, "\"é\n'\\" * 100_000], ids=["plain", "escaped"]
)
def test_long_lines_are_not_truncated(spark, description):
    long_body = body(description=description, tags=["tag", None] * 20_000)
    assert (
        collect_rows(
            parse_json_events(make_collector_lines_df(spark, [json.dumps(long_body)]))
        )[0]["body"]
        == long_body
    )
    assert (
        collect_rows(
            parse_dumped_events(make_collector_lines_df(spark, [repr(long_body)]))
        )[0]["body"]
        == long_body
    )


def test_dump_parsing_does_not_execute_code(spark, tmp_path):
    marker_file = tmp_path / "ran"
    [row] = collect_rows(
        parse_dumped_events(
            make_collector_lines_df(
                spark, [f"{{'appInfo': open({str(marker_file)!r}, 'w').close()}}"]
            )
        )
    )
    assert not row["parsed"]
    assert not marker_file.exists()


def test_path_profiling_uses_last_duplicate_key_and_handles_deep_nesting(spark):
    deep_json = '{"k":' * 60 + "null" + "}" * 60
    texts = [
        '{"user": {"a": 1}, "user": 2}',
        '{"user": 3.5}',
        '{"": {"a/~": [{"b": 1}]}}',
        '{"user": 1} x',
        deep_json,
    ]
    rows = collect_rows(profile_json_paths(make_collector_lines_df(spark, texts)))
    actual = {
        (row["json_path"], row["json_kind"]): (row["line_count"], row["in_schema"])
        for row in rows
    }
    nested_paths = {
        ("/k" * depth, "object" if depth < 60 else "null"): (1, False)
        for depth in range(1, 61)
    }
    escaped_paths = {("/", "object"): (1, False), ("//a~1~0", "array"): (1, False)}
    assert actual == nested_paths | escaped_paths | {("/user", "number"): (2, True)}


def test_parses_valid_json_exceeding_jvm_parser_limits(spark):
    expected_verdicts = dict.fromkeys(
        [DEEPLY_NESTED_ARRAYS, DEEPLY_NESTED_OBJECTS, LONG_NUMBER, LONG_FIELD_NAME],
        "ok",
    ) | {
        '"k": ' + '{"k":' * 990 + "1" + "}" * 990: "ok",
        '"payload": {"metadata": {"rating": 0.' + "5" * 1_001 + "}}": "ok",
        '"payload": {"metadata": {"size": ' + "1" * 1_001 + "}}": "mistyped",
        DEEPLY_NESTED_ARRAYS.replace("unknown", "user"): "mistyped",
        DEEPLY_NESTED_ARRAYS[:-1]: "malformed",
        LONG_NUMBER + "x": "malformed",
    }
    lines_df = make_collector_lines_df(
        spark, [f"{{{EVENT_ID_FRAGMENT}, {member}}}" for member in expected_verdicts]
    )
    original_conf = spark.conf.getAll
    assert [
        row.verdict for row in parse_json_events(lines_df).orderBy("line_no").collect()
    ] == list(expected_verdicts.values())
    id_rows = (
        with_parsed_json(lines_df, "raw_text")
        .orderBy("line_no")
        .select(text_at("eventInformation.eventId"))
        .collect()
    )
    assert [row[0] for row in id_rows] == [
        None if verdict == "malformed" else "x"
        for verdict in expected_verdicts.values()
    ]
    assert spark.conf.getAll == original_conf


def test_string_exceeding_jvm_parser_limit_is_not_truncated(spark, tmp_path):
    length = 20_000_001
    cases = {
        json.dumps(body(description="LONG")): ("ok", length),
        f'{{{EVENT_ID_FRAGMENT}, "payload": {{"description": "LONG"}}}}': (
            "ok",
            length,
        ),
        f'{{{EVENT_ID_FRAGMENT}, "appInfo": "LONG"}}': ("mistyped", None),
        f'{{{EVENT_ID_FRAGMENT}}}], [{{{EVENT_ID_FRAGMENT}, "unknown": "LONG"}}': (
            "malformed",
            None,
        ),
    }
    for index, (text, expected) in enumerate(cases.items()):
        path = str(tmp_path / f"{index}.parquet")
        pq.write_table(
            pa.table({"raw_text": [text.replace("LONG", "x" * length)]}), path
        )
        parsed_df = parse_json_events(spark.read.parquet(path))
        assert parsed_df.selectExpr(
            "verdict", "length(body.payload.description)"
        ).collect() == [expected]


def test_path_profiling_includes_keys_exceeding_jvm_parser_limits(spark):
    rows = collect_rows(
        profile_json_paths(
            make_collector_lines_df(
                spark,
                [
                    f"{{{member}}}"
                    for member in (DEEPLY_NESTED_OBJECTS, LONG_NUMBER, LONG_FIELD_NAME)
                ],
            )
        )
    )
    expected = {"/k" * depth: "object" for depth in range(1, 1_101)}
    expected |= {
        "/k" * 1_101: "number",
        "/unknown": "number",
        "/" + "n" * 50_001: "null",
    }
    assert {row["json_path"]: row["json_kind"] for row in rows} == expected


def test_fallback_parser_matches_stdlib_json():
    text = json.dumps(
        {"a": [[], {}, [1, {"b": None}], -2.5e-3, True], "": {"c": "é\n"}}
    )
    for mutated in generate_mutations(
        text, ["", '"', "\\", ",", "}", "{", "]", "[", ":", "0", "e", " ", "NaN"], 5_000
    ):
        try:
            expected = json.loads(mutated, parse_constant=refuse)
        except ValueError:
            expected = None
        assert json.loads(tame(mutated) or "null") == (
            expected if isinstance(expected, dict) else None
        ), mutated


def test_dump_must_be_single_literal_of_supported_types(spark):
    expected = {
        "{'appInfo': {}} # cut": False,
        "{'appInfo': {}} # }": False,
        "{'appInfo': True, 'appInfo': None}": False,
        "{'appInfo': (), 'appInfo': None}": False,
        "{'appInfo': 1, 'appInfo': None}": True,
        "{'appInfo': {}, 'user': \"# é\"}\n": True,
    }
    parsed_df = parse_dumped_events(make_collector_lines_df(spark, expected))
    assert {row.raw_text: row.parsed for row in parsed_df.collect()} == expected
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()
