"""Tests for extracting typed values from JSON strings. The malformed inputs are synthetic."""

import datetime
import json

import pytest
from pyspark.sql.functions import array_size, col

from scorebook.functions import json_values
from scorebook.functions.json_values import ARRAY, OBJECT, parse
from tests.support import create_df

INVALID_JSON_VALUES = [
    "",
    " \n",
    "{",
    '{"a": 1} junk',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    "[1], [2]",
    "[1]]",
    "1], [2",
    "[1],[2]] junk",
    "[1,]",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    "not json",
]


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on the ``text`` column and maps each input to its result."""

    def evaluate_expression(expression, texts):
        df = create_df(spark, {"text": "string"}, [(text,) for text in texts])
        return dict(df.select("text", expression).collect())

    return evaluate_expression


def test_null_tokens_and_json_null_read_as_null(evaluate):
    expected = {
        '{"a": ""}': None,
        '{"a": "null"}': None,
        r'{"a": "\\n"}': None,
        '{"a": null}': None,
        '{"A": "x"}': None,
        r'{"a": "\n"}': "\n",
        '{"a": "NULL"}': "NULL",
        '{"a": " x "}': " x ",
        '{"a": 2019}': "2019",
        '{"a": "first", "a": "last"}': "last",
    }
    assert (
        evaluate(json_values.extract_text(parse("text"), "$.a"), expected) == expected
    )


def test_null_tokens_can_be_disabled(evaluate):
    expected = {'{"a": ""}': "", '{"a": "null"}': "null", '{"a": null}': None}
    assert (
        evaluate(
            json_values.extract_text(parse("text"), "$.a", null_tokens=()), expected
        )
        == expected
    )


def test_json_paths_support_array_indexes_and_keys_with_spaces(evaluate):
    expected = {
        '{"St. Ives": ["x", "y"]}': "y",
        '{"St. Ives": ["x"]}': None,
        '{"St. Ives": "xy"}': None,
    }
    assert (
        evaluate(json_values.extract_text(parse("text"), "$['St. Ives'][1]"), expected)
        == expected
    )


def test_parse_verbatim_preserves_decimal_formatting(evaluate):
    expected = {
        '{"a": 1.10}': "1.10",
        '{"b": [true, -1, 2.50], "a": 50.0}': "50.0",
        '{"a": -1E+3}': "-1E+3",
        r'{"b": "\\", "a": "\"v\": 1.10"}': '"v": 1.10',
        '{"a": 1.}': None,
        json.dumps({"notes": ["\n"] * 50_000, "a": 1.0}): "1.0",
    }
    assert (
        evaluate(
            json_values.extract_text(json_values.parse_verbatim("text"), "$.a"),
            expected,
        )
        == expected
    )


def test_extract_integer_accepts_only_whole_numbers(evaluate):
    expected = {
        "7": 7,
        '"7"': 7,
        "-7": -7,
        "7.5": None,
        '"n/a"': None,
        "true": None,
        "[7]": None,
        "9" * 20: None,
    }
    assert (
        evaluate(json_values.extract_integer(parse("text"), "$"), expected) == expected
    )


def test_extract_date_accepts_only_valid_full_iso_dates(evaluate):
    invalid_dates = [
        '"2021-02-29"',
        '"2020-2-9"',
        '"2020"',
        '"2020-02-29T10:00"',
        '"unknown"',
        "20200229",
    ]
    expected = {'"2020-02-29"': datetime.date(2020, 2, 29)} | dict.fromkeys(
        invalid_dates
    )
    assert evaluate(json_values.extract_date(parse("text"), "$"), expected) == expected


def test_json_types(evaluate):
    json_types = {
        "{}": "object",
        "[1, {}]": "array",
        '"1"': "string",
        "1.5": "number",
        "true": "boolean",
        "null": "null",
    }
    expected = {
        f'{{"a": {value}}}': json_type for value, json_type in json_types.items()
    } | {"{}": None}
    assert (
        evaluate(json_values.get_json_type(parse("text"), "$.a"), expected) == expected
    )


@pytest.mark.parametrize(
    "parser",
    [
        json_values.parse,
        json_values.parse_verbatim,
        json_values.parse_elements,
        lambda text: json_values.parse_with_schema(text, "struct<a:string>"),
        lambda text: json_values.parse_with_schema(text, "array<string>"),
    ],
)
def test_parsers_require_exactly_one_valid_json_value(evaluate, parser):
    assert evaluate(parser(col("text")).isNull(), INVALID_JSON_VALUES) == dict.fromkeys(
        INVALID_JSON_VALUES, True
    )


def test_parse_elements_splits_root_array_and_wraps_other_roots(evaluate):
    expected = {
        "[]": 0,
        ' \n[{"a": 1}, null, [2, 3]] ': 3,
        '{"a": [1, 2]}': 1,
        "null": 1,
        '"[1, 2]"': 1,
    }
    assert (
        evaluate(array_size(json_values.parse_elements(col("text"))), expected)
        == expected
    )


def test_schema_mismatch_does_not_affect_sibling_elements(evaluate):
    text = '[{"a": ["x"]}, {"a": "no list"}, 5, {"a": ["y", 2]}]'
    parsed = json_values.parse_with_schema("text", "array<struct<a:array<string>>>")
    assert evaluate(parsed["a"], [text]) == {text: [["x"], None, None, ["y", "2"]]}


def test_extract_raw_elements_preserves_field_contents(evaluate):
    element = {
        "head": {"z": 'é "quoted"', "a": [1, None, 2.5]},
        "body": [{"n": 12345678901234567890}],
        "other": 1,
    }
    expected_counts = {
        json.dumps(element): 1,
        json.dumps([element, element], indent=2): 2,
        "[]": 0,
    }
    raw_elements = evaluate(
        json_values.extract_raw_elements(col("text"), {"head": OBJECT, "body": ARRAY}),
        expected_counts,
    )
    for text, count in expected_counts.items():
        fields = [
            (json.loads(row.head), json.loads(row.body)) for row in raw_elements[text]
        ]
        assert fields == [(element["head"], element["body"])] * count


def test_extract_raw_elements_returns_null_for_ambiguous_or_invalid_input(evaluate):
    unsupported_inputs = [
        '{"head": []}',
        '{"head": "{}"}',
        r'{"head": "{}"}',
        '{"HEAD": {}}',
        '[{"head": {}}, 1]',
        '[{"head": {}}, null]',
        '[{"head": {}}, ""]',
        '[[{"head": {}}]]',
        '{"head": {}} junk',
        '{"head": {}}, {"head": {}}',
        '{"head": {}, "tail": [1,]}',
    ]
    raw_elements = json_values.extract_raw_elements(col("text"), {"head": OBJECT})
    assert evaluate(
        raw_elements, unsupported_inputs + INVALID_JSON_VALUES
    ) == dict.fromkeys(unsupported_inputs + INVALID_JSON_VALUES)
