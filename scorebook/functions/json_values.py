"""Extract typed values from JSON text without failing the job on malformed input.

Missing keys, JSON nulls, null tokens and failed casts all return null. Spark's parsers stop after
the first value and ignore trailing content, so the input is wrapped in an envelope with an end
sentinel to verify that it contains exactly one value.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    concat,
    forall,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

# Strings that represent null in source files: empty, the word null, and a backslash followed by n.
NULL_TOKENS = ("", "null", "\\n")

# Opening characters of a JSON object and a JSON array.
OBJECT, ARRAY = "{", "["

_WHITESPACE = " \t\r\n"

# Spark builds nested values recursively. At about twice this depth, a stack overflow kills the executor.
MAX_DEPTH = 2000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_DEPTH),
}

# Key that marks the end of the envelope, chosen to avoid collisions with real data.
_END_SENTINEL = "end_of_frame_9f1c2e7a"

# Matches a JSON string that starts with a literal or Unicode-escaped opening bracket.
_BRACKET_IN_QUOTES = r'"(?:[{\[]|\\u00[57][bB])'

# Numbers whose formatting may be lost in parsing: decimals, exponents, long integers and negative zero.
# Group 1 captures the JSON text before the next such number, and group 2 captures the number.
_PLAIN_INTEGER = r"(?!-0)-?\d{1,18}+(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_LOSSY_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|{_PLAIN_INTEGER})*+)({_NUMBER})(?!\s*+:)'
)

# Detects every lossy number inside an object or array. Twice as fast because it doesn't skip strings.
_LOSSY_NUMBER_PREFILTER = r"[:,\[]\s*+(?:-0|-?\d{1,18}+[\d.eE])"

# Prefix for numbers escaped as strings, chosen to avoid collisions with real data.
_NUMBER_MARKER = "number_9f1c2e7a:"


def nullify_tokens(value: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace strings that match one of ``null_tokens`` with null."""
    return when(~value.isin(*null_tokens), value)


def parse_date(value: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return when(value.rlike(r"^\d{4}-\d{2}-\d{2}\z"), value.try_cast("date"))


def extract_text(
    value: Column, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Extract the string at a variant ``path``, such as ``$.event.name``, ``$.teams[0]`` or ``$['a key']``."""
    return nullify_tokens(_extract_string(value, path), null_tokens)


def extract_integer(value: Column, path: str) -> Column:
    """Extract a quoted or unquoted integer. Fractional numbers and booleans return null."""
    return _extract_string(value, path).try_cast("bigint")


def extract_date(value: Column, path: str) -> Column:
    return parse_date(_extract_string(value, path))


def is_object(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<>").isNotNull()


def get_array_length(value: Column, path: str = "$") -> Column:
    """Return the length of the array at ``path``, or null if the value is missing or not an array."""
    return array_size(try_variant_get(value, path, "array<struct<>>"))


def get_json_type(value: Column, path: str = "$") -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null', or SQL null if ``path`` is missing."""
    scalar_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return (
        when(is_object(value, path), "object")
        .when(get_array_length(value, path).isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type == "VOID", "null")
        .when(scalar_type.isNotNull(), "number")
    )


def parse(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one valid JSON value."""
    envelope = from_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]')),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(pair: Column) -> Column:
        return when(
            (array_size(pair) == 2) & _is_sentinel_variant(get(pair, 1)), get(pair, 0)
        )

    return _evaluate_once(envelope, unwrap)


def parse_verbatim(text: Column | str) -> Column:
    """Like :func:`parse`, but keep decimals as strings, since a variant drops the trailing zeros of 1.10 and 50.0."""
    return parse(regexp_replace(text, _LOSSY_NUMBER, '$1"$2"'))


def escape_numbers(text: Column) -> Column:
    """Escape numbers that parsing would reformat as marker-prefixed strings. Invalid UTF-8 returns null."""
    escaped = regexp_replace(text, _LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    return when(
        is_valid_utf8(text),
        when(text.rlike(_LOSSY_NUMBER_PREFILTER), escaped).otherwise(text),
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original numeric literals in a JSON fragment escaped by :func:`escape_numbers`."""
    return when(
        text.contains(_NUMBER_MARKER),
        regexp_replace(text, f'"{_NUMBER_MARKER}([^"]++)"', "$1"),
    ).otherwise(text)


def parse_with_schema(text: Column | str, schema: str) -> Column:
    """Parse the text as the DDL type ``schema``, returning null for fields with mismatched types.

    Conforming records use ``from_json``, which skips keys not in ``schema``. It cannot null out
    a single mismatched field, so the rare nonconforming record is reparsed as a variant.
    """
    envelope = from_json(
        concat(lit('{"items":['), text, lit(f'],"{_END_SENTINEL}":true}}')),
        f"items array<{schema}>, {_END_SENTINEL} boolean, misshapen string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misshapen"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["misshapen"].isNull()
            & parsed[_END_SENTINEL]
            & (array_size(parsed["items"]) == 1)
        )
        return when(is_valid, get(parsed["items"], 0)).otherwise(
            try_variant_get(parse_verbatim(text), "$", schema)
        )

    return _evaluate_once(envelope, unwrap)


def parse_elements(text: Column, split: bool = True) -> Column:
    """Parse a root array into an array of variants. Any other root becomes a single-element array.

    Returns null unless the text is exactly one valid JSON value. Each element is a separate variant,
    so Spark's variant size limit applies per document rather than per file. If ``split`` is false,
    a root array is also treated as a single element.
    """
    return _parse_framed_elements(text, split, "variant", _is_sentinel_variant)


def extract_raw_elements(
    text: Column, field_types: Mapping[str, str], split: bool = True
) -> Column:
    """Like :func:`parse_elements`, but return each element as a struct of raw JSON strings.

    ``field_types`` maps each key to extract to ``OBJECT`` or ``ARRAY``. Values are not materialized
    and reserialized, which makes this several times faster than variants, but the result is null
    unless every element is guaranteed to have all fields with the expected types.
    """

    def has_expected_types(element: Column) -> Column:
        return reduce(
            and_,
            (element[key].startswith(bracket) for key, bracket in field_types.items()),
        )

    schema = f"struct<{', '.join(f'`{key}`:string' for key in (*field_types, _END_SENTINEL))}>"
    raw_elements = _parse_framed_elements(
        text, split, schema, lambda sentinel: sentinel[_END_SENTINEL].isNotNull()
    )
    valid_elements = _evaluate_once(
        raw_elements,
        lambda elements: when(forall(elements, has_expected_types), elements),
    )
    # Extraction strips a string's quotes, so it could be mistaken for an object or array.
    return when(~text.rlike(_BRACKET_IN_QUOTES), valid_elements)


def _parse_framed_elements(
    text: Column, split: bool, schema: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    is_array = btrim(text, lit(_WHITESPACE)).startswith(ARRAY) & lit(split)
    trailer = f',[{{"{_END_SENTINEL}":1}}]]'
    prefix = when(is_array, "[").otherwise("[[")
    suffix = when(is_array, trailer).otherwise(f"]{trailer}")
    envelope = from_json(
        concat(prefix, text, suffix), f"array<array<{schema}>>", _STRICT_JSON_OPTIONS
    )

    def unwrap(pair: Column) -> Column:
        elements = get(pair, 0)
        is_terminated = (array_size(pair) == 2) & is_sentinel(get(get(pair, 1), 0))
        return when(is_terminated & ((array_size(elements) == 1) | is_array), elements)

    return when(is_valid_utf8(text), _evaluate_once(envelope, unwrap))


def _extract_string(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "string")


def _is_sentinel_variant(value: Column) -> Column:
    return _extract_string(value, f"$.{_END_SENTINEL}").isNotNull()


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to an expensive ``value``, evaluating it once however often ``fn`` references it."""
    return get(transform(array(value), fn), 0)
