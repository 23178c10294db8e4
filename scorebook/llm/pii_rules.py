"""Column expressions for rule-based PII detection and span masking.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points and ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from scorebook.llm.expressions import let, prefix_scan

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# For character classes tested at every position: Java checks listed characters in one step, but each range separately.
DIGITS = "0123456789"

# The lookbehinds and possessive quantifiers don't change what matches. They prevent a long run of letters or
# digits from being rescanned at every character or overflowing the regex engine's stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def _is_valid_ip(found: Column) -> Column:
    return forall(split(found, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(found: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return length(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(found), passes_luhn)


def _is_valid_phone(found: Column) -> Column:
    return let(
        length(_extract_digits(found)),
        lambda n_digits: (n_digits >= 8) & (n_digits <= 15),
    )


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


# Regex and match validator for each kind of PII.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL_PATTERN, lambda found: lit(True)),
    "ip": (IP_PATTERN, _is_valid_ip),
    "card": (CARD_PATTERN, _is_valid_card),
    "phone": (PHONE_PATTERN, _is_valid_phone),
}

# A character that every match of the kind contains. Prefiltering on it is much cheaper than running the regex.
_REQUIRED_CHARS = {"email": "@", "phone": "+"}


def rule_spans(text: Column) -> Column:
    """Return each rule's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    empty_spans = array().cast(SPANS_SCHEMA)

    def apply_rule(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            matches(text, pattern), lambda match: is_valid(match["value"])
        )
        spans = transform(
            valid_matches, lambda match: struct(lit(kind), match["start"], match["end"])
        ).cast(SPANS_SCHEMA)
        return (
            when(text.contains(_REQUIRED_CHARS[kind]), spans).otherwise(empty_spans)
            if kind in _REQUIRED_CHARS
            else spans
        )

    all_spans = concat(*(apply_rule(kind, *rule) for kind, rule in RULES.items()))
    return when(text.rlike(f"[{DIGITS}@]"), all_spans).otherwise(empty_spans)


def matches(text: Column, pattern: str, split_parts: Column | None = None) -> Column:
    """Return the ``value``, ``start`` and ``end`` of every match. ``pattern`` must not match the empty string.

    Pass ``split_parts`` to reuse an existing split of the text by the same pattern.
    """
    split_parts = split(text, pattern) if split_parts is None else split_parts

    def add_offsets(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split_parts, 1, size(values))).otherwise(
            values
        )
        offset_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            values,
            prefix_scan(offset_deltas, lambda left, right: left + right),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind, such as ``[EMAIL]``. Overlapping spans share the first mask."""

    def build_masked_text(inputs: Column) -> Column:
        chars = inputs["letters"]
        sorted_spans = inputs["in_order"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), mask),
            )

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def prepare_inputs(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            array_prepend(sorted_spans["end"], 0),
            lambda left, right: greatest(left, right),
        )
        # Unlike a UTF-8 substring, an array slice doesn't have to scan from the start.
        return struct(
            split(text, "").alias("letters"),
            sorted_spans.alias("in_order"),
            max_ends.alias("covered"),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return when(
        size(spans) > 0,
        let(let(sort_array(sortable_spans), prepare_inputs), build_masked_text),
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
