"""Tests for the PII rules against reference regexes, and for pattern bootstrapping on a small corpus.

All addresses, numbers and tokens here are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col

from scorebook.llm import pii, queries
from scorebook.llm.documents import select_texts as documents_of
from scorebook.llm.pii_rules import format_spans, rule_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)


def extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def passes_luhn(found: str) -> bool:
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return (
        16 <= len(extract_digits(found)) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def find_plainly(text: str | None) -> str:
    return ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(12)
    fragments = [
        *"@.-+ _(a1é😀\n",
        "a@b.c",
        "1.2.3",
        ".255",
        ".256",
        ".0000007",
        "9" * 25,
        "4111 1111-1111 1111",
        "+49 (30) 1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    spans_df = create_df(spark, enumerate(texts)).select(
        "doc_id", format_spans(rule_spans(col("text")))
    )
    assert collect_sorted(spans_df) == sort_rows(enumerate(map(find_plainly, texts)))


def test_bootstrapping_discovers_unseen_identifiers_from_seeds(spark):
    names = [
        "ann",
        "bea",
        "cat",
        "dee",
        "eve",
        "fay",
        "gil",
        "hal",
        "ida",
        "joy",
        "kim",
        "lea",
    ]
    # Emails yield the pattern "reach me at", which matches the handles; these yield "signed", which matches zed_2001.
    texts = [f"Please reach me at {name}@example.org" for name in names]
    texts += [f"You can reach me at {name}_1984" for name in names] + [
        f"Signed {name}_1984" for name in names
    ]
    # Non-PII words follow "the" too often for it to be learned, and duplicates of one email add no pattern support.
    texts += [
        f"Ask the {name}@example.org list, or the desk and the porter" for name in names
    ]
    texts += ["Quote ann@example.org"] * 20
    masking_cases = {
        "Signed zed_2001.": "Signed [IDENTIFIER].",
        "Thanks, bea_1984!": "Thanks, [IDENTIFIER]!",
        "Take the XJ-9000 home": "Take the XJ-9000 home",
        "Quote AB-12345": "Quote AB-12345",
        'token = "c0ffee00c0ffee"': 'token = "[IDENTIFIER]"',
        "Badge K-777-01 was lost": "Badge [IDENTIFIER] was lost",
    }
    docs_df = create_df(spark, enumerate([*masking_cases, *texts]))
    seeds_df = create_df(
        spark, [("K-777-01",), (None,)], pa.schema({"value": pa.string()})
    )
    result_df = pii.find_personal_data(docs_df, seeds=seeds_df).filter(
        col("doc_id") < len(masking_cases)
    )
    assert dict(collect_sorted(result_df, "text", "masked_text")) == masking_cases

    first_pass_entities = {
        row.value
        for row in pii.learn_entities(
            docs_df, pii.BootstrapConfig(iterations=1)
        ).entities.collect()
    }
    assert "bea_1984" in first_pass_entities and "zed_2001" not in first_pass_entities


def test_background_contexts_are_hashed_without_lambdas_or_concat(spark, data_dir):
    docs_df = queries.read_table(spark, str(data_dir / "sf0.001"), "documents")
    plan = get_physical_plan(
        pii._extract_background_contexts(documents_of(docs_df, "doc_id", "text"))
    )
    assert "xxhash64" in plan and "lambdafunction" not in plan and "concat" not in plan


def test_background_counts_match_python_reference(spark):
    rng = random.Random(5)
    tokens = ["a", "b", "ab", "A", "é", "𝒜", ":", "=", ",", "id_001", "id_002"]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "a" * 300_000 + " b a", *texts[:20]]
    expected = Counter()
    for segment in (
        segment for text in texts for segment in re.split(r"id_\d+", text or "")
    ):
        words = re.findall(r"\w+|[:=]", segment.lower())
        expected.update(f"{previous} _" for previous in words[:-1])
        for first, second, third in zip(words, words[1:], words[2:]):
            expected.update([f"{first} {second} _", f"{first} _ {third}"])
    docs_df = documents_of(
        create_df(spark, [(None, text) for text in texts]), "doc_id", "text"
    )
    config = pii.BootstrapConfig(min_entities=1)
    actual = dict(
        collect_sorted(
            pii._build_pattern_graph(
                pii._extract_mentions(docs_df, config), docs_df, config
            ),
            "pattern",
            "ordinary",
        )
    )
    assert len(actual) > 80 and actual == {
        pattern: expected[pattern] for pattern in actual
    }


def test_handles_edge_case_long_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(pii, "BROADCAST_PATTERNS", -1)
    cases = [
        (n, text, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "7" * 300_000, "a." * 200_000 + "@", "12 " * 100_000]
        )
    ]
    cases += [
        (None, "😀 a@b.example, 10.0.0.1", "😀 [EMAIL], [IP]"),
        (None, "😀 a@b.example, 10.0.0.1", "😀 [EMAIL], [IP]"),
        (1, "me@10.0.0.1 or +1 10.20.30.40 now", "[EMAIL] or [PHONE] now"),
        (50, "é a@b.example " * 20_000, "é [EMAIL] " * 20_000),
        (51, "a@" + "b." * 100_000 + "c", "[EMAIL]"),
    ]
    result_df = pii.find_personal_data(
        add_conflicting_columns(
            create_df(spark, cases), "spans", "rule_spans", "masked_text", "start"
        )
    )
    assert collect_sorted(
        result_df, "doc_id", "text", "masked_text", "value"
    ) == sort_rows((*case, "clutter") for case in cases)


def test_empty_input(spark):
    assert pii.find_personal_data(create_df(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs_or_cross_joins(
    spark, data_dir, scratch_tables
):
    input_dir = str(data_dir / "sf0.01")
    result_df = queries.personal_data(spark, input_dir)
    text_by_id = dict(
        collect_sorted(
            queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    )
    for row in result_df.collect():
        expected = find_plainly(text_by_id.pop(row.doc_id))
        assert row.base_sha256 == hashlib.sha256(
            expected.encode()
        ).hexdigest() and row.spans.startswith(expected)
        assert [row[f"n_{pii_type}"] for pii_type in REFERENCE_RULES] == list(
            map(expected.count, REFERENCE_RULES)
        )
    assert not text_by_id
    for plan in (
        get_physical_plan(result_df),
        *(plan for _, plan, _ in scratch_tables),
    ):
        assert not any(
            node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )
