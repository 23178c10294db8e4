"""Tests for the line rules on handwritten cases, and for the quality metrics against a Python reference."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col

from scorebook.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    generate_words,
    get_physical_plan,
    collect_sorted,
)

PROSE = "The river rose overnight and covered the lower meadow.\nBy noon the water had gone again, leaving mud behind."
LINE_CASES = {
    "A plain sentence.": None,
    'She asked: "Is it over?" \r': None,
    "これは文です。": None,
    "It rained all day. Nobody came to the match, and the tea went": None,
    "   ": None,
    "Home | News | Contact": "navigation",
    "Start > Sport > Cricket.": "navigation",
    "Read more.": "navigation",
    "This site uses cookies to remember you.": "boilerplate",
    "© Someone. Tous droits réservés.": "boilerplate",
    "A heading without a stop": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        failed,
    )


def test_reports_first_violated_rule_per_line(spark):
    violations_df = create_df(spark, enumerate(LINE_CASES)).select(
        "text", quality.get_first_violation(col("text"))
    )
    assert dict(violations_df.collect()) == LINE_CASES


def test_rejects_documents_that_are_mostly_removed_or_too_short(spark):
    navigation_text = "\n".join(
        f"Page {n} | Section {n} | Archive {n}" for n in range(9)
    )
    docs_df = create_df(
        spark,
        [
            (1, f"Home | News | Contact\n{PROSE}\n\nWe use cookies."),
            (2, f"{navigation_text}\n{PROSE}"),
            (3, "Short."),
        ],
    )
    cleaned_df = quality.clean_lines(docs_df)
    columns = (
        "doc_id",
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "base_failed",
        "kept",
    )
    assert collect_sorted(cleaned_df, *columns) == [
        (1, PROSE + "\n", 1, 1, False, True),
        (2, PROSE, 9, 0, False, False),
        (3, "Short.", 0, 0, True, False),
    ]


def test_metrics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\t", "\n"], k=length))
        for length in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        " ".join(generate_words(rng, 150_000, 12)),
        "!" * 200_000,
        "a.\n" * 50_000,
    ]
    rows = [*enumerate(texts), (None, PROSE), (None, PROSE)]
    cleaned_df = quality.clean_lines(
        add_conflicting_columns(create_df(spark, rows), "kept", "N_WORDS")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted(cleaned_df, *columns) == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert cleaned_df.filter("kept is null or (kept and base_failed)").isEmpty()


def test_empty_input(spark):
    assert quality.clean_lines(create_df(spark, [])).collect() == []


def test_quality_filter_matches_labels_without_python_udfs_or_shuffle(spark, data_dir):
    result_df = queries.quality_rules(spark, str(data_dir / "sf0.01"))
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    labelled_df = result_df.join(
        spark.read.parquet(str(data_dir / "sf0.01/labels.parquet")), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.95
    )
