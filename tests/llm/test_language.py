"""Test code lengths against a byte-by-byte reference PPM coder, and accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorebook.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    collect_sorted,
)

LABELLED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
TRAINING_ROWS = [
    (1, "the cat sat on the mat with the other cats", "en"),
    (2, "that is the thing that they thought of", "en"),
    (3, "die katze sitzt auf der matte und schläft", "de"),
    (None, "das ist die sache an die sie dachten", "de"),
    (5, "a text without a label", None),
    (6, None, "fr"),
    (7, "", "fr"),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_ngrams(value: str):
        symbols = (None,) * order + tuple(value.encode())
        return (
            (symbols[index - order : index], symbols[index])
            for index in range(order, len(symbols))
        )

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram
        for training_text in training_texts
        for ngram in iter_ngrams(training_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in iter_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            weight = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            bits += math.log2(weight / (counts[symbol] or len(counts)))
            if counts[symbol]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference_across_windows(spark, monkeypatch, order):
    model = language.fit_language_model(
        create_df(spark, TRAINING_ROWS + TRAINING_ROWS[:1], LABELLED_SCHEMA),
        order=order,
    )
    monkeypatch.setattr(language, "_WINDOW", 7)
    texts = ["the matte", *filter(None, EDGE_CASE_TEXTS), "", "die cats schläft " * 9]
    assert list(model.trees) == ["de", "en"]
    for text, lengths in zip(texts, model.code_lengths(pa.array(texts))):
        expected = [
            reference_code_length(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text, order
            )
            for lang in model.trees
        ]
        assert list(lengths) == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    model = language.fit_language_model(
        add_conflicting_columns(
            create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), "draw", "total"
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "the cats"),
        (5, "die katze " * 500_000),
        (6, "кошка"),
        (6, "кошка"),
    ]
    predictions_df = language.identify_language(
        add_conflicting_columns(create_df(spark, rows), "score"), model
    )
    assert collect_sorted(predictions_df, "doc_id", "accepted") == [
        (n, n == 5) for n in (1, 2, 3, 5, 6, 6)
    ] + [(None, True)]
    assert collect_sorted(
        predictions_df.filter("doc_id < 6"), "doc_id", "lang_pred", "score"
    ) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (5, "de", 1.0),
    ]


def test_breaks_ties_by_language_sort_order(spark):
    same_text_df = create_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], LABELLED_SCHEMA
    )
    actual = collect_sorted(
        language.identify_language(
            same_text_df, language.fit_language_model(same_text_df)
        ),
        "lang_pred",
        "score",
    )
    assert actual == [("xx", 0.5)] * 2


def test_empty_model_predicts_undetermined_and_accepts_text_with_letters(spark):
    model = language.fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert language.identify_language(create_df(spark, []), model).collect() == []
    predictions_df = language.identify_language(
        create_df(spark, [(1, "word"), (2, "7")]), model
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "accepted") == [
        (1, "und", True),
        (2, "und", False),
    ]


def test_training_sample_is_bounded_and_includes_every_language(spark):
    rows = [(n, f"text number {n:04}", "en") for n in range(2000)] + [
        (0, "ein langer text " * 500, "de")
    ]
    model = language.fit_language_model(
        create_df(spark, rows, LABELLED_SCHEMA), order=6, sample_bytes=320
    )
    assert list(model.trees) == ["de", "en"] and len(model.trees["en"][-1].grams) <= 160


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    labels_by_id = {doc["doc_id"]: doc["lang"] for doc in docs}
    held_out = (
        queries.language_id(spark, str(data_dir / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert 0.2 < len(held_out) / len(docs) < 0.3
    assert (
        sum(row.lang_pred == labels_by_id[row.doc_id] for row in held_out)
        / len(held_out)
        > 0.97
    )
