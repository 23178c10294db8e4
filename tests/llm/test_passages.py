"""Tests for passage deduplication, checked against a brute-force search of all sentence spans."""

import random

from scorebook.llm import queries
from scorebook.llm.passages import (
    SpanSize,
    remove_repeated_passages,
    find_sentence_boundaries,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    generate_words,
    collect_sorted,
)

PASSAGE = (
    "The geese came back in March. They settled on the square as if they owned it! Nobody dared to move them. "
    "So the season began a week late."
)


def reference_deduplicate_passages(
    docs: list[list[str]], span_size: SpanSize
) -> list[list[str]]:
    """Drop every sentence in a previously seen span that meets the size thresholds."""
    seen, results = set(), []
    for sentences in docs:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_chars = sum(map(len, span))
                if span in seen and (
                    n_chars >= span_size.ample_chars
                    or (n_chars >= span_size.chars and len(span) >= span_size.sentences)
                ):
                    removed_indices |= set(range(start, end))
                seen.add(span)
        results.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            ]
        )
    return results


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = '\n Pi is 3.14. "Really?" Yes\r\n\nはい。次 one'
    boundaries = find_sentence_boundaries(text)
    assert [text[start:end] for start, end in zip(boundaries, boundaries[1:])] == [
        "\n Pi is 3.14. ",
        '"Really?" ',
        "Yes\r\n\n",
        "はい。",
        "次 one",
    ]


def test_removes_every_sentence_in_duplicate_span(spark):
    rng = random.Random(10)
    sentence_pool = [
        " ".join(generate_words(rng, rng.choice([1, 2, 5, 9, 30]))) + "."
        for _ in range(60)
    ]
    docs = [
        sum(
            (sentence_pool[rng.randrange(60) :][: rng.randrange(7)] for _ in range(5)),
            [],
        )
        for _ in range(50)
    ]
    span_size = SpanSize(edge_words=1000)
    result_df = remove_repeated_passages(
        create_df(spark, enumerate(map(" ".join, docs))).repartition(5), span_size
    )
    expected_texts = map(" ".join, reference_deduplicate_passages(docs, span_size))
    expected = [
        (n, text, len(" ".join(docs[n]).split()) - len(text.split()))
        for n, text in enumerate(expected_texts)
    ]
    assert collect_sorted(result_df, "doc_id", "text", "n_removed_words") == sort_rows(
        expected
    )


def test_detects_embedded_fifty_word_duplicate_for_any_period_position(spark):
    def embed_passage(period_index: int, prefix: str) -> str:
        passage = [
            f"p{period_index}w{i}" + "." * (i == period_index) for i in range(50)
        ]
        return " ".join(
            [f"{prefix}{period_index}", *passage, f"{prefix}{period_index}."]
        )

    rows = [
        (100 * copy + i, embed_passage(i, prefix))
        for i in range(50)
        for copy, prefix in enumerate("ab")
    ]
    for row in remove_repeated_passages(create_df(spark, rows)).collect():
        period_index = row.doc_id % 100
        if row.doc_id < 100:
            assert row.text == embed_passage(period_index, "a")
        else:
            assert (
                row.n_removed_words >= 25
                and row.text.startswith(f"b{period_index} ")
                and row.text.endswith(f" b{period_index}.")
            )


def test_removes_unpunctuated_duplicate_except_edge_words(spark):
    rng = random.Random(12)
    rows = []
    lengths = [50, 51, 64, 120, 3000] * 6

    def embed_passage(passage: list[str], prefix: str) -> str:
        before, after = (
            [f"{prefix}{side}{n}" for n in range(rng.randrange(30, 90))]
            for side in "<>"
        )
        return " ".join(before + passage + after)

    for n, length in enumerate(lengths):
        passage = generate_words(rng, length, vocabulary=40)
        rows += [
            (n, embed_passage(passage, f"a{n}")),
            (100 + n, embed_passage(passage, f"b{n}")),
        ]
    original_texts = dict(rows)
    for row in remove_repeated_passages(
        create_df(spark, rows).repartition(3)
    ).collect():
        if row.doc_id < 100:
            assert row.text == original_texts[row.doc_id]
        else:
            assert row.n_removed_words >= max(25, lengths[row.doc_id - 100] - 50)
            assert row.text.count("b") == original_texts[row.doc_id].count("b")


def test_handles_edge_case_long_and_duplicate_rows(spark):
    whitespace_variant = PASSAGE.replace(". ", ".\n").replace(" the ", "  the ")
    unchanged = [*enumerate(EDGE_CASE_TEXTS * 2, 100), (1, PASSAGE), (1, PASSAGE)]
    uppercase_passage = PASSAGE.upper()
    changed = [
        (2, f"Before. {whitespace_variant}\nAfter.", "Before.\nAfter."),
        (None, PASSAGE, ""),
        (3, " ".join([uppercase_passage] * 5000), uppercase_passage),
        (4, f"😀 mine. {PASSAGE} Mine too.", "😀 mine. Mine too."),
    ]
    result_df = remove_repeated_passages(
        add_conflicting_columns(
            create_df(spark, unchanged + changed), "removed", "hash"
        )
    )
    assert collect_sorted(result_df, "doc_id", "text") == sort_rows(
        unchanged + [(doc_id, text) for doc_id, _, text in changed]
    )
    assert collect_sorted(result_df.filter("doc_id = 4"), "removed", "finding") == [
        ([(8, 9 + len(PASSAGE))], "clutter")
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_substring_dedup_empties_later_duplicate_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    deduplicated_texts = dict(
        collect_sorted(queries.substring_dedup(spark, input_dir), "doc_id", "text")
    )
    seen = set()
    for doc_id, text in sorted(
        collect_sorted(
            queries.read_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    ):
        assert not (text in seen and len(text) > 200 and deduplicated_texts[doc_id])
        seen.add(text)
    assert len(seen & set(deduplicated_texts.values())) > 0.7 * len(seen)
