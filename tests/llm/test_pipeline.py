"""Tests for the corpus pipeline on synthetic data that exercises all five stages."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from scorebook.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import (
    add_conflicting_columns,
    create_df,
    load_reference_tokenizer,
    generate_words,
    collect_sorted,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    line_a, line_b, line_c, line_d, line_e = (
        " ".join(generate_words(rng, 60)) for _ in range(5)
    )
    texts = {
        1: f"{line_a}\n{line_b}",
        2: f"{line_a}\n{line_b}",
        # Near-duplicate: shares no line with the first document, but has the same shingles.
        3: f"{line_a} {line_b}",
        4: f"{line_c} ann@example.org\n{line_a}",
        5: None,
        6: "",
        7: "12 34",
        8: " ".join(generate_words(rng, 30_000, 10**6)),
    }
    labelled_rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    return [
        *labelled_rows,
        (None, line_d, None, None, None),
        *[(9, line_e, "xx", "web", len(line_e))] * 2,
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rows):
    docs_df, doc_ids_by_stage = create_df(spark, rows, DOCUMENT_SCHEMA), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(
            spark,
            add_conflicting_columns(docs_df, "accepted", "spans", "removed_lines"),
            "unused",
        ).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == create_df(spark, [], DOCUMENT_SCHEMA).dtypes
        doc_ids_by_stage[name] = [
            doc_id for doc_id, in collect_sorted(docs_df, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [1, 2, 3, 4, 8, 9, 9, None],
        "line_dedup": [1, 3, 4, 8, 9, 9, None],
        "minhash_near_dedup": [1, 4, 8, 9, None],
        "personal_data": [1, 4, 8, 9, None],
    }
    final_docs = {row.doc_id: row for row in docs_df.collect()}
    assert tuple(final_docs[1]) == rows[0] and final_docs[None].lang == "xx"
    assert final_docs[4].text.endswith(" [EMAIL]") and final_docs[4].n_chars == len(
        final_docs[4].text
    )

    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_counts_df = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
    )
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer.encode(row.text)) + 1
        for doc_id, row in final_docs.items()
    }


def test_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
