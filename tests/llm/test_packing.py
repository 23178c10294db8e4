"""Test sequence packing against naive best-fit decreasing, and document reconstruction from packed sequences."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import packing, queries
from scorebook.llm.chunks import pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    load_reference_tokenizer,
    generate_words,
    collect_sorted,
)


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths from best-fit decreasing, scanning every sequence for each piece."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index
            for index, used in enumerate(sequence_lengths)
            if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_packed_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted sequence lengths, asserting that pieces and sequence ids are contiguous from 0."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=200)
        )
    )
)
def test_packing_plan_matches_reference_best_fit(case):
    capacity, lengths = case
    placements = [
        (
            step.first_sequence + index // step.per_sequence,
            step.filled + index % step.per_sequence * step.length,
            step.length,
        )
        for step in packing.pack_best_fit(Counter(lengths), capacity)
        for index in range(step.pieces)
    ]
    assert get_packed_lengths(placements) == reference_packed_lengths(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            list(
                packing.pack_best_fit(
                    {
                        length: rng.randrange(10**9, 2 * 10**9)
                        for length in range(1, 1025)
                    },
                    1024,
                )
            )
        )
        < 10_000
    )


def test_tokenize_matches_reference_for_entire_vocabulary(spark):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    texts = [
        tokenizer.decode(list(range(start_id, start_id + 7)))
        for start_id in range(0, 50_250, 7)
    ]
    tokenized_df = packing.tokenize(
        create_df(spark, enumerate(texts)).coalesce(1), queries.BYTE_TOKENIZER, 2
    )
    expected = [
        (doc_id, pack_ids([*encoding.ids, 2]))
        for doc_id, encoding in enumerate(tokenizer.encode_batch(texts))
    ]
    assert collect_sorted(tokenized_df, "doc_id", "ids") == sort_rows(expected)


def test_edge_case_long_and_duplicate_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|>",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        " ".join(generate_words(random.Random(2), 5000)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (5, "one"),
        (5, "another text of the same id"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows), "ids", "piece", "length"
    ).coalesce(1)
    pieces_df = packing.split_into_pieces(
        packing.tokenize(docs_df, queries.BYTE_TOKENIZER, 2), 16
    )
    assigned_df = packing.assign_sequences(
        add_conflicting_columns(pieces_df, "offset", "filled"), 16
    )
    sequences = dict(
        collect_sorted(packing.assemble_sequences(assigned_df), "sequence_id", "ids")
    )

    tokenizer, expected = load_reference_tokenizer(queries.BYTE_TOKENIZER), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "").ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -16))]
        expected += [
            (doc_id, n, start, pack_ids(ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    reconstructed = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in assigned_df.collect()
    ]
    assert sort_rows(reconstructed) == sort_rows(expected)
    actual = get_packed_lengths(
        collect_sorted(assigned_df, "sequence_id", "offset", "length")
    )
    assert actual == reference_packed_lengths(
        [len(piece[3]) // 4 for piece in expected], 16
    )


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(create_df(spark, [])).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = create_df(
        spark,
        [(1, 0, 17)],
        pa.schema(dict.fromkeys(["doc_id", "piece", "length"], pa.int64())),
    )
    with pytest.raises(ValueError, match="between 1 and 16"):
        packing.assign_sequences(pieces_df, 16)


def test_packing_query_manifest_matches_reference(spark, data_dir):
    manifest_df = queries.best_fit_packing(spark, str(data_dir / "sf0.001"))
    assert dict(manifest_df.dtypes) == dict.fromkeys(manifest_df.columns, "bigint") | {
        "piece": "int"
    }
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    pieces_by_doc = defaultdict(list)
    for row in sorted(manifest_df.collect()):
        pieces_by_doc[row.doc_id].append(row)
    for doc in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist():
        ids = [*tokenizer.encode(doc["text"]).ids, 2]
        assert sum(row.length for row in pieces_by_doc[doc["doc_id"]]) == len(ids)
        for row in pieces_by_doc[doc["doc_id"]]:
            assert row.ids_crc32 == zlib.crc32(
                pack_ids(ids[row.start : row.start + row.length])
            )
    placements = collect_sorted(manifest_df, "sequence_id", "offset", "length")
    assert get_packed_lengths(placements) == reference_packed_lengths(
        [length for _, _, length in placements], 1024
    )
