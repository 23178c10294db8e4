"""Test the backtracking encoder against naive BPE merging, and full-text encoding against the tokenizers library."""

import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import bpe, queries
from scorebook.llm.chunks import BoundedCache, pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    load_reference_tokenizer,
    get_physical_plan,
    collect_sorted,
)

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|> </w> end</w>",
    "a" * 50_001,
    "ab" * 20_000 + " " * 300 + "!" * 999,
    "the quick fox.\n" * 20_000,
]


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("abc", min_size=1, max_size=30),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(merge_indices, word):
    tokens, merges = list("abc"), []
    for left, right in merge_indices:
        pair = (tokens[left % len(tokens)], tokens[right % len(tokens)])
        if "".join(pair) not in tokens and len("".join(pair)) < 12:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = bpe.BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert [
        tokens[token_id] for token_id in encoder.encode(word)
    ] == reference_bpe_merge(word, merges)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_tokenizer(name):
    tokenizer = load_reference_tokenizer(name)
    codec = bpe.BpeCodec(tokenizer.to_str())

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.text(
                st.characters(codec="utf-8") | st.sampled_from("  \n'sé\xa0\u2028")
            ),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = codec.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == list(map(pack_ids, expected))
        assert codec.decode(encoded).to_pylist() == [
            tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_handles_edge_case_long_and_duplicate_rows(spark, name):
    rows = [*enumerate(TOKENIZER_EDGE_CASES), (None, "no id"), (5, "one")]
    tokenizer = load_reference_tokenizer(name)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                pack_ids(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
                "clutter",
            )
        )
    docs_df = add_conflicting_columns(
        create_df(spark, rows), "ids", "Decoded"
    ).coalesce(1)
    for result_df in (
        bpe.round_trip(docs_df, name),
        bpe.decode(bpe.encode(docs_df, name), name),
    ):
        assert collect_sorted(
            result_df, "doc_id", "ids", "decoded", "_fields"
        ) == sort_rows(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    lead_byte_id = load_reference_tokenizer(queries.BYTE_TOKENIZER).token_to_id("Ã")
    rows = [(None,), (pack_ids([0, 4_000_000_000, 0]),), (pack_ids([lead_byte_id]),)]
    decoded_df = bpe.decode(
        create_df(spark, rows, pa.schema({"ids": pa.binary()})).coalesce(1),
        queries.BYTE_TOKENIZER,
    )
    assert collect_sorted(decoded_df, "decoded") == sort_rows(
        [("",), ("!!",), ("\ufffd",)]
    )


def test_round_trip_handles_empty_input_without_shuffle(spark):
    result_df = bpe.round_trip(create_df(spark, []), queries.WORD_TOKENIZER)
    assert result_df.collect() == [] and "Exchange" not in get_physical_plan(result_df)


def test_full_cache_retains_oldest_entries():
    cache = BoundedCache(str.upper, capacity=4)
    assert [cache[word] for word in "abcdefg"] == list("ABCDEFG")
    assert len(cache) <= 4 and {"a", "b"} <= cache.keys()


def test_round_trip_query_digests_match_reference(spark, data_dir):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(
        queries.bpe_round_trip(spark, str(data_dir / "sf0.001"))
    ) == sort_rows(expected)
