"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is compatible, meaning
that encoding the pair in isolation yields the same two tokens. The encoder therefore never applies merges.
An Aho-Corasick automaton finds the longest token at each position. The encoder accepts it if it is compatible
with the previous token, otherwise tries progressively shorter ones, and backtracks when none remain. Dead-end
positions are never revisited, so the running time is linear in the word length.

Normalization and pre-tokenization follow the tokenizer file and are delegated to the ``tokenizers``
library, whose Unicode tables determine the result. No shuffle is required.
"""

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from scorebook.llm.buffers import gather_and_concat, flatten_bytes
from scorebook.llm.chunks import (
    TOKEN_ID_BYTES,
    BoundedCache,
    encode_by_chunks,
    load_tokenizer,
    pack_ids,
    broadcast_tokenizer,
)
from scorebook.llm.documents import with_struct_fields

# Each worker's pair compatibility cache is populated lazily and cleared when it reaches this size.
PAIR_CACHE_SIZE = 300_000
WORD_CACHE_SIZE = 300_000

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column with the full text's token ids, packed as little-endian unsigned 32-bit integers.

    Null or empty text produces no ids. Special tokens are not added, but are recognized if they appear in
    the text. Rows are encoded independently, so duplicates are preserved. An existing ``ids`` column is
    replaced; all other columns pass through unchanged, including nulls.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("binary")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _get_codec(tokenizer_broadcast.value).encode(texts)

    return docs.withColumn("ids", bpe_encode(text_col))


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode packed token ids, adding or replacing the ``decoded`` column.

    Null decodes to an empty string, and unknown ids are skipped.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return _get_codec(tokenizer_broadcast.value).decode(ids)

    return docs.withColumn("decoded", bpe_decode(ids_col))


def round_trip(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Perform :func:`encode` followed by :func:`decode` in a single UDF call."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("ids binary, decoded string")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        codec = _get_codec(tokenizer_broadcast.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return with_struct_fields(docs, bpe_round_trip(text_col))


class BacktrackingEncoder:
    """Encodes single words of ``vocabulary`` symbols, with the same result as applying ``merges`` in order."""

    # Code point offset that marks a symbol as the last in a word.
    _WORD_END = 0x1000

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        word_suffix: str = "",
    ):
        self._size = max(vocabulary.values()) + 1
        self._end_shift = self._WORD_END if word_suffix else 0
        self._merge_rank = {
            vocabulary[left] * self._size + vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._never = len(merges)
        self._rank, self._left, self._right = ([-1] * self._size for _ in range(3))
        self._compatible: dict[int, bool] = {}

        symbols = [token for token in vocabulary if len(token) == 1]
        id_to_token = {vocabulary[symbol]: symbol for symbol in symbols}
        id_to_token |= {
            vocabulary[symbol + word_suffix]: self._ended(symbol) for symbol in symbols
        }
        for rank, (left, right) in enumerate(merges):
            left_id, right_id, token_id = (
                vocabulary[left],
                vocabulary[right],
                vocabulary[left + right],
            )
            # Skip unreachable merges, which are always preempted by an earlier merge.
            if (
                left_id in id_to_token
                and right_id in id_to_token
                and self._stay_apart(left_id, right_id, rank)
            ):
                id_to_token[token_id] = id_to_token[left_id] + id_to_token[right_id]
                self._rank[token_id], self._left[token_id], self._right[token_id] = (
                    rank,
                    left_id,
                    right_id,
                )

        self._automaton = ahocorasick.Automaton()
        self._length, self._shorter = [0] * self._size, [-1] * self._size
        token_to_id = {token: token_id for token_id, token in id_to_token.items()}
        for token_id, token in id_to_token.items():
            self._automaton.add_word(token, (token_id, len(token) - 1))
            self._length[token_id] = len(token)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (token_to_id[prefix] for prefix in prefixes if prefix in token_to_id),
                -1,
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        lengths = self._length
        prefix_ids = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size
        longest_match = [-1] * len(word)
        for last_index, (token_id, offset) in self._automaton.iter(self._ended(word)):
            longest_match[last_index - offset] = token_id
        dead_end = bytearray(len(word) + 1)
        token_ids = []
        position = 0
        token_id = longest_match[0]
        while True:
            if token_id < 0:
                dead_end[position] = True
                token_id = token_ids.pop()
                position -= lengths[token_id]
            elif not dead_end[end := position + lengths[token_id]]:
                is_compatible = (
                    pair_cache.get(token_ids[-1] * vocab_size + token_id)
                    if token_ids
                    else True
                )
                if is_compatible or (
                    is_compatible is None and self._learn_pair(token_ids[-1], token_id)
                ):
                    token_ids.append(token_id)
                    if end == len(word):
                        return token_ids
                    position, token_id = end, longest_match[end]
                    continue
            token_id = prefix_ids[token_id]

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _learn_pair(self, left_id: int, right_id: int) -> bool:
        if len(self._compatible) >= PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left_id * self._size + right_id] = (
            self._stay_apart(left_id, right_id, self._never)
        )
        return is_compatible

    def _stay_apart(self, left_id: int, right_id: int, rank_limit: int) -> bool:
        """Return whether no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order, checking the pair at the boundary at each step.
        """
        token_rank = self._rank
        merge_rank = self._merge_rank
        vocab_size = self._size
        while merge_rank.get(left_id * vocab_size + right_id, rank_limit) >= rank_limit:
            if token_rank[left_id] > token_rank[right_id]:
                rank_limit = token_rank[left_id]
                left_id = self._right[left_id]
            elif token_rank[right_id] >= 0:
                # Equal-rank merges apply left to right, so the one crossing the boundary wins the tie.
                rank_limit = token_rank[right_id] + 1
                right_id = self._left[right_id]
            else:
                return True
        return False


class BpeCodec:
    """Batch encoder and decoder built from a byte-level BPE tokenizer's JSON config."""

    def __init__(self, content: str):
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder_type not in (None, "ByteLevel")
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        empty_vocab_overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = load_tokenizer(json.dumps(config | empty_vocab_overrides))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._words = BoundedCache(
            lambda word: pack_ids(encoder.encode(word)), WORD_CACHE_SIZE
        )
        self._chunks = BoundedCache(self._encode_chunk)

        # If no decoder is configured, decoding joins the raw vocabulary tokens with spaces.
        self._spaced = decoder_type is None
        id_to_bytes = {
            token_id: self._entry(token)
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._table = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_chunks(texts, self._chunks)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode ids by gathering token bytes from the lookup table, a single buffer with one offset per id."""
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view("<u4"), len(self._table) - 1)
        decoded_bytes = gather_and_concat(self._table, ids, offsets // TOKEN_ID_BYTES)
        if self._spaced:
            return pc.binary_replace_slice(decoded_bytes, 0, 1, b"").cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for part in self._around_special(chunk.decode(errors="replace")):
            if part in self._special:
                ids.append(pack_ids([self._special[part]]))
            else:
                ids += [
                    self._words[word] for word, _ in self._split(self._normalize(part))
                ]
        return b"".join(ids)

    def _entry(self, token: str) -> bytes:
        if self._spaced:
            return f" {token}".encode()
        alphabet = byte_alphabet()
        return (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[str, int]:
    """Map each byte-level vocabulary symbol to its byte value.

    Printable bytes other than space keep their own code point; the rest use code points from 256 up.
    """
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(printable_bytes))
    return {chr(byte): byte for byte in printable_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


@lru_cache(maxsize=1)
def _get_codec(content: str) -> BpeCodec:
    return BpeCodec(content)
