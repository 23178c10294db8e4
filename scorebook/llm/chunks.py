"""Tokenize a batch of texts by tokenizing each distinct word only once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format trainers read.
"""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorebook.llm.buffers import gather_and_concat, split_bytes, flatten_bytes
from scorebook.llm.runtime import configure_workers

TOKEN_ID_BYTES = 4

# Limits on entry count and key length keep each worker's chunk cache to about 80 MB.
CHUNK_CACHE_SIZE = 500_000
MAX_CACHE_KEY_BYTES = 40


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file. Relative paths resolve against ``TOKENIZER_DIR``."""
    content = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
        encoding="utf-8"
    )
    tokenizer = load_tokenizer(content)
    sample_chunks = ["It's", " 12", "  o'clock,", " \n", "said", " she."]
    full_ids, *chunk_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("".join(sample_chunks), *sample_chunks)
    )
    if full_ids != sum(chunk_ids, []):
        raise ValueError(f"The tokens of {tokenizer_file} reach across words.")
    return configure_workers(spark).sparkContext.broadcast(content)


def load_tokenizer(content: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BoundedCache(dict):
    """Memoizes ``compute`` for up to ``capacity`` short keys.

    When full, it evicts the newest half of its entries, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable, capacity: int = CHUNK_CACHE_SIZE):
        self.compute = compute
        self.capacity = capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= MAX_CACHE_KEY_BYTES:
            if len(self) >= self.capacity:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[key] = value
        return value


def encode_by_chunks(texts: pa.Array, chunk_cache: BoundedCache) -> pa.Array:
    """Return each text's packed ids by looking up its UTF-8 chunks in ``chunk_cache``. Null text produces no ids."""
    data, offsets = flatten_bytes(texts)
    boundary_mask = np.append(_find_spaces_after_words(data), False)
    boundary_mask[offsets] = True
    chunk_offsets = np.flatnonzero(boundary_mask)
    chunks = split_bytes(data, chunk_offsets).dictionary_encode()
    ids = pa.array(
        list(map(chunk_cache.__getitem__, chunks.dictionary.to_numpy(False))),
        pa.large_binary(),
    )
    return gather_and_concat(
        ids, chunks.indices, np.searchsorted(chunk_offsets, offsets)
    ).cast(pa.binary())


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a character whose UTF-8 lead byte rules out whitespace."""
    mask = data == ord(" ")
    space_indices = np.flatnonzero(mask)
    prev1, prev2, prev3 = (
        data[np.maximum(space_indices - lookback, 0)] for lookback in (1, 2, 3)
    )
    mask[space_indices] = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | ((prev3 > 0xE3) & (prev3 < 0xF0))
        | (prev3 == 0xE0)
    )
    return mask
