"""Pack documents into training sequences using best-fit decreasing, splitting only those over capacity.

Pieces are assigned in descending order of length, each to the open sequence with the smallest remaining capacity
that fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time (Ding et
al., "Fewer Truncations Improve Language Modeling", 2024).

Pieces of equal length are interchangeable, so the search only needs a count per length. Spark counts and ranks the
pieces, then joins them to the packing plan. The result matches a single best-fit pass over the whole corpus
regardless of partitioning, and the size of the plan is bounded by the capacity alone.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from scorebook.llm.bpe import byte_alphabet
from scorebook.llm.chunks import (
    TOKEN_ID_BYTES,
    BoundedCache,
    encode_by_chunks,
    load_tokenizer,
    pack_ids,
    broadcast_tokenizer,
)
from scorebook.llm.documents import get_unused_column_name
from scorebook.llm.expressions import let
from scorebook.llm.runtime import materialize_table
from scorebook.operators.ordered import add_row_numbers

# Regex that a byte-level pre-tokenizer uses to split text into words.
_BYTE_LEVEL_WORDS = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``ids``: the text's packed token ids followed by ``eos_token_id``. Null text is treated as empty."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return encode_by_chunks(texts, _get_chunk_encoder(tokenizer_broadcast.value))

    return docs.withColumn(
        "ids", concat(encode_texts(text_col), lit(pack_ids([eos_token_id])))
    )


def split_into_pieces(
    docs: DataFrame, capacity: int, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Return one row per piece: document id, zero-based ``piece``, ``start``, ``length`` and packed ``ids``.

    Only the first piece can be shorter than ``capacity``. Rows are split independently, so null and duplicate
    document ids are preserved. Rows without token ids produce no pieces. Other columns are dropped.
    """

    def build_pieces(ids):
        n_tokens = (F.length(ids) / TOKEN_ID_BYTES).cast("long")
        shortfall = pmod(-n_tokens, lit(capacity))

        def build_piece(index):
            start = greatest(index * capacity - shortfall, lit(0))
            length = (index + 1) * capacity - shortfall - start
            piece_ids = substring(
                ids,
                (start * TOKEN_ID_BYTES + 1).cast("int"),
                (length * TOKEN_ID_BYTES).cast("int"),
            )
            return struct(
                index.cast("int").alias("piece"),
                start.alias("start"),
                length.alias("length"),
                piece_ids.alias("ids"),
            )

        return when(
            n_tokens > 0,
            transform(sequence(lit(0), ceil(n_tokens / capacity) - 1), build_piece),
        )

    return docs.select(id_col, inline(let(col(ids_col), build_pieces)))


def assign_sequences(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the piece's ``offset`` in that sequence.

    ``length`` must be between 1 and ``capacity``. Ties on length are broken by the ``order`` columns, nulls
    first, and duplicate rows each get their own position. Existing ``sequence_id`` and ``offset`` columns are
    replaced; other columns pass through. Empty input returns no rows.
    """
    tiebreak_cols = [f"tie_{index}" for index in range(len(order))]
    keyed_pieces = materialize_table(
        pieces.select(
            (-col("length")).cast("long").alias("decreasing"),
            *(col(name).alias(alias) for name, alias in zip(order, tiebreak_cols)),
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("piece"),
        ),
        "pieces",
    )
    length = -col("decreasing")
    counts = dict(
        keyed_pieces.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}."
        )

    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in pack_best_fit(counts, capacity)], schema
    )
    ranked = add_row_numbers(
        keyed_pieces, ["decreasing", *tiebreak_cols, "serial"], "rank", after=-1
    )
    relative_rank = col("rank") - col("first_rank")
    assigned = ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(plan)),
        (length == col("length"))
        & (relative_rank >= 0)
        & (relative_rank < col("pieces")),
    )
    position_cols = {
        "sequence_id": col("first_sequence")
        + call_function("div", relative_rank, col("per_sequence")),
        "offset": col("filled") + relative_rank % col("per_sequence") * length,
    }
    passthrough_cols = [
        col("piece")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in position_cols
    ]
    return assigned.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in position_cols.items()),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and the start ``offsets`` of its pieces."""
    parts_col = get_unused_column_name(pieces, "parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias(parts_col)
    )
    ids = aggregate(
        col(parts_col)["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col(parts_col)["offset"].alias("offsets")
    )


class Placement(NamedTuple):
    """Assignment of consecutively ranked, equal-length pieces to consecutive sequences holding ``filled`` tokens each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit placements for ``counts[length]`` pieces of each length, longest first.

    A sequence that receives a piece remains the best fit until it cannot hold another of that length. Each
    length splits off at most two sequence ranges, so there are fewer than ``(capacity + 2) ** 2`` placements.
    """
    sequences = OpenSequences(capacity)
    sequences.add(capacity, range(sum(counts.values())))
    rank = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, id_range = sequences.take_tightest(length)
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(len(id_range), n_remaining // per_sequence)
            yield Placement(
                length,
                rank,
                n_used * per_sequence,
                id_range.start,
                per_sequence,
                capacity - free_space,
            )
            sequences.add(free_space, id_range[n_used:])
            sequences.add(free_space - per_sequence * length, id_range[:n_used])
            rank = rank + n_used * per_sequence
            n_remaining = n_remaining - n_used * per_sequence


class OpenSequences:
    """Ranges of sequence ids grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, id_range: range) -> None:
        if id_range and free_space:
            self._runs[free_space].append(id_range)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop an id range with the least free space that fits ``length``, returning the free space and the range."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        id_range = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, id_range

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


@lru_cache(maxsize=1)
def _get_chunk_encoder(content: str) -> BoundedCache:
    """Return a cached chunk encoder that produces the same ids as the ``tokenizers`` library.

    ``tiktoken`` is several times faster, so it is used where the two agree: for Latin-script chunks without
    special tokens, given a plain byte-level vocabulary whose ids are in merge order.
    """
    tokenizer = load_tokenizer(content)
    config = json.loads(content)

    def encode_with_tokenizers(chunk: bytes) -> bytes:
        return pack_ids(
            tokenizer.encode(
                chunk.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    if not _is_plain_byte_level(config):
        return BoundedCache(encode_with_tokenizers)
    alphabet = byte_alphabet()
    ranks = {
        bytes(map(alphabet.get, token)): rank
        for token, rank in config["model"]["vocab"].items()
    }
    fast_encoder = tiktoken.Encoding(
        "chunks", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}
    )
    special_patterns = [
        re.escape(token["content"].encode()) for token in config["added_tokens"]
    ]
    needs_fallback = re.compile(b"|".join([rb"[\xc9-\xff]", *special_patterns])).search

    def encode_with_fallback(chunk: bytes) -> bytes:
        if needs_fallback(chunk):
            return encode_with_tokenizers(chunk)
        return pack_ids(fast_encoder.encode_ordinary(chunk.decode(errors="replace")))

    return BoundedCache(encode_with_fallback)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex")
    ):
        return False
    if (
        model["type"] != "BPE"
        or model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return merged_ids == list(range(256, len(model["vocab"])))
