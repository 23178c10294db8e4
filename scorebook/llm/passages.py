"""Deduplicate passages by joining sliding spans of sentences across the corpus.

A span is a window of consecutive sentences just long enough not to repeat by chance. Spans start and end at
every sentence boundary, so they cover all complete sentences of a duplicate passage. A passage pasted into
the middle of a sentence may have too few complete sentences, so the leading and trailing words of a long span
also form spans. Very long sentences get additional spans at content-defined start positions
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

Only hashes and positions are joined. The first occurrence of each span is found with partial aggregation
before the shuffle, which handles skew no matter how many documents contain a passage.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    sort_array,
    struct,
)

from scorebook.llm.documents import DOCUMENT_KEY, select_texts, join_document_results
from scorebook.llm.runtime import configure_workers, materialize_table
from scorebook.operators.joins import lookup_join

_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*+\s)\s*+""")
_WORD = re.compile(r"\S+")

_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_RANGE_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "removed": pa.list_(_RANGE_TYPE),
    }
)


@dataclass(frozen=True)
class SpanSize:
    """Minimum span size: ``sentences`` sentences and ``chars`` characters, or ``ample_chars`` in fewer sentences.

    The first and last ``edge_words`` words also form spans, so a passage twice that long is detected at any position.
    """

    sentences: int = 3
    chars: int = 100
    ample_chars: int = 120
    edge_words: int = 25

    def spans(self, sentences: list[list[str]]) -> set[tuple[int, int]]:
        """Return the shortest spans and edge spans that start or end at each sentence boundary, as word offsets."""
        char_offsets = list(
            accumulate((len(" ".join(words)) for words in sentences), initial=0)
        )
        word_offsets = list(accumulate(map(len, sentences), initial=0))
        spans, n_sentences = set(), len(sentences)
        for boundary, (char_offset, word_offset) in enumerate(
            zip(char_offsets, word_offsets)
        ):
            end = max(
                boundary + self.sentences,
                bisect_left(char_offsets, char_offset + self.chars, boundary),
            )
            if (
                end := min(
                    end,
                    bisect_left(char_offsets, char_offset + self.ample_chars, boundary),
                )
            ) <= n_sentences:
                spans.add((word_offset, word_offsets[end]))
            if word_offset + self.edge_words <= word_offsets[min(end, n_sentences)]:
                spans.add((word_offset, word_offset + self.edge_words))
            start = min(
                boundary - self.sentences,
                bisect_right(char_offsets, char_offset - self.chars, 0, boundary) - 1,
            )
            if (
                start := max(
                    start,
                    bisect_right(
                        char_offsets, char_offset - self.ample_chars, 0, boundary
                    )
                    - 1,
                )
            ) >= 0:
                spans.add((word_offsets[start], word_offset))
            if word_offset - self.edge_words >= word_offsets[max(start, 0)]:
                spans.add((word_offset - self.edge_words, word_offset))
        return spans

    def inner_spans(self, sentences: list[list[str]]) -> set[tuple[int, int]]:
        """Return spans of ``edge_words`` words inside long sentences, as word offsets across all ``sentences``.

        Winnowing selects a span in every window of twice that many words, based only on the window's content.
        """
        spans, width = set(), self.edge_words
        for word_offset, words in zip(
            accumulate(map(len, sentences), initial=0), sentences
        ):
            if window_starts := range(len(words) - 2 * width + 1):
                hashes = [xxhash.xxh32_intdigest(word.encode()) for word in words]
                starts = {
                    word_offset + hashes.index(min(hashes[i : i + width + 1]), i)
                    for i in window_starts
                }
                spans.update((start, start + width) for start in starts)
        return spans


def remove_repeated_passages(
    docs: DataFrame,
    size: SpanSize = SpanSize(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate spans of sentences from each text, keeping the first occurrence in the corpus.

    Occurrences are ordered by document id, then by position in the text. A sentence ends at a line break, or
    at a period, question mark or exclamation mark followed by whitespace. Spans that differ only in whitespace
    are equal. The result contains the deduplicated text, ``n_removed_words``, and the ``removed`` ranges as
    ``start`` and ``end`` code point offsets into the original text. If a passage starts or ends mid-sentence,
    some of its words at that edge may remain.

    Texts that are null, empty or shorter than a span are unchanged. Null ids sort last. Rows with the same id
    and text are treated as one document and get identical results. Other columns pass through unless their
    names collide with the output columns.
    """
    configure_workers(docs.sparkSession)

    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(batch, size) for batch in batches)

    @arrow_udf(
        f"`{text_col}` string, n_removed_words long, removed array<struct<start: long, end: long>>"
    )
    def remove_spans(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        results = pa.array(
            map(_remove_spans, texts.to_pylist(), duplicates.to_pylist()), _RESULT_TYPE
        )
        return pa.StructArray.from_arrays(
            results.flatten(), [text_col, *_RESULT_TYPE.names[1:]]
        )

    utf8_docs = select_texts(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    spans = materialize_table(
        utf8_docs.mapInArrow(
            hash_spans,
            "doc long, version long, since int, until int, hash long, check int",
        ),
        "spans",
    )
    duplicate_hashes = materialize_table(
        spans.groupBy("hash").count().filter(col("count") > 1).select("hash"),
        "repeated",
    )
    occurrences = materialize_table(
        lookup_join(spans, duplicate_hashes, ["hash"], "left_semi"), "occurrences"
    )
    position = struct(*DOCUMENT_KEY, "since")
    first_occurrences = occurrences.groupBy("hash", "check").agg(
        F.min(position).alias("first")
    )
    duplicates = (
        lookup_join(occurrences, first_occurrences, ["hash", "check"])
        .filter(position > col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(col("since") * 2**32 + col("until"))).alias(
                "finding"
            )
        )
    )
    deduplicate_text = partial(remove_spans, make_valid_utf8(text_col))
    return join_document_results(
        docs,
        id_col,
        text_col,
        materialize_table(duplicates, "repeats"),
        deduplicate_text,
    )


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset and the last one's end. Whitespace belongs to the preceding sentence."""
    start = len(text) - len(text.lstrip())
    boundaries = [0, *map(re.Match.end, _SENTENCE_END.finditer(text, start))]
    return (
        boundaries if len(text) in (start, boundaries[-1]) else [*boundaries, len(text)]
    )


def _hash_spans(batch: pa.RecordBatch, size: SpanSize) -> pa.RecordBatch:
    span_counts, word_ranges, digests = [], [], []
    for text in batch["text"].to_pylist():
        sentences = [
            text[start:end].split()
            for start, end in pairwise(find_sentence_boundaries(text or ""))
        ]
        words, spans = list(chain.from_iterable(sentences)), sorted(
            size.spans(sentences) | size.inner_spans(sentences)
        )
        span_counts.append(len(spans))
        word_ranges += spans
        digests += [
            xxhash.xxh3_128_digest(" ".join(words[start:end]).encode())
            for start, end in spans
        ]
    starts, ends = np.array(word_ranges, np.int32).reshape(-1, 2).T
    digest = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
    doc_keys = {
        name: np.repeat(batch[name].to_numpy(), span_counts) for name in DOCUMENT_KEY
    }
    return pa.record_batch(
        doc_keys
        | {
            "since": starts,
            "until": ends,
            "hash": digest["hash"],
            "check": digest["check"],
        }
    )


def _remove_spans(text: str | None, spans: list[int] | None) -> tuple:
    """Return the text with ``spans`` removed, the number of removed words, and the removed character ranges.

    ``spans`` must be sorted. Each is a word range packed into one integer, with its start in the upper 32 bits.
    """
    if not spans:
        return text, 0, []
    merged_spans = []
    for start_word, end_word in (divmod(span, 2**32) for span in spans):
        if merged_spans and start_word <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end_word)
        else:
            merged_spans.append([start_word, end_word])
    offsets = [
        word.start()
        for sentence in pairwise(find_sentence_boundaries(text))
        for word in _WORD.finditer(text, *sentence)
    ]
    offsets.append(len(text))
    removed_ranges = [
        (offsets[start_word], offsets[end_word])
        for start_word, end_word in merged_spans
    ]
    parts, position = [], 0
    for start, end in removed_ranges:
        before = text[position:start]
        # Preserve a line break from the removed range so that the surrounding lines are not merged.
        if (
            before
            and end < len(text)
            and "\n" in text[start:end]
            and "\n" not in before[len(before.rstrip()) :]
        ):
            before = before.rstrip() + "\n"
        parts.append(before)
        position = end
    clean_text = "".join(parts)
    clean_text = (
        clean_text + text[position:] if position < len(text) else clean_text.rstrip()
    )
    return (
        clean_text,
        sum(end_word - start_word for start_word, end_word in merged_spans),
        removed_ranges,
    )
