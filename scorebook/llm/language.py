"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed. Each longer known context adds an escape cost, weighted by its number of distinct
bytes (method C), and excludes those bytes from the shorter contexts. The statistics are not updated during
scoring, and the language with the shortest code length is predicted.

An n-gram (a byte and its context) is packed into one integer: nine bits per byte, the most recent in the
lowest bits, with 0 as padding before the start of the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, octet_length, xxhash64

from scorebook.llm.buffers import flatten_bytes
from scorebook.llm.documents import with_struct_fields
from scorebook.llm.runtime import configure_workers, materialize_table
from scorebook.operators.joins import lookup_join

UNDETERMINED = "und"

_PLACE = 9
_MAX_ORDER = 6

# Number of bytes converted to n-grams at a time, regardless of text length.
_WINDOW = 2**21

# Costs are quantized to multiples of this many bits, so their sums are exact and independent of row batching.
_RESOLUTION = 2.0**-24


class ContextLevel(NamedTuple):
    """All contexts of one length: sorted keys and the cost in bits of each byte or escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, each stored as levels from the empty context up to ``order`` bytes."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, first_text, starts in _iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for language_idx, tree in enumerate(self.trees.values()):
                bits = np.add.reduceat(
                    _compute_ngram_bits(tree, unique_ngrams)[inverse], starts
                )
                lengths[first_text : first_text + len(starts), language_idx] += bits
        return lengths


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    sample_bytes: int = 32_000_000,
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on whole labelled texts.

    ``sample_bytes`` is split evenly across languages and bounds the model size. Distinct texts are sampled in
    hash order until each language's byte budget is reached. Rows without a label or text are ignored.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {_MAX_ORDER}.")
    configure_workers(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    sample = _sample_training_texts(
        labelled.filter((col("lang") != UNDETERMINED) & (col("text") != "")),
        sample_bytes,
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for ngrams, _, _ in _iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    ngrams, counts = np.unique(
                        ngrams[_ngram_suffix(ngrams, 1) != 0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == language)
        trees[language] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, ``bits_per_byte`` and ``accepted``.

    Each text is scored as a whole, and ties go to the language that sorts first. A text is accepted if its
    score is at least ``min_score`` and the predicted language's model compresses it, which excludes unknown scripts.

    Text that is null or has no letters is labelled ``und`` with score 0 and rejected. A model with no languages
    labels every text ``und`` and accepts those containing a letter, since it has no basis for rejecting them.
    Rows are scored independently. Other columns pass through unless an output column has the same name.
    """
    broadcast_model = configure_workers(docs.sparkSession).sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double, accepted boolean")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            broadcast_model.value, texts.cast(pa.string()).fill_null(""), min_score
        )

    return with_struct_fields(docs, predict_language_udf(text_col))


def _predict_languages(
    model: LanguageModel, texts: pa.Array, min_score: float
) -> pa.StructArray:
    accepted = pc.match_substring_regex(texts, r"\pL").to_numpy(False, writable=True)
    is_scorable = accepted & bool(model.trees)
    best_idx = np.full(len(texts), len(model.trees))
    score = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if is_scorable.any():
        scorable_texts = texts.filter(is_scorable)
        lengths = model.code_lengths(scorable_texts)
        min_lengths = lengths.min(axis=1)
        best_idx[is_scorable] = lengths.argmin(axis=1)
        score[is_scorable] = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
        bits_per_byte[is_scorable] = (
            min_lengths / pc.binary_length(scorable_texts).to_numpy()
        )
        accepted &= (score >= min_score) & (bits_per_byte < 8)
    predictions = pa.array([*model.trees, UNDETERMINED]).take(best_idx)
    return pa.StructArray.from_arrays(
        [
            predictions,
            pa.array(score),
            pa.array(bits_per_byte, mask=~is_scorable),
            pa.array(accepted),
        ],
        ["lang_pred", "score", "bits_per_byte", "accepted"],
    )


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts per language in hash order, up to and including the one that fills its byte budget."""
    hashed = labelled.withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "bytes": octet_length("text")}
    )
    totals = hashed.groupBy("lang").agg(
        F.sum("bytes").alias("total"), F.min("draw").alias("lowest")
    )
    totals = materialize_table(totals, "languages")
    byte_budget = sample_bytes / max(totals.count(), 1)
    # Prefilter so that only about twice the budget is shuffled and sorted, in one task per language.
    candidates = lookup_join(hashed, totals, ["lang"]).filter(
        col("draw") <= greatest("lowest", 2 * byte_budget / col("total"))
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.distinct()
        .withColumn("before", cumulative_bytes - col("bytes"))
        .filter(col("before") < byte_budget)
        .select("lang", "text")
    )


def _build_context_tree(
    max_order_ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    levels = []
    # Start from the order -1 model: each of the 256 bytes has a count of one, and there is no escape.
    parent_ngrams = np.arange(1, 257)
    parent_counts = np.ones(256)
    parent_weights = np.full(256, 256.0)
    for length in range(order + 1):
        ngrams, inverse = np.unique(
            _ngram_suffix(max_order_ngrams, length + 1), return_inverse=True
        )
        counts = np.bincount(inverse, ngram_counts)
        contexts, first_idx, context_idx, n_distinct = np.unique(
            ngrams >> _PLACE, True, True, True
        )
        weights = np.bincount(context_idx, counts) + n_distinct
        # Excluding a context's bytes from its parent scales all remaining probabilities by the same factor,
        # so that factor can be included in the escape cost.
        parent_idx = np.searchsorted(
            parent_ngrams, _ngram_suffix(ngrams, max(length, 1))
        )
        remaining_mass = (
            1
            - np.bincount(context_idx, parent_counts[parent_idx])
            / parent_weights[parent_idx[first_idx]]
        )
        levels.append(
            ContextLevel(
                ngrams,
                np.log2(weights[context_idx] / counts),
                contexts,
                np.log2(weights / n_distinct * remaining_mass),
            )
        )
        parent_ngrams = ngrams
        parent_counts = counts
        parent_weights = weights[context_idx]
    return levels


def _compute_ngram_bits(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte, given its context."""
    bits = np.zeros(len(ngrams))
    pending = np.flatnonzero(_ngram_suffix(ngrams, 1))
    for length, level in reversed(list(enumerate(tree))):
        suffixes = _ngram_suffix(ngrams[pending], length + 1)
        indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
        bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
        pending = pending[~ngram_found]
        indices, context_found = _search_sorted_keys(
            level.contexts, suffixes[~ngram_found] >> _PLACE
        )
        bits[pending[context_found]] += level.escape_bits[indices[context_found]]
    bits[pending] += 8
    return np.round(bits / _RESOLUTION) * _RESOLUTION


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield each window's n-grams, the index of its first text and the start offset of each text within it.

    N-grams that end in 0 are padding between texts.
    """
    data, offsets = flatten_bytes(texts)
    symbols = np.insert(data + np.uint16(1), np.repeat([0, *offsets[:-1]], order), 0)
    starts = offsets[:-1] + order * np.arange(len(texts))
    for begin in range(0, len(symbols) - order, _WINDOW):
        end = min(begin + _WINDOW, len(symbols) - order)
        ngrams = symbols[begin:end].astype(np.int64)
        for position in range(1, order + 1):
            ngrams <<= _PLACE
            ngrams |= symbols[begin + position : end + position]
        first_text, last_text = np.searchsorted(starts, [begin, end - 1], "right") - 1
        yield ngrams, first_text, np.maximum(
            starts[first_text : last_text + 1] - begin, 0
        )


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << _PLACE * length) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
