"""Shingle sets, their MinHash signatures, and the sequential Bayesian test that compares two signatures."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum number of shingles to permute at once for long texts.
_SHINGLE_BATCH_SIZE = 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. The false negative rate is at most ``miss_probability``, and much lower for pairs
    above the threshold. This error budget is split evenly between LSH banding and candidate pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Threshold and miss probability must lie between 0 and 1, and shingles must have words."
            )

    @cached_property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-self.threshold**self.band_hashes)
        )

    @cached_property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned."""
        # A pair at the threshold has this few matches with probability at most posterior / (1 - threshold).
        bound = self.miss_probability / 2 / self.batches * (1 - self.threshold)
        hash_counts = [self.batch_hashes * (batch + 1) for batch in range(self.batches)]
        return [
            next(m for m in range(n + 1) if self.posterior(m, n) >= bound)
            for n in hash_counts
        ]

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return the posterior probability that the similarity meets the threshold, given a uniform prior.

        This tail of a beta distribution equals a binomial sum (Satuluri and Parthasarathy, "Bayesian
        Locality Sensitive Hashing for Fast Similarity Search", 2012).
        """
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(num_matches + 1)
        )

    def survivors(
        self, sketch: np.ndarray, sketches: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` (indices into ``sketches``) left after batch-wise pruning against ``sketch``."""
        matches = np.zeros(len(candidates), np.intp)
        for batch, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch_slice = slice(
                batch * self.batch_hashes, (batch + 1) * self.batch_hashes
            )
            matches += (sketches[candidates, batch_slice] == sketch[batch_slice]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def holds(self, left: frozenset, right: frozenset) -> bool:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        overlap = len(left & right)
        return overlap * self._ratio.denominator >= self._ratio.numerator * (
            len(left) + len(right) - overlap
        )

    def shingles(self, text: bytes) -> Iterable[tuple[bytes, ...]]:
        """Return word n-grams after ASCII lowercasing and whitespace splitting. A short text yields one shingle."""
        words = text.lower().split()
        return zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )

    def sign(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's shingle set size and digest, LSH band keys, and sketch (one byte per MinHash value)."""
        signatures = np.full((len(texts), len(self._multipliers)), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for signature, hashes in zip(signatures, self._shingle_hashes(texts)):
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes))
            hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes32[start : start + _SHINGLE_BATCH_SIZE, None]
                    * self._multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        band_keys = np.tile(
            np.arange(self.bands, dtype=np.uint64) * _HASH_MULTIPLIER, (len(texts), 1)
        )
        for row in range(self.band_hashes):
            band_keys = _mix_hashes(
                band_keys + signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": pa.array(list(band_keys.view(np.int64)), pa.list_(pa.int64())),
            "sketch": pa.array(
                list(map(bytes, signatures.astype(np.uint8))), pa.binary()
            ),
        }

    def _shingle_hashes(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        tokenized = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        words = tokenized.flatten().cast(pa.binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        counts = np.bincount(
            tokenized.value_parent_indices().to_numpy()[non_empty], minlength=len(texts)
        )
        encoded = words.filter(non_empty).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        # Zero-pad every text so that short texts still produce one full shingle.
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()],
            np.repeat(counts.cumsum(), self.shingle_words),
            0,
        )
        hashes = np.zeros(max(len(padded) - self.shingle_words, 0), np.uint64)
        for offset in range(self.shingle_words):
            hashes = _mix_hashes(hashes + padded[offset : offset + len(hashes)])
        start = 0
        for count in counts.tolist():
            text_hashes = np.sort(
                hashes[
                    start : start + max(count - self.shingle_words + 1, min(count, 1))
                ]
            )
            yield np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )
            start += count + self.shingle_words

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.batches * self.batch_hashes + 1, dtype=np.uint64)
        return _mix_hashes(_mix_hashes(seeds)).astype(np.uint32) | np.uint32(1)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
