"""Word shingling and MinHash signatures for a batch of texts."""

from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from namewatch.llm.batches import lengths_to_offsets


def _generate_odd_constants(label: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(f"{label} {i}".encode()) | 1 for i in range(count)],
        np.uint64,
    )


class MinHash:
    """Compute shingle sets and MinHash signatures, and test pairs against a similarity threshold.

    Two sets are linked if their Jaccard similarity is at least `threshold`. They are compared only if their
    signatures agree in at least `matches` positions. That cutoff keeps the false negative rate under
    `false_negative_rate` for pairs exactly at the threshold. More similar pairs are missed far less often.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        words: int = 5,
        num_hashes: int = 64,
        false_negative_rate: float = 1e-7,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.coordinates = num_hashes
        binomial_cdf = accumulate(
            comb(num_hashes, k) * threshold**k * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        self.matches = sum(
            probability <= false_negative_rate for probability in binomial_cdf
        )
        if not self.matches:
            raise ValueError("so low a threshold needs more coordinates")
        self._word_factors = _generate_odd_constants("word", words)
        self._shufflers = _generate_odd_constants("order", num_hashes).astype(
            np.uint32
        )[:, None]
        self._tags = _generate_odd_constants("coordinate", num_hashes)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes. A text shorter than a shingle is one shingle."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        indices = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )[indices[is_word]]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths())
        ]
        return [
            self._set_of(word_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per hash function, derived from that function and its minimum-hash shingle."""
        high_bits = (shingles >> 32).astype(np.uint32)
        chunk_size = max(2**18 // len(high_bits), 1)
        min_indices = [
            (self._shufflers[i : i + chunk_size] * high_bits).argmin(axis=1)
            for i in range(0, self.coordinates, chunk_size)
        ]
        return (shingles[np.concatenate(min_indices)] ^ self._tags).view(np.int64)

    def links[T](self, overlap: T, size_sum: T) -> T:
        """Return whether pairs meet the Jaccard threshold, given their intersection size and summed set sizes."""
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _set_of(self, words: np.ndarray) -> np.ndarray:
        if not len(words):
            return words
        factors = self._word_factors[: len(words)]
        num_shingles = len(words) - len(factors) + 1
        hashes = np.sort(
            sum(
                words[i : i + num_shingles] * factor for i, factor in enumerate(factors)
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]
