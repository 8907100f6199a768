"""Bloom filters built with Spark and probed with NumPy.

Each key is represented by its digest: one or more 64-bit hashes, stored as one row of an array.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from starloom.llm.hashing import mix64
from starloom.llm.tasks import Batches, Columns, map_batches


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that can return false positives but never false negatives.

    Attributes:
        words: The bit array, stored as 64-bit words. The number of words is a power of two.
        seeds: One seed per hash function. Filters with different seeds have independent false positives.
    """

    words: np.ndarray
    seeds: np.ndarray

    @classmethod
    def build(
        cls,
        digests: DataFrame,
        n_keys: int,
        error_rate: float,
        max_bytes: int,
        salt: int = 0,
    ) -> "BloomFilter":
        """Build a filter from ``n_keys`` digests. The ``max_bytes`` limit takes precedence over ``error_rate``."""
        target_words = 1 << (filter_bytes(n_keys, error_rate) // 8).bit_length()
        n_words = min(target_words, 1 << max(0, max_bytes.bit_length() - 4))
        n_hashes = max(
            1,
            round(
                min(-math.log2(error_rate), 64 * n_words / max(n_keys, 1) * math.log(2))
            ),
        )
        seeds = mix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64) + np.uint64(salt << 32)
        )

        def set_bits(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                batch_digests = np.stack(
                    [column.to_numpy() for column in batch.columns], axis=1
                ).view(np.uint64)
                for seed in seeds:
                    word_index, bit_index = _probe_positions(
                        batch_digests, seed, n_words
                    )
                    yield {
                        "word": word_index,
                        "bits": (np.uint64(1) << bit_index).view(np.int64),
                    }

        merged = (
            map_batches(digests, set_bits, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(words.view(np.uint64), seeds)

    def claims(self, digests: np.ndarray) -> np.ndarray:
        """Return the row indices of the digests that may be in the set."""
        indices = np.arange(len(digests))
        for seed in self.seeds:
            word_index, bit_index = _probe_positions(digests, seed, len(self.words))
            (hits,) = (
                (self.words[word_index] >> bit_index) & np.uint64(1) != 0
            ).nonzero()
            indices, digests = indices[hits], digests[hits]
        return indices


def filter_bytes(n_keys: int, error_rate: float) -> int:
    """Return the minimum filter size in bytes for ``n_keys`` keys at the given false positive rate."""
    return math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 8)


def _probe_positions(
    digests: np.ndarray, seed: np.uint64, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = seed
    for column in digests.T:
        hashes = mix64(column + hashes)
    return (hashes & np.uint64(n_words - 1)).view(np.int64), hashes >> np.uint64(58)
