"""Bloom filter cascade (Larisch et al. 2017): exact membership tests for all keys in a known universe.

The first level stores the member keys. The second stores the first level's false positives from the rest of the
universe, the third stores the members that are false positives of the second, and so on until a level has none.
A key is a member if it matches an odd number of levels before the first miss.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from starloom.llm.bloom import BloomFilter, filter_bytes
from starloom.storage.scratch import Scratch

# Each level requires a separate pass, so later levels use a few extra bits per key to reduce the number of levels.
_LATER_LEVEL_ERROR_RATE = 1 / 16
_MAX_LEVELS = 64


@dataclass(frozen=True)
class Cascade:
    """A cascade of Bloom filters. Results may be wrong for keys outside the universe."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
    ) -> "Cascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column.

        The universe is scanned once and may contain duplicates. Only keys that pass the first level are shuffled,
        for an exact anti join against the members.

        Args:
            universe_size: An upper estimate of the number of keys in the universe.
            max_bytes: The maximum size of each level.
        """
        levels: list[BloomFilter] = []
        with Scratch(members.sparkSession) as scratch:
            included, stats = scratch.save(members.select("key").distinct())
            excluded, error_rate = universe.select("key"), _first_level_error_rate(
                stats["row_count"], universe_size
            )
            while stats["row_count"]:
                if len(levels) == _MAX_LEVELS:
                    raise ValueError(
                        f"levels of {max_bytes} bytes cannot tell the listed keys from the others"
                    )
                digests = included.select(*key_digest(col("key")))
                levels.append(
                    BloomFilter.build(
                        digests, stats["row_count"], error_rate, max_bytes, len(levels)
                    )
                )
                false_positives = _filter_positive_keys(excluded, levels[-1])
                if len(levels) == 1:
                    false_positives = false_positives.distinct().join(
                        included, "key", "left_anti"
                    )
                excluded, error_rate = included, _LATER_LEVEL_ERROR_RATE
                included, stats = scratch.save(false_positives)
        return cls(tuple(levels))

    def lists(self, digests: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating which rows of ``digests`` are members."""
        is_member = np.zeros(len(digests), bool)
        indices = np.arange(len(digests))
        for level in self.levels:
            indices = indices[level.claims(digests[indices])]
            is_member[indices] ^= True
        return is_member


def key_digest(key: Column) -> list[Column]:
    """Return a key's 128-bit digest as two columns. A collision can fail the build but never causes a wrong result."""
    return [xxhash64(lit(half), key).alias(f"half_{half}") for half in (1, 2)]


def first_level_bytes(n_members: int, universe_size: int) -> int:
    """Return the size in bytes required by the first level, which is the largest."""
    return filter_bytes(n_members, _first_level_error_rate(n_members, universe_size))


def _first_level_error_rate(n_members: int, universe_size: int) -> float:
    """Return the error rate at which the first level yields about as many false positives as it has keys."""
    return min(_LATER_LEVEL_ERROR_RATE, max(n_members, 1) / max(universe_size, 1))


def _filter_positive_keys(keys: DataFrame, level: BloomFilter) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    @arrow_udf("boolean")
    def might_contain(first_half: pa.Array, second_half: pa.Array) -> pa.Array:
        digests = np.stack(
            [first_half.to_numpy(), second_half.to_numpy()], axis=1
        ).view(np.uint64)
        return pa.array(Cascade((broadcast_level.value,)).lists(digests))

    return keys.filter(might_contain(*key_digest(col("key"))))
