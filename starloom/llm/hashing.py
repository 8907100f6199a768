"""Vectorised hashing of characters, words and n-grams. All hashes are unsigned 64-bit and wrap on overflow."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starloom.llm.tasks import SLICE_BYTES, lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 4 * SLICE_BYTES
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Scripts written without spaces. Each of their characters is tokenized as one word and flagged with a high bit.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_UNSPACED_FLAG = 1 << 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every input bit affects all output bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class KarpRabin:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers, self._inverses = (
            _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
        )
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * powers[:size], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, in order."""
        differences = self._sums[length:] - self._sums[:-length]
        differences *= self._inverses[: len(differences)]
        return mix64(differences)


def normalize_code_points(
    texts: pa.Array, alphabet: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points, mapping anything outside the character class ``alphabet`` to 0.

    Each text is padded with a zero on both sides. Returns the concatenated code points and the boundary offsets
    of the padded texts.
    """
    padded = "".join(f" {text or ''} " for text in texts.to_pylist())
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 2)
    return (
        _build_case_fold_table(alphabet).take(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ),
        offsets,
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where a word is a case-insensitive sequence of letters, marks and digits.

    Attributes:
        owners: Index of the text that each word belongs to.
        starts: Code point offset of each word in the concatenated texts; ``origins`` holds each text's offset.
        ends: Exclusive end offset of each word.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    characters: KarpRabin

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into words. A null text produces no words."""
        code_points, offsets = normalize_code_points(texts, r"[\p{L}\p{M}\p{N}]")
        is_word_char = code_points != 0
        is_spaced_script = is_word_char & (code_points < _UNSPACED_FLAG)
        is_boundary = ~(is_spaced_script[1:] & is_spaced_script[:-1])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(text_indices, starts, ends, offsets[:-1] + 1, KarpRabin(code_points))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``prefix_length`` characters if given."""
        return self.characters.spans(
            self.starts,
            (
                np.minimum(self.ends, self.starts + prefix_length)
                if prefix_length
                else self.ends
            ),
        )


def count_set_bits(
    group_ids: np.ndarray, masks: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count how many masks in each group have each bit set. A mask is a row of bytes in little-endian bit order."""
    bin_offsets = group_ids * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * num_groups).reshape(
            num_groups, 256
        )
        for column in masks.T
    )
    return np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


@cache
def _build_case_fold_table(alphabet: str) -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    lowercased = np.frombuffer(
        pc.utf8_lower(all_chars).as_py().encode("utf-32-le"), np.uint32
    ).copy()
    for match in regex.finditer(f"{_UNSPACED_SCRIPTS}+", all_chars):
        lowercased[match.start() : match.end()] |= _UNSPACED_FLAG
    table = np.zeros_like(code_points)
    for match in regex.finditer(f"{alphabet}+", all_chars):
        table[match.start() : match.end()] = lowercased[match.start() : match.end()]
    return table
