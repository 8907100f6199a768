"""Encode text to token ids with a ``tokenizers`` vocabulary file, tokenising each distinct word only once.

These tokenizers split text into words before merging bytes, so a text's ids are the concatenation of its words'
ids. Most words in a corpus are repeats, and a cache lookup is several times faster than tokenising.
Most cache misses are alphabetic words that need no further splitting, so they go directly to the tokenizer's model.
"""

import os
from array import array
from functools import lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.tasks import BATCH_BYTES, flatten_bytes

# Use larger slices than usual, since each one is matched against the entire word cache.
TOKENIZE_BATCH_BYTES = BATCH_BYTES
REMEMBERED_BYTES = 24 << 20

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 4096

# A plain word consists of Latin-1 letters with an optional leading space.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"

# In UTF-8, each of these letters is either one ASCII byte or this lead byte plus a continuation byte.
_ACCENTED_LEAD_BYTE = 0xC3
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_LETTER_END_BYTE = np.isin(
    np.arange(256), [letter.encode()[-1] for letter in _LETTERS]
)

# Punctuation that ends a plain word. Excludes apostrophes (contractions) and angle brackets (special tokens).
_PUNCTUATION = '!"#$%&()*+,-./:;=?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Covers every kind of word boundary, to detect tokenizers whose ids depend on context across a boundary.
_PROBE_TEXT = 'It\'s one of the 1234 words, e.g.\nin a\nÉCOLE, or\nthe café.\n\n  Twice,  or\t"more"...\r\nEnd. \n'


class Vocabulary:
    """A tokenizer definition, broadcast to the executors once, and the end-of-document token id.

    No special tokens are added. Those defined in the tokenizer file are recognised when they appear in a text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        ids, offsets = _get_word_encoder(self._definition.value).encode(
            texts.fill_null("")
        )
        # Each slice allocates a slightly larger copy of the word cache, and the allocator would retain them all.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _WordEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            {"word": pa.array([], pa.large_string()), "ids": pa.array([], pa.binary())}
        )
        self._met_again = np.zeros(0, bool)
        self._spelling = _infer_character_mapping(self._tokenizer)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                " and ".join(
                    ["word".join(f" {_PUNCTUATION}"), *added_tokens, _PROBE_TEXT]
                )
            ]
        )
        self._by_word = True
        self._by_word = (
            self.encode(probe)[0].tobytes() == self._tokenise(probe)[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(text_bytes)] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. They are cached in Arrow, which is far more compact than a dict."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
        cache = pa.concat_batches(
            [self._known, pa.record_batch({"word": misses, "ids": self._learn(misses)})]
        )
        was_hit = self._met_again | (word_indices >= 0)
        if cache.nbytes <= REMEMBERED_BYTES:
            self._known, self._met_again = cache, np.pad(was_hit, (0, len(misses)))
        else:
            # The cache is full: keep only the words that have had a hit since the last eviction.
            self._known, self._met_again = self._known.filter(was_hit), np.zeros(
                was_hit.sum(), bool
            )
        return cache["ids"].take(cache_rows)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenise uncached words. Plain words skip normalisation and pre-tokenisation, which dominate the cost."""
        if self._spelling is None:
            return self._tokenise(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        mapped_words = (
            word.translate(self._spelling)
            for word in words.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        token_lists = map(self._tokenizer.model.tokenize, mapped_words)
        plain_ids = pa.array(
            (
                array("I", [token.id for token in tokens]).tobytes()
                for tokens in token_lists
            ),
            pa.binary(),
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._tokenise(words.filter(~is_plain))]
        ).take(indices)

    def _tokenise(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [array("I", encoding.ids).tobytes() for encoding in encodings],
                    pa.binary(),
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> _WordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordEncoder(definition)


def _infer_character_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each character of a plain word to its form after normalisation and pre-tokenisation.

    Returns None if the tokenizer splits plain words, maps letters depending on their neighbours, or has an added
    token that can occur inside a plain word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or not all(
        content.strip(f" {_LETTERS}") for content in added_tokens
    ):
        return None
    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    mapping[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(mapping[ord("a")])
    all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
    is_valid = all(
        pre_tokenize(word) == [word.translate(mapping)]
        for word in (all_pairs, f" {all_pairs}")
    )
    return mapping if is_valid else None


def _find_word_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a space or newline follows a visible character, or punctuation follows a letter.

    If such a newline is followed by a letter, it becomes a separate word.
    """
    offsets = np.flatnonzero(text_bytes[2:] <= ord(max(_PUNCTUATION))) + 2
    prev2, prev, current, following = (
        text_bytes.take(offsets + shift, mode="clip") for shift in (-2, -1, 0, 1)
    )
    after_visible = (prev > ord(" ")) & (
        (prev < 0x80) | ~np.isin(prev2, _UNICODE_SPACE_BYTES)
    )
    after_letter = _IS_LETTER_END_BYTE[prev] & (
        (prev < 0x80) | (prev2 == _ACCENTED_LEAD_BYTE)
    )
    is_space, is_newline = (
        after_visible & (current == ord(separator)) for separator in " \n"
    )
    is_punctuation = after_letter & _IS_PUNCTUATION[current]
    is_standalone_newline = is_newline & (
        _IS_ASCII_LETTER[following] | (following == _ACCENTED_LEAD_BYTE)
    )
    return np.concatenate(
        [
            offsets[is_space | is_newline | is_punctuation],
            offsets[is_standalone_newline] + 1,
        ]
    )
