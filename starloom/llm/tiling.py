"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of word sequences."""

from typing import NamedTuple

import numpy as np

from starloom.llm.hashing import KarpRabin


class Tile(NamedTuple):
    """A run of words common to two texts, given by its start position in each and its length."""

    item_start: int
    text_start: int
    length: int


class Unmarked:
    """The words of a text not yet covered by a tile, with their original positions. Matches never span a gap."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words, self.positions = words, positions
        self._hashes = KarpRabin(words)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and start indices of all contiguous windows of ``length`` words."""
        hashes = self._hashes.windows(length)
        (starts,) = (
            self.positions[length - 1 :] - self.positions[: len(hashes)] == length - 1
        ).nonzero()
        return hashes[starts], starts

    def without(self, marked: np.ndarray) -> "Unmarked":
        """Return a copy with the marked words removed."""
        return Unmarked(self.words[~marked], self.positions[~marked])


def greedy_string_tiling(item: Unmarked, text: Unmarked, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest common runs until no match of at least ``min_length`` words remains.

    Tiles never overlap and may appear in a different order in each text. Ties between matches of equal length
    are broken by earliest position in the item, then in the text.
    """
    tiles, max_length = [], len(item.words)
    while length := _longest_match_length(item, text, min_length, max_length):
        item_marks = np.zeros(len(item.words), bool)
        text_marks = np.zeros(len(text.words), bool)
        (item_hashes, item_starts), (text_hashes, text_starts) = item.windows(
            length
        ), text.windows(length)
        is_shared = np.isin(item_hashes, text_hashes)
        for window_hash, item_start in zip(
            item_hashes[is_shared], item_starts[is_shared]
        ):
            item_span = slice(item_start, item_start + length)
            if item_marks[item_span].any():
                continue
            for text_start in text_starts[text_hashes == window_hash]:
                text_span = slice(text_start, text_start + length)
                if not text_marks[text_span].any() and np.array_equal(
                    item.words[item_span], text.words[text_span]
                ):
                    item_marks[item_span] = text_marks[text_span] = True
                    tiles.append(
                        Tile(
                            int(item.positions[item_start]),
                            int(text.positions[text_start]),
                            length,
                        )
                    )
                    break
        item = item.without(item_marks)
        text = text.without(text_marks)
        max_length = length - 1
    return tiles


def _longest_match_length(
    item: Unmarked, text: Unmarked, min_length: int, max_length: int
) -> int:
    """Binary search for the longest window length at which both texts share a hash. Return 0 if there is none."""
    best_length, low = 0, min_length
    search_length = high = min(max_length, len(item.words), len(text.words))
    while low <= high:
        if np.isin(
            item.windows(search_length)[0], text.windows(search_length)[0]
        ).any():
            best_length = search_length
            low = search_length + 1
        else:
            high = search_length - 1
        search_length = (low + high) // 2
    return best_length
