"""Longest common subsequence (LCS) of a short pattern and the best window of a longer text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

# Window length as a multiple of the pattern length, which allows for inserted words.
MAX_SPAN_RATIO = 2


class SubsequencePattern:
    """A word sequence, indexed as one bitmask of positions per distinct word."""

    def __init__(self, words: Sequence[int]):
        self.words, self.length = words, len(words)
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def best_match(self, words: Sequence[int], min_length: int = 1) -> int:
        """Return the maximum LCS length over all windows, or 0 if it is below ``min_length``."""
        positions = [
            position for position, word in enumerate(words) if word in self.places
        ]
        masks = [self.places[words[position]] for position in positions]
        best = min_length - 1
        upper_bound = self._common_length(masks)
        for index, start in enumerate(positions):
            if best >= upper_bound:
                break
            window = masks[
                index : bisect_left(positions, start + MAX_SPAN_RATIO * self.length)
            ]
            if len(window) > best:
                best = max(best, self._common_length(window))
        return best if best >= min_length else 0

    def heaviest(self, words: Sequence[int], weights: Sequence[float]) -> float:
        """Return the maximum weight of a common subsequence, given a weight per pattern word."""
        shared_words = np.array(
            [word for word in words if word in self.places], np.uint64
        )
        best = np.zeros(len(shared_words) + 1)
        for word, weight in zip(np.array(self.words, np.uint64), weights):
            extended = best[:-1] + weight * (shared_words == word)
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], extended))
        return float(best[-1])

    def _common_length(self, masks: Sequence[int]) -> int:
        """Compute the LCS length with one addition per word.

        Uses the bit-vector recurrence of Crochemore et al. (2001).
        """
        full_mask = unmatched = (1 << self.length) - 1
        for mask in masks:
            matched = unmatched & mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.length - unmatched.bit_count()
