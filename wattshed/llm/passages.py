"""Vectorised word hashing and splitting of text batches into overlapping passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshed.llm.batches import lengths_to_offsets

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefix and byte length of Latin-1 symbols, general punctuation and CJK punctuation.
# All other non-ASCII characters are treated as letters.
_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Text ``n`` is ``hashes[bounds[n]:bounds[n + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


class Passages(NamedTuple):
    """Passages with 50% overlap: passage ``n`` is rows ``first[n]`` and ``first[n] + 1`` of ``halves``.

    ``halves`` holds one value per word and is zero-padded at the end of each text. Passage ``n``
    belongs to text ``text[n]`` and begins at word offset ``start[n]``.
    """

    halves: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def whole(self) -> np.ndarray:
        """Return the word values as one row per passage."""
        return np.hstack([self.halves[self.first], self.halves[self.first + 1]])

    def surroundings(self, part: slice) -> np.ndarray:
        """Return the values within one passage length of each passage in ``part``, with duplicates."""
        indices = np.arange(*part.indices(len(self.first)))[:, None]
        neighbors = np.clip(indices + np.arange(-2, 3), 0, len(self.first) - 1)
        first = self.first[
            np.where(self.text[neighbors] == self.text[indices], neighbors, indices)
        ]
        return self.halves[np.hstack([first, first + 1])].reshape(len(indices), -1)


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenise ``texts`` into lowercase alphanumeric words and compute a 64-bit hash of each."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    content = b" ".join([b"", *lowered, b" " * 8])
    byte_values = np.frombuffer(content, np.uint8)
    in_word = np.frombuffer(content.translate(_IS_WORD_BYTE), bool).copy()
    for prefix, length in _PUNCTUATION:
        positions = np.flatnonzero(byte_values == prefix[0])
        positions = positions[byte_values[positions + len(prefix) - 1] == prefix[-1]]
        in_word[positions[:, None] + np.arange(length)] = False

    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = _mix_hashes(
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _mix_hashes(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
        offset = offset + 8

    return HashedWords(
        hashes,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in lowered])
        ),
    )


def split_passages(
    values: np.ndarray, bounds: np.ndarray, passage_words: int
) -> Passages:
    """Split per-word ``values`` into passages. A short text yields one passage, an empty text none."""
    stride = passage_words // 2
    n_words = np.diff(bounds)
    n_halves = np.where(n_words > 0, np.maximum(-(-n_words // stride), 2), 0)
    half_bounds = lengths_to_offsets(n_halves)
    halves = np.zeros(half_bounds[-1] * stride, values.dtype)
    shifts = (half_bounds * stride - bounds)[:-1]
    halves[np.arange(len(values)) + np.repeat(shifts, n_words)] = values

    half_text_indices = np.repeat(np.arange(len(n_words)), n_halves)
    first = np.flatnonzero(half_text_indices[1:] == half_text_indices[:-1])
    text_indices = half_text_indices[first]
    return Passages(
        halves.reshape(-1, stride),
        first,
        text_indices,
        (first - half_bounds[text_indices]) * stride,
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO
    return values
