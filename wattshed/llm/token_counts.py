"""Linear-time WordPiece token counting, without constructing the tokens.

Greedy longest-match tokenization backtracks whenever a longer piece fails to match. Here the
vocabulary is a trie in which each node stores the number of pieces to emit on a mismatch and a
failure link to the node for the remaining suffix, so every character is read once. This follows
Song et al., "Fast WordPiece Tokenization" (2021), with counts in place of lists of pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wattshed.llm.batches import Columns, lengths_to_offsets, with_computed_columns
from wattshed.llm.vocabularies import WORD_MARKER
from wattshed.schemas import BIGINT, struct

TOKEN_COUNTS_SCHEMA = struct(n_words=BIGINT, n_tokens=BIGINT, n_unknown=BIGINT)

# Each distinct word is tokenized once per slice of this size.
_SLICE_BYTES = 2**24

_ROOT = 0


def read_vocabulary(path: str | Path) -> list[str]:
    """Read the pieces of a vocabulary file, prefixing word-initial pieces with a space.

    A ``.model`` file is loaded as a SentencePiece model, excluding special pieces. Any other file
    must have one piece per line, with continuation pieces prefixed by ``##``.
    """
    if Path(path).suffix != ".model":
        lines = Path(path).read_text("utf-8").split("\n")
        return [
            line[2:] if line.startswith("##") else f" {line}" for line in lines if line
        ]
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    normal_ids = [
        n
        for n in range(model.vocab_size())
        if not any(check(n) for check in special_checks)
    ]
    return [piece.replace(WORD_MARKER, " ") for piece in model.id_to_piece(normal_ids)]


class PieceCounter:
    """A vocabulary trie with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.links: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                failure = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                self.links[node], self.popped[node] = failure

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        links = self.links
        popped = self.popped
        node, n_pieces = _ROOT, 0
        for character in f" {word}":
            while character not in edges[node]:
                node, n_pieces = links[node], n_pieces + popped[node]
                if node is None:
                    return 0
            node = edges[node][character]
        while node != _ROOT:
            node, n_pieces = links[node], n_pieces + popped[node]
            if node is None:
                return 0
        return n_pieces

    def count_texts(self, texts: pa.Array) -> Columns:
        """Return the word, token and unknown-word counts for each text."""
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(map(self.count, distinct_words), np.int32)
        is_word = distinct_words != ""
        indices = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        per_word_counts = (
            is_word,
            np.maximum(n_pieces, 1) * is_word,
            (n_pieces == 0) & is_word,
        )
        return [
            np.diff(lengths_to_offsets(counts[indices])[offsets])
            for counts in per_word_counts
        ]

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int | None, int]:
        """Return the failure link and pop count for the child of ``parent`` on ``character``."""
        node = self.links[parent]
        n_pieces = self.popped[parent]
        while node is not None and character not in self.edges[node]:
            node, n_pieces = self.links[node], n_pieces + self.popped[node]
        return (None, 0) if node is None else (self.edges[node][character], n_pieces)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add or replace ``n_words, n_tokens, n_unknown``, computed over each row's full ``text``.

    Words are split on Unicode whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have zero counts. Case and punctuation are
    left unchanged, so normalize the text first if the vocabulary requires it.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))
    return with_computed_columns(
        docs,
        "text",
        lambda texts: counter.value.count_texts(texts),
        TOKEN_COUNTS_SCHEMA,
        _SLICE_BYTES,
    )
