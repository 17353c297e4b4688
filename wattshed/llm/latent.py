"""Latent semantic analysis (LSA): a truncated SVD of the passage-term TF-IDF matrix.

The matrix has one row per passage and stays distributed in Spark. Its singular vectors are computed
by randomised subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011), which needs only a few products with a tall-and-skinny matrix of one row per term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import Columns, map_batches, lengths_to_offsets, slices
from wattshed.llm.frames import sample_by_key
from wattshed.llm.passages import Passages, HashedWords, split_passages, hash_words
from wattshed.schemas import BIGINT, BINARY, INT, struct
from wattshed.sources.storage import materialize, scratch_folder, shared_folder

MAX_TERMS = 2**16
OVERSAMPLING = 16
POWER_STEPS = 2

_SLOT_BITS = 22
_ROWS_AT_ONCE = 512
_BLOCK_BYTES = 2**18
_GROUP = 8
_STRIPE = struct(first_term=INT, values=BINARY)


class TermIndex:
    """Maps query words to term IDs starting at 1, and out-of-vocabulary words to 0.

    Only query words can occur in both a query and a passage. Beyond ``MAX_TERMS``, words share
    IDs, which bounds the vocabulary size for any set of queries.
    """

    def __init__(self, queries: HashedWords, passage_words: int):
        slots = np.unique(_hash_slots(queries))
        self.passage_words = passage_words
        self.size = min(len(slots) + 1, MAX_TERMS)
        self.numbers = np.zeros(2**_SLOT_BITS, np.uint16)
        self.numbers[slots] = np.arange(len(slots)) % (MAX_TERMS - 1) + 1

    def passages(self, words: HashedWords) -> Passages:
        return split_passages(
            self.numbers[_hash_slots(words)], words.bounds, self.passage_words
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``vectors`` holds each term's embedding, scaled by its ``idf`` weight."""

    terms: TermIndex
    idf: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages, part: slice = slice(None)) -> np.ndarray:
        """Project the TF-IDF vectors of a slice of consecutive passages into the latent space."""
        first = passages.first[part]
        sums = _sum_embeddings(self.vectors, passages.halves[first[0] : first[-1] + 2])
        return (sums[:-1] + sums[1:])[first - first[0]]


class _MatrixBlock(NamedTuple):
    """A block of matrix rows, stored as the ``halves`` and ``first`` of their :class:`Passages`."""

    halves: np.ndarray
    first: np.ndarray

    def sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted term IDs and a mask of each term's first occurrence."""
        rows = np.hstack(
            [self.halves[self.first], self.halves[self.first + 1]], dtype=np.int32
        )
        rows.sort(axis=1)
        is_first = np.ones(rows.shape, bool)
        is_first[:, 1:] = rows[:, 1:] != rows[:, :-1]
        return rows, is_first


def fit_latent_space(
    texts: DataFrame,
    queries: HashedWords,
    passage_words: int,
    rank: int,
    sample_docs: int | None = None,
) -> LatentSpace:
    """Fit a latent space on the passages of ``queries`` and ``texts`` (``doc_id, text``).

    Document frequencies always use all passages. Singular vectors do too, unless ``sample_docs``
    limits the number of documents they are fitted on. Documents are downweighted so that their
    total weight does not exceed that of the queries; otherwise a large corpus would dominate
    every component.
    """
    spark = texts.sparkSession
    terms = TermIndex(queries, passage_words)
    broadcast_terms = spark.sparkContext.broadcast(terms)
    passages = terms.passages(queries)
    query_block = _MatrixBlock(passages.halves, passages.first)
    with scratch_folder(shared_folder(spark)) as scratch:
        matrix = materialize(
            _build_term_matrix(texts, broadcast_terms), scratch / "matrix"
        )
        counts = _document_frequencies(
            matrix, terms.size
        ) + _block_document_frequencies(query_block, terms.size)
        idf = np.log1p(counts[0] / np.maximum(counts, 1)).astype(np.float32)
        idf[0] = 0

        if sample_docs is not None:
            sample = sample_by_key(texts, "doc_id", sample_docs)
            matrix = materialize(
                _build_term_matrix(sample, broadcast_terms), scratch / "sample"
            )
        broadcast_terms.destroy()
        corpus_weight = min(
            len(query_block.first) / (matrix.agg(F.sum("n_passages")).first()[0] or 1),
            1,
        )

        def apply_gram(basis: np.ndarray) -> np.ndarray:
            return corpus_weight * _spread_gram(matrix, idf, basis) + _gram_product(
                [query_block], idf, basis
            )

        components = top_singular_vectors(apply_gram, terms.size, rank)
    return LatentSpace(
        terms, idf, np.ascontiguousarray(idf[:, None] * components, np.float32)
    )


def top_singular_vectors(
    apply_gram: Callable[[np.ndarray], np.ndarray], n_columns: int, rank: int
) -> np.ndarray:
    """Return the top right singular vectors of a matrix ``A``, given ``X -> transpose(A) A X``."""
    shape = n_columns, min(rank + OVERSAMPLING, n_columns)
    sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(POWER_STEPS + 1):
        basis, _ = np.linalg.qr(sketch)
        sketch = apply_gram(np.ascontiguousarray(basis, np.float32))
    _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _hash_slots(words: HashedWords) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _build_term_matrix(texts: DataFrame, terms: Broadcast) -> DataFrame:
    """Build the sparse matrix: one row of packed half-passage term IDs per text that has words."""

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch["text"][part] for batch in batches for part in slices(batch["text"])
        ):
            passages = terms.value.passages(hash_words(chunk))
            _, first_indices, passage_counts = np.unique(
                passages.text, return_index=True, return_counts=True
            )
            spans = zip(passages.first[first_indices], passage_counts)
            yield passage_counts, [
                passages.halves[start : start + n + 1].tobytes() for start, n in spans
            ]

    return map_batches(
        texts.select("text"), pack_terms, struct(n_passages=BIGINT, terms=BINARY)
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_MatrixBlock]:
    for batch in batches:
        for rows in (batch[part] for part in slices(batch["terms"], _BLOCK_BYTES)):
            ends = np.cumsum(rows["n_passages"].to_numpy() + 1)
            halves = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.uint16)
            yield _MatrixBlock(
                halves.reshape(ends[-1], -1), np.delete(np.arange(ends[-1]), ends - 1)
            )


def _block_document_frequencies(block: _MatrixBlock, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    rows, is_first = block.sorted_terms()
    counts = np.bincount(rows[is_first], minlength=n_terms)
    counts[0] = len(rows)
    return counts


def _document_frequencies(matrix: DataFrame, n_terms: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_terms, np.int64)
        for block in _unpack_blocks(batches):
            counts += _block_document_frequencies(block, n_terms)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(matrix, count_partition, struct(term=INT, n=BIGINT))
    counts = np.zeros(n_terms, np.int64)
    for term, n_passages in partial_counts.groupBy("term").sum("n").collect():
        counts[term] = n_passages
    return counts


def _sum_embeddings(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``vectors`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(indices), _ROWS_AT_ONCE):
        part = slice(start, start + _ROWS_AT_ONCE)
        for column in indices[part].T:
            sums[part] += vectors.take(column, axis=0)
    return sums


def _sum_by_term(
    vectors: np.ndarray, halves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term IDs in ``halves`` and, for each, the sum of the ``vectors`` of its rows.

    ``vectors`` must end with an extra row of zeros. It pads each term's row list to a multiple of
    the group size, so that the sums can be vectorised across all terms.
    """
    counts = np.bincount(halves.ravel())
    rows = np.argsort(halves.ravel(), kind="stable")[counts[0] :] // halves.shape[1]
    term_ids = np.flatnonzero(counts[1:]) + 1
    sums = np.empty((len(term_ids), vectors.shape[1]), np.float32)
    pending = np.arange(len(term_ids))
    counts = counts[term_ids]
    while len(pending):
        n_groups = -(-counts // _GROUP)
        group_offsets = lengths_to_offsets(n_groups)
        indices = np.full((group_offsets[-1] + 1) * _GROUP, len(vectors) - 1)
        shifts = (group_offsets * _GROUP - lengths_to_offsets(counts))[:-1]
        indices[np.arange(len(rows)) + np.repeat(shifts, counts)] = rows
        vectors = _sum_embeddings(vectors, indices.reshape(-1, _GROUP))
        done = n_groups == 1
        sums[pending[done]] = vectors[group_offsets[:-1][done]]
        rows = np.flatnonzero(np.repeat(~done, n_groups))
        pending, counts = pending[~done], n_groups[~done]
    return term_ids, sums


def _squared_norms(block: _MatrixBlock, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector."""
    rows, is_first = block.sorted_terms()
    run_starts = np.flatnonzero(is_first)
    weights = idf.take(rows.take(run_starts)) * np.diff(
        run_starts, append=rows.size
    ).astype(np.float32)
    return np.add.reduceat(
        np.square(weights), lengths_to_offsets(is_first.sum(axis=1))[:-1]
    )


def _gram_product(
    blocks: Iterable[_MatrixBlock], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``transpose(A) A basis``, where the rows of ``A`` are L2-normalised TF-IDF vectors.

    ``A`` is never materialised. Each word is visited twice, regardless of the vocabulary size.
    """
    vectors = idf[:, None] * basis
    product = np.zeros_like(basis)
    for block in blocks:
        # Adjacent halves from different texts do not form a passage, so their scale stays 0.
        scales = np.zeros((len(block.halves) - 1, 1), np.float32)
        scales[block.first, 0] = 1 / np.maximum(_squared_norms(block, idf), 1e-18)
        sums = _sum_embeddings(vectors, block.halves)
        projections = sums[:-1] + sums[1:]
        projections *= scales
        by_half = np.zeros((len(sums) + 1, basis.shape[1]), np.float32)
        by_half[:-2] = projections
        by_half[1:-1] += projections
        term_ids, by_term = _sum_by_term(by_half, block.halves)
        product[term_ids] += by_term
    return idf[:, None] * product


def _spread_gram(matrix: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute :func:`_gram_product` over a DataFrame, summing partial products by row stripe."""
    broadcast_factors = matrix.sparkSession.sparkContext.broadcast((idf, basis))
    starts = range(0, len(basis), _ROWS_AT_ONCE)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        product = _gram_product(_unpack_blocks(batches), *broadcast_factors.value)
        yield starts, [
            product[start : start + _ROWS_AT_ONCE].tobytes() for start in starts
        ]

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_py(), np.float32) for partial in partials["values"]
        )
        return pa.table(
            {"first_term": partials["first_term"][:1], "values": [total.tobytes()]}
        )

    stripes = map_batches(matrix, multiply_partition, _STRIPE).groupBy("first_term")
    product = np.zeros_like(basis)
    for start, values in stripes.applyInArrow(sum_partials, _STRIPE).collect():
        stripe = np.frombuffer(values, np.float32)
        product[start : start + _ROWS_AT_ONCE] = stripe.reshape(-1, basis.shape[1])
    broadcast_factors.destroy()
    return product
