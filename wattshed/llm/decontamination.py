"""Detect documents that copy or paraphrase an item from an evaluation benchmark.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages by cosine similarity. Candidates are verified by their word-level longest common
subsequence (LCS): a long one indicates a copy, and a shorter one a paraphrase if the item's answer
follows. The benchmark is broadcast, so the documents are scanned without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from wattshed.llm.batches import Columns, map_batches, slices
from wattshed.llm.frames import text_or_empty, exclude_doc_ids
from wattshed.llm.latent import LatentSpace, fit_latent_space
from wattshed.llm.passages import Passages, HashedWords, hash_words
from wattshed.llm.subsequence import MAX_SPAN_RATIO, SubsequencePattern
from wattshed.schemas import BOOLEAN, DOUBLE, struct
from wattshed.sources.storage import materialize, empty_dataframe

# An item without an answer is treated as a completion task: this many final words are the answer.
CLOSING_WORDS = 5

_EVIDENCE_SCHEMA = struct(common_share=DOUBLE, answer_found=BOOLEAN, similarity=DOUBLE)
_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    The latent space has ``rank`` dimensions and is fitted on all documents, unless ``sample_docs``
    caps the sample size for an approximate fit.

    Passages with a cosine similarity of at least ``min_similarity`` are candidates. A copy matches
    at least ``copy_share`` of the benchmark passage's words in order. A paraphrase matches
    ``paraphrase_share`` of them and ``answer_share`` of the answer's words. Matches with fewer than
    ``min_words`` words in order, or less than ``paraphrase_share`` of the passage's IDF weight, are
    discarded as coincidental. The benchmark is searched in blocks of about ``block_bytes``, which
    bounds the broadcast size.
    """

    passage_words: int = 48
    rank: int = 128
    sample_docs: int | None = None
    min_similarity: float = 0.3
    copy_share: float = 0.7
    paraphrase_share: float = 0.45
    answer_share: float = 0.9
    min_words: int = 8
    block_bytes: int = 2**22


class Evidence(NamedTuple):
    common_share: float
    answer_found: bool
    similarity: float


class BenchmarkIndex:
    """Search index over one benchmark block, with its passages embedded in a latent space."""

    def __init__(
        self,
        items: HashedWords,
        answers: HashedWords,
        space: LatentSpace,
        search: LeakSearchConfig,
    ):
        self.items = items
        self.answers = answers
        self.space = space
        self.search = search
        self.passages = space.terms.passages(items)
        self.terms = self.passages.whole()
        self.weights = space.idf[self.terms]
        self.least_weights = search.paraphrase_share * self.weights.sum(axis=1)
        vectors = space.embed(self.passages)
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.directions = vectors / self.lengths[:, None]

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], Evidence]:
        """Return the strongest evidence for each leak, keyed by (text index, item index)."""
        words = hash_words(texts)
        passages = self.space.terms.passages(words)
        best_evidence: dict[tuple[int, int], Evidence] = {}
        for passage_idx, query_idx, similarity in self.candidates(passages):
            pair = int(passages.text[passage_idx]), int(self.passages.text[query_idx])
            start = int(passages.start[passage_idx])
            if evidence := self.verify(
                words.of_text(pair[0]), start, query_idx, similarity
            ):
                best_evidence[pair] = max(evidence, best_evidence.get(pair, evidence))
        return best_evidence

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, benchmark passage index, cosine similarity) for candidate pairs.

        Most similar pairs share too little IDF weight even when word order is ignored, so a
        vectorized check prunes them first.
        """
        for offset in range(0, len(passages.first), _BATCH_SIZE):
            batch_slice = slice(offset, offset + _BATCH_SIZE)
            context_terms = passages.surroundings(batch_slice)
            has_term = np.zeros((len(context_terms), self.space.terms.size), bool)
            np.put_along_axis(has_term, context_terms, True, axis=1)
            for rows, queries, cosines in self._similar(
                self.space.embed(passages, batch_slice)
            ):
                is_present = has_term.take(
                    self.terms[queries] + rows[:, None] * has_term.shape[1]
                )
                shared_weights = np.einsum(
                    "ij,ij->i", is_present, self.weights[queries]
                )
                meets_threshold = shared_weights >= self.least_weights[queries]
                pairs = rows + offset, queries, cosines
                yield from zip(*[values[meets_threshold].tolist() for values in pairs])

    def verify(
        self, doc_words: np.ndarray, start: int, query_idx: int, cosine: float
    ) -> Evidence | None:
        """Match a benchmark passage against the window around ``start`` in ``doc_words``."""
        search = self.search
        item_idx = self.passages.text[query_idx]
        item_words = self.items.of_text(item_idx)
        width = self.terms.shape[1]
        pattern = SubsequencePattern(
            item_words[self.passages.start[query_idx] :][:width].tolist()
        )
        window_start = max(start - width, 0)
        window = doc_words[window_start : start + 2 * width].tolist()

        min_matches = max(
            math.ceil(search.paraphrase_share * pattern.length), search.min_words
        )
        common_share = pattern.best_match(window, min_matches) / pattern.length
        if not common_share:
            return None
        answer_found = self._has_answer(item_idx, doc_words[window_start:])
        if not answer_found and common_share < search.copy_share:
            return None
        # Stop words can align by chance, so the subsequence must also have enough IDF weight.
        if (
            common_share < 1
            and pattern.heaviest(window, self.weights[query_idx])
            < self.least_weights[query_idx]
        ):
            return None
        return Evidence(common_share, answer_found, cosine)

    def _similar(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield batches of ``vectors`` row indices, similar benchmark passages and their cosines.

        A low-norm embedding has an unreliable direction, so each vector's norm is clamped to at
        least that of the benchmark vector it is compared with.
        """
        threshold = self.search.min_similarity
        norms = np.linalg.norm(vectors, axis=1)
        for offset in range(0, len(self.lengths), _BATCH_SIZE):
            query_norms = self.lengths[offset : offset + _BATCH_SIZE]
            projections = vectors @ self.directions[offset : offset + _BATCH_SIZE].T
            is_similar = (projections >= threshold * query_norms) & (
                projections >= threshold * norms[:, None]
            )
            flat_indices = np.flatnonzero(is_similar)
            for chunk in np.split(
                flat_indices,
                range(_PAIR_BATCH_SIZE, len(flat_indices), _PAIR_BATCH_SIZE),
            ):
                rows, columns = np.divmod(chunk, len(query_norms))
                clamped_norms = np.maximum(norms[rows], query_norms[columns])
                yield [rows, columns + offset, projections.take(chunk) / clamped_norms]

    def _has_answer(self, item_idx: int, remaining_words: np.ndarray) -> bool:
        """Return whether the item's answer appears near the start of ``remaining_words``."""
        item_words = self.items.of_text(item_idx)
        answer = self.answers.of_text(item_idx)
        pattern = SubsequencePattern(
            (answer if len(answer) else item_words[-CLOSING_WORDS:]).tolist()
        )
        lookahead = 3 * self.search.passage_words + MAX_SPAN_RATIO * (
            len(item_words) + pattern.length
        )
        min_matches = math.ceil(self.search.answer_share * pattern.length)
        return pattern.best_match(remaining_words[:lookahead].tolist(), min_matches) > 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id, item_id, common_share, answer_found, similarity`` for each leak.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer_column``. Matching ignores case
    and punctuation and covers the full text. Null and empty texts, and items with fewer than
    ``min_words`` words, never match. Rows with the same ID, including null, are treated as one
    document or item, keeping the strongest evidence. Other columns are ignored. The result is
    materialized.
    """
    texts = docs.select("doc_id", text_or_empty())
    answer = text_or_empty(answer_column) if answer_column else lit("")
    items = benchmark.select(
        "item_id", text_or_empty(), answer.alias("answer")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")) + 8)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / search.block_bytes)
    block_id = pmod(xxhash64(*items.columns), n_blocks)
    block_leaks = [
        _search_benchmark_block(texts, items.filter(block_id == i), search)
        for i in range(n_blocks)
    ]

    best_evidence = F.max(F.struct(*_EVIDENCE_SCHEMA.names)).alias("evidence")
    pairs = (
        reduce(DataFrame.unionByName, block_leaks)
        .groupBy("doc_id", "item_id")
        .agg(best_evidence)
    )
    return materialize(pairs.select("doc_id", "item_id", "evidence.*"))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the leaked item count for each distinct ``doc_id``.

    The evidence comes from the item with the largest common share; ties go to the smallest ID.
    """
    sort_key = F.struct(-col("common_share"), "item_id")
    leak_summary = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        count("*").alias("n_items"),
        min_by(F.struct("item_id", "common_share", "answer_found"), sort_key).alias(
            "worst"
        ),
    )
    doc_ids = docs.select("doc_id").distinct()
    return doc_ids.join(
        leak_summary, col("doc_id").eqNullSafe(col("leaking")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "worst.*",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` appears in ``leaks``, preserving all columns."""
    return exclude_doc_ids(docs, leaks)


def _search_benchmark_block(
    texts: DataFrame, block: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Find one benchmark block's leaks, materializing them so its broadcast can be destroyed."""
    spark, items = texts.sparkSession, block.toArrow()
    id_schema = struct(
        doc_id=texts.schema["doc_id"].dataType, item_id=block.schema["item_id"].dataType
    )
    schema = struct(id_schema, _EVIDENCE_SCHEMA)
    words, answers = (
        hash_words(items[name].combine_chunks()) for name in ("text", "answer")
    )
    if not len(words.hashes):
        return empty_dataframe(spark, schema)

    space = fit_latent_space(
        texts, words, search.passage_words, search.rank, search.sample_docs
    )
    index = BenchmarkIndex(words, answers, space, search)
    index_broadcast = spark.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, item_ids = index_broadcast.value
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            if matches := index.leaks(chunk["text"]):
                doc_indices, item_indices = map(list, zip(*matches))
                yield chunk["doc_id"].take(doc_indices), item_ids.take(
                    item_indices
                ), *zip(*matches.values())

    leaks = materialize(map_batches(texts, scan_partition, schema))
    index_broadcast.destroy()
    return leaks
