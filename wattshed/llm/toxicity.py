"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, log, xxhash64
from pyspark.sql.types import ArrayType

from wattshed.llm.batches import Columns, map_batches, slices, with_computed_columns
from wattshed.llm.frames import sample_by_key, bloom_filter_by_key, text_or_empty
from wattshed.llm.lexicon import STEM_MARK, TermMatcher, fold
from wattshed.llm.regression import fit_weights, logistic
from wattshed.schemas import BIGINT, DOUBLE, INT, STRING, struct
from wattshed.sources.storage import materialize

THRESHOLD = 0.3

# Length normalization only applies to texts with more words than this.
SHORT_TEXT_WORDS = 100

STEM_LENGTHS = range(4, 9)

SCORES = struct(score=DOUBLE, n_hits=BIGINT)

_TERMS_HELD = 2**19
_TERMS_AT_ONCE = 2**15


@dataclass(frozen=True)
class Lexicon:
    """Terms in :class:`TermMatcher` syntax, with the log-odds weight each hit adds to ``bias``."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults and their benign uses, as a baseline for corpora with few or no labels.
STARTER_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            "asshole* bastard* bitch* cretin* dumbass* fuck* idiot*".split(), 4.0
        ),
        **dict.fromkeys("imbecil* moron* scum scumbag* shithead*".split(), 4.0),
        **dict.fromkeys(
            "disgusting dumb jerk loser* pathetic stupid worthless".split(), 2.0
        ),
        **dict.fromkeys(("kill yourself", "go to hell", "piece of shit"), 5.0),
    },
    exceptions=(
        "bastard sword*",
        "idiot proof",
        "jerk chicken",
        "pond scum",
        "soap scum",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``n_hits``, computed over each row's full ``text``.

    The score is the logistic function of the bias plus the weights of all hits, which are
    normalized by the square root of the text length. Texts with no hits, including null and empty
    ones, are scored on the bias alone. No other column affects the score.
    """
    matcher = TermMatcher(list(lexicon.weights), lexicon.exceptions)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (matcher, list(lexicon.weights.values()))
    )
    bias = lexicon.bias

    def score_batch(texts: pa.Array) -> Columns:
        matcher, weights = broadcast_model.value
        matches = [matcher.count(text) for text in texts.to_pylist()]
        weighted_sums = [
            sum(weights[term] for term in hits.elements())
            * _length_normalization_factor(n)
            for hits, n in matches
        ]
        return logistic(bias + np.array(weighted_sums)), [
            hits.total() for hits, _ in matches
        ]

    return with_computed_columns(docs, "text", score_batch, SCORES)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), lexicon)
    return scored.filter(col("score") < threshold).select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    starter: Lexicon = STARTER_LEXICON,
    max_examples: int | None = None,
    max_terms: int = 4096,
) -> Lexicon:
    """Extend and reweight ``starter`` from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    All labelled documents are used unless ``max_examples`` caps the sample for an approximate fit.
    The ``max_terms`` words and stems most associated with toxic documents become candidates. A
    sparse logistic regression then fits their weights, so words that merely co-occur with insults
    get zero weight.

    Null labels and ids are skipped, and an id with conflicting labels is toxic. Texts are
    deduplicated, and an id with several texts uses the one that sorts last. Unless both classes
    have examples, ``starter`` is returned unchanged.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )
    if max_examples is not None:
        doc_labels = sample_by_key(doc_labels, "doc_id", max_examples)
    examples = materialize(
        _build_training_examples(docs.select("doc_id", text_or_empty()), doc_labels)
    )
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not (n_toxic and n_clean):
        return starter

    candidates = _select_discriminative_terms(examples, n_toxic, n_clean, max_terms)
    terms = list(dict.fromkeys([*starter.weights, *candidates]))
    features = materialize(
        _build_feature_matrix(examples, TermMatcher(terms, starter.exceptions))
    )
    prior = np.array([starter.weights.get(term, 0.0) for term in terms])
    weights, bias = fit_weights(features, prior, starter.bias)

    # Rescale terms absent from the training data so that a lower bias does not suppress them.
    if bias < starter.bias < 0:
        seen_terms = [
            term for (term,) in features.select(explode("terms")).distinct().collect()
        ]
        weights[~np.isin(np.arange(len(terms)), seen_terms)] *= bias / starter.bias
    term_weights = {
        term: round(float(weight), 4)
        for term, weight in zip(terms, weights)
        if weight > 1e-3
    }
    return Lexicon(term_weights, starter.exceptions, round(bias, 4))


def _build_training_examples(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Return ``text, toxic``, deduplicated by text, using each labelled id's last-sorting text.

    Only rows with a duplicate id or text hash are grouped by text.
    """
    keys = materialize(texts.select("doc_id", xxhash64("text").alias("hash")))
    keys = keys.join(doc_labels, "doc_id")
    ids = keys.groupBy("doc_id", "toxic").agg(
        F.count("*").alias("n"), F.min("hash").alias("hash")
    )
    duplicate_hashes = keys.groupBy("hash").count().filter("count > 1")
    is_unique = ((col("n") == 1) & col("count").isNull()).alias("alone")
    ids = materialize(
        ids.join(duplicate_hashes, "hash", "left").select("doc_id", "toxic", is_unique)
    )
    text_per_id = (
        bloom_filter_by_key(texts, ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    labelled = text_per_id.join(ids, "doc_id")
    deduplicated = (
        labelled.filter(~col("alone"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return deduplicated.unionByName(labelled.filter("alone").select("text", "toxic"))


def _length_normalization_factor(n_words: int) -> float:
    return (SHORT_TEXT_WORDS / max(n_words, SHORT_TEXT_WORDS)) ** 0.5


def _extract_stems(words: Collection[str]) -> set[str]:
    return {
        word[:n] + STEM_MARK for n in STEM_LENGTHS for word in words if len(word) >= n
    }


def _extract_terms(text: str) -> set[str]:
    words = {word for word in fold(text) if word.isalpha()}
    return words | _extract_stems(words)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's document frequency in a partition, overall and among toxic examples.

    Partial counts are flushed for Spark to aggregate once ``_TERMS_HELD`` terms are buffered.
    """
    doc_counts, toxic_counts = Counter(), Counter()

    def flush() -> Iterator[Columns]:
        pending = iter(doc_counts)
        while chunk := list(islice(pending, _TERMS_AT_ONCE)):
            yield chunk, [doc_counts[term] for term in chunk], [
                toxic_counts.get(term, 0) for term in chunk
            ]
        doc_counts.clear()
        toxic_counts.clear()

    for rows in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        for row in rows.to_pylist():
            terms = _extract_terms(row["text"])
            doc_counts.update(terms)
            toxic_counts.update(terms if row["toxic"] else ())
            if len(doc_counts) >= _TERMS_HELD:
                yield from flush()
    yield from flush()


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return the terms most overrepresented in toxic examples relative to clean ones.

    A stem that occurs in exactly the same examples as a longer term is dropped, since it only adds
    a risk of false positives.
    """
    counts = map_batches(
        examples, _count_terms, struct(term=STRING, n=INT, n_toxic=INT)
    )
    toxic_count = F.sum("n_toxic")
    clean_count = F.sum("n") - F.sum("n_toxic")
    lift = (toxic_count / n_toxic) / ((clean_count + 1) / (n_clean + 1))
    term_stats = counts.groupBy("term").agg(
        toxic_count.alias("n_toxic"), lift.alias("lift")
    )
    term_stats = term_stats.filter("n_toxic >= 2 AND lift >= 3")
    top_terms = term_stats.orderBy(desc(col("n_toxic") * log("lift")), "term").limit(
        limit
    )
    stats_by_term = {term: stats for term, *stats in top_terms.collect()}
    redundant_stems = {
        stem
        for term in stats_by_term
        for stem in _extract_stems([term.removesuffix(STEM_MARK)]) - {term}
        if stats_by_term.get(stem) == stats_by_term[term]
    }
    return [term for term in stats_by_term if term not in redundant_stems]


def _build_feature_matrix(examples: DataFrame, matcher: TermMatcher) -> pa.Table:
    """Encode the examples as a sparse matrix, rebalanced into as few partitions as needed."""
    broadcast_matcher = examples.sparkSession.sparkContext.broadcast(matcher)

    def extract_features(texts: pa.Array) -> Columns:
        matches = [broadcast_matcher.value.count(text) for text in texts.to_pylist()]
        values = [
            [count * _length_normalization_factor(n) for count in hits.values()]
            for hits, n in matches
        ]
        return [list(hits) for hits, _ in matches], values

    schema = struct(terms=ArrayType(INT), amounts=ArrayType(DOUBLE))
    return (
        with_computed_columns(examples, "text", extract_features, schema)
        .drop("text")
        .hint("rebalance")
    )
