"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Entropy alone misclassifies long identifiers as keys. Character trigram models do not:
``getUserAccount2`` is far more likely as an identifier, and ``q8Zr0vXk2LwPb7Tn`` as a random string.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract_all

from wattshed.llm.batches import Columns, map_batches, slices, sum_batches
from wattshed.schemas import BOOLEAN, DOUBLE, STRING, struct

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Common alphabets for secret keys: hexadecimal, base 32, 36, 62 and 64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
    abstract access account action add address application array async attribute auth background
    base buffer builder button cache callback change check class click client column command
    component config connection container content context controller count create current data
    database default delete dialog directory display document download element enable error event
    exception execute factory field file filter find format function get group handler header http
    id image index info init input instance internal item java json key keyboard layout length
    library list listener load local lock login manager map max memory message method min model
    module name network node null number object offset option output override page parameter parse
    password path pointer policy process profile project property provider proxy public query queue
    read remove request resource response result retry runtime schema search security server
    service session set settings size source start state status storage stream string support
    system table task template test text thread timeout token type update upload url user util
    value version view warning window worker wrapper write xml zone
    """.split()

# Weights of the trigram, bigram, unigram and uniform distributions, in that order.
_INTERPOLATION_WEIGHTS = (0.5, 0.3, 0.18, 0.02)

# Code 0 represents both out-of-alphabet characters and start-of-string padding.
_N_CODES = len(ALPHABET) + 1
_BYTE_TO_CODE = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_START_PADDING = "  "

_STYLES_PER_DOC = 8
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log2 likelihood ratios of the last character in random versus ordinary strings."""

    log_ratios: np.ndarray

    def bits(self, token: str) -> float:
        """Return the log-likelihood ratio of ``token``; positive means more likely random."""
        codes = _encode(_START_PADDING + token)
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``samples``, which has a ``text`` column and a ``secret`` label.

    An optional ``weight`` column sets the sample weights, which default to 1. Rows with a null in
    any of these columns are skipped. If either class has no examples, all log ratios are zero. The
    data collected to the driver is bounded by the alphabet size: two counts per trigram.
    """
    shape = 2, _N_CODES, _N_CODES, _N_CODES

    def count_trigrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in (batch[part] for part in slices(batch["text"], _SLICE_BYTES)):
            texts = pa.ListArray.from_arrays(
                [0, len(rows)], rows["text"].cast(pa.string())
            )
            codes = _encode(
                _START_PADDING + pc.binary_join(texts, _START_PADDING)[0].as_py()
            )
            row_indices = np.repeat(
                np.arange(len(rows)), pc.utf8_length(rows["text"]).to_numpy()
            )
            starts = np.arange(len(row_indices)) + len(_START_PADDING) * row_indices
            labels, weights = (
                rows[name].to_numpy()[row_indices] for name in ("secret", "weight")
            )
            multi_index = labels, codes[starts], codes[1:][starts], codes[2:][starts]
            np.add.at(counts, np.ravel_multi_index(multi_index, shape), weights)

    weight = col("weight") if "weight" in samples.columns else lit(1)
    secret = col("secret").cast("boolean").cast("byte").alias("secret")
    valid_samples = samples.select(
        "text", secret, weight.cast("double").alias("weight")
    ).dropna()
    ordinary_counts, secret_counts = sum_batches(
        valid_samples, count_trigrams, np.prod(shape)
    ).reshape(shape)
    if not (ordinary_counts.any() and secret_counts.any()):
        return RandomnessModel(np.zeros_like(ordinary_counts, np.float32))
    return RandomnessModel(
        np.log2(
            _transition_probabilities(secret_counts)
            / _transition_probabilities(ordinary_counts)
        ).astype(np.float32)
    )


def generate_training_samples(docs: DataFrame) -> DataFrame:
    """Generate synthetic training samples from all words in ``docs``, for when no labels exist.

    Ordinary samples combine document words, ``CODE_WORDS`` and numbers in common identifier
    styles. Secret samples are drawn from ``KEY_ALPHABETS``. Each text seeds its own random number
    generator, so the output is deterministic. The ``weight`` column prevents words from long texts
    from dominating those from short texts and ``CODE_WORDS``.
    """

    def generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for part in slices(batch["words"], _SLICE_BYTES):
                texts, labels, group_sizes = [], [], []
                for text in batch["words"][part].to_pylist():
                    for group, is_secret in _generate_sample_groups(text):
                        texts += group
                        labels.append(is_secret)
                        group_sizes.append(len(group))
                yield texts, np.repeat(labels, group_sizes), 1 / np.repeat(
                    group_sizes, group_sizes
                )

    words = regexp_extract_all(
        "text", lit(r"(?<![\p{L}\d+/])[A-Za-z]{2,32}(?![\p{L}\d+/])"), 0
    )
    words_df = docs.select(concat_ws(" ", words).alias("words"))
    return map_batches(
        words_df, generate_samples, struct(text=STRING, secret=BOOLEAN, weight=DOUBLE)
    )


def _generate_sample_groups(text: str) -> Iterator[tuple[list[str], bool]]:
    """Yield equally weighted ``(samples, is_secret)`` groups that cover every word of ``text``."""
    words, rng = text.split(), Random(text)
    for style in range(_STYLES_PER_DOC):
        style_words, size = words[style::_STYLES_PER_DOC], rng.randint(2, 5)
        yield _generate_identifiers(
            [style_words[n : n + size] for n in range(0, len(style_words), size)], rng
        ), False
        yield _generate_identifiers([rng.choices(CODE_WORDS, k=size)], rng), False
        yield [_generate_random_key(rng)], True


def _generate_identifiers(word_lists: list[list[str]], rng: Random) -> list[str]:
    """Build one identifier per word list, all in the same randomly chosen naming style."""
    if rng.random() < 0.3:
        limit = 10 ** rng.choice((1, 2, 4, 8, 16))
        for parts in word_lists:
            parts.insert(rng.randrange(len(parts) + 1), str(rng.randrange(limit)))
    case_fn = rng.choice(
        (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
    )
    first_case_fn = rng.choice((case_fn, str.lower))
    separator = rng.choice(("", "", "_", "_", "-", "/"))
    return [
        separator.join([first_case_fn(parts[0]), *map(case_fn, parts[1:])])
        for parts in word_lists
    ]


def _generate_random_key(rng: Random) -> str:
    return "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(20, 64)))


def _encode(text: str) -> np.ndarray:
    return np.frombuffer(
        text.encode("ascii", "replace").translate(_BYTE_TO_CODE), np.uint8
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two), smoothing rare contexts with lower-order models."""
    distributions = [np.full(_N_CODES, 1 / _N_CODES)]
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        prior = _N_CODES * distributions[0]
        distributions.insert(
            0,
            (ngram_counts + prior)
            / (ngram_counts.sum(axis=-1, keepdims=True) + _N_CODES),
        )
    return sum(
        weight * distribution
        for weight, distribution in zip(_INTERPOLATION_WEIGHTS, distributions)
    )
