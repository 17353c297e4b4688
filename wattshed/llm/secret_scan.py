"""Credential detection and redaction, using known patterns and a randomness model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import ArrayType

from wattshed.llm.batches import Columns, with_computed_columns
from wattshed.llm.markov import ALPHABET, RandomnessModel
from wattshed.schemas import INT, STRING, struct

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

# Known secret formats: a value assigned to a sensitive name, an AWS access key ID, and a long
# hex string.
SECRET_PATTERNS = {
    ASSIGN: r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    ACCESS: r"(AKIA[A-Z0-9]{16,})",
    HEX: r"([0-9a-f]{24,})",
}
MIN_SECRET_LENGTH = 6

# Excludes filler such as xxxxxxxx, which resembles no identifier and so can score as random.
# Real keys have more distinct characters.
MIN_DISTINCT_CHARACTERS = 6

PLACEHOLDER = "[SECRET]"

SPANS_SCHEMA = struct(secrets=ArrayType(struct(kind=STRING, start=INT, end=INT)))


class Span(NamedTuple):
    """A match's code point offsets, end exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret patterns and other tokens that ``model`` classifies as random.

    A random token must have at least ``min_length`` characters, and a log-likelihood ratio of at
    least ``min_bits`` in total and ``min_bits_per_char`` per character.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 20.0
    min_bits_per_char: float = 0.75

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start offset and then in ``KINDS`` order."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in SECRET_PATTERNS.items():
            for row, match in _find_matches(texts, pattern):
                if len(match[1]) >= MIN_SECRET_LENGTH:
                    spans_by_row[row].append(Span(kind, *match.span(), match.start(1)))

        masks = {
            row: _coverage_mask(spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        }
        for row, match in _find_matches(
            texts, f"([{ALPHABET}]{{{self.min_length},}})={{0,2}}"
        ):
            is_covered = row in masks and masks[row].count(1, *match.span(1)) == len(
                match[1]
            )
            if not is_covered and self.looks_random(match[1]):
                spans_by_row[row].append(Span(RANDOM, *match.span(), match.start()))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def looks_random(self, token: str) -> bool:
        threshold = max(self.min_bits, self.min_bits_per_char * len(token))
        return (
            len(set(token)) >= MIN_DISTINCT_CHARACTERS
            and self.model.bits(token) >= threshold
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add or replace ``secrets``, the ``kind, start, end`` spans found in each full ``text``.

    Spans of the same kind never overlap, but spans of different kinds may. They are ordered by
    start and then by kind. Null or empty text yields no spans. Each row is scanned independently,
    including duplicates.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def scan(texts: pa.Array) -> Columns:
        return [
            [
                [span[:3] for span in spans]
                for spans in broadcast_scanner.value.spans(texts)
            ]
        ]

    return with_computed_columns(docs, "text", scan, SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Assignments keep their name, overlapping secrets are merged, and null text stays null.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def redact(texts: pa.Array) -> Columns:
        text_spans = zip(texts, broadcast_scanner.value.spans(texts))
        return [
            [
                _redact_spans(t.as_py(), spans, placeholder) if spans else None
                for t, spans in text_spans
            ]
        ]

    # Python returns only the modified texts, in a temporary column whose name cannot collide.
    temp_col = "_" * max(map(len, docs.columns)) + "redacted"
    redacted = with_computed_columns(docs, "text", redact, struct(**{temp_col: STRING}))
    return redacted.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering in Arrow so ``re`` scans only matching texts."""
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_match).tolist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _coverage_mask(spans: list[Span]) -> bytearray:
    mask = bytearray(max(span.end for span in spans))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, position = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > position or not parts:
            parts += [text[position:start], placeholder]
        position = max(position, end)
    return "".join([*parts, text[position:]])
