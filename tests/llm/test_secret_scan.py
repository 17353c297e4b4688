"""Test known secret patterns against reference regexes, and the models on unseen strings.

All credentials in this file are synthetic.
"""

from __future__ import annotations

import base64
import random
import re
from hashlib import sha256

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_count

from tests.compare import assert_rows, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, edge_case_documents
from wattshed.llm import plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.markov import generate_training_samples, train_randomness_model
from wattshed.llm.secret_scan import find_secrets, redact_secrets

HEX_SECRET = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "MADEUPFORTHETEST"
HIGH_ENTROPY_SECRET = "q8Zr0vXk2LwPb7Tn4JcY1mHd"

SPAN_CASES = {
    "🔌 Password: 'hunter22' ok": [("assign", 2, 21)],
    'MY_APIKEY"  =abcdef': [("assign", 3, 19)],
    "secret = short, paſſword = abcdefgh, token:\nabcdefgh": [],
    "token=token = abcdefgh": [],
    f"token={HEX_SECRET}": [("assign", 0, 30), ("hex", 6, 30)],
    f"{HEX_SECRET} {HEX_SECRET[1:12]} {AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}": [
        ("hex", 0, 24),
        ("access", 37, 57),
    ],
    f"Bearer {HIGH_ENTROPY_SECRET}==.": [("random", 7, 33)],
    "AbstractSingletonProxyFactoryBean 4111111111111111 /usr/local/share/applications": [],
}
REDACTION_CASES = {
    f'token = "{HEX_SECRET}" and {HIGH_ENTROPY_SECRET}!': 'token = "[SECRET]" and [SECRET]!',
    f"{HEX_SECRET}{HIGH_ENTROPY_SECRET} é {AWS_ACCESS_KEY}": "[SECRET] é [SECRET]",
    "nothing to hide": "nothing to hide",
}


@pytest.fixture(scope="module")
def scanner(spark, corpus):
    return plans.train_corpus_scanner(read_text_table(spark, corpus, "documents"))


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def test_spans_are_sorted_and_use_code_point_offsets(spark, scanner):
    scanned_rows = find_secrets(documents(spark, SPAN_CASES), scanner).collect()
    assert {
        row.text: list(map(tuple, row.secrets)) for row in scanned_rows
    } == SPAN_CASES


def test_redaction_preserves_key_names_and_merges_overlapping_spans(spark, scanner):
    redacted_df = redact_secrets(documents(spark, REDACTION_CASES), scanner)
    assert_rows(
        redacted_df.select("doc_id", "text"), enumerate(REDACTION_CASES.values())
    )
    assert find_secrets(redacted_df, scanner).filter("size(secrets) > 0").count() == 0


def test_scanner_trains_on_edge_cases_and_leaves_them_unchanged(spark):
    docs = edge_case_documents(spark)
    scanner = plans.train_corpus_scanner(docs)
    assert_rows(
        find_secrets(docs, scanner).select("secrets"), [([],)] * len(EDGE_CASE_ROWS)
    )
    assert_rows(redact_secrets(docs, scanner), rows_of(docs))


def test_detects_secret_at_end_of_long_text(spark, scanner):
    spans = (
        find_secrets(
            documents(spark, ["é " * 1_000_000 + HIGH_ENTROPY_SECRET]), scanner
        )
        .first()
        .secrets
    )
    assert list(map(tuple, spans)) == [("random", 2_000_000, 2_000_024)]


def test_detects_only_known_patterns_without_training_data(spark):
    scanner = plans.train_corpus_scanner(documents(spark, []))
    assert find_secrets(documents(spark, []), scanner).count() == 0
    redacted_df = redact_secrets(
        documents(spark, [f"{HEX_SECRET} {HIGH_ENTROPY_SECRET}"]), scanner
    )
    assert redacted_df.first().text == f"[SECRET] {HIGH_ENTROPY_SECRET}"


def test_distinguishes_unseen_keys_from_real_identifiers(scanner):
    rng = random.Random(9)
    encoders = (
        base64.b16encode,
        base64.b32encode,
        base64.b64encode,
        base64.urlsafe_b64encode,
    )
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(200)
    ]
    identifiers = [
        name
        for namespace in (F, DataFrame, SparkContext, pytest)
        for name in dir(namespace)
    ]
    identifiers = [name for name in identifiers if len(name) >= scanner.min_length]
    assert len(identifiers) > 100
    assert sum(map(scanner.looks_random, keys)) >= 0.95 * len(keys)
    assert sum(map(scanner.looks_random, identifiers)) <= 0.01 * len(identifiers)


def test_randomness_model_learns_from_arbitrary_labelled_samples(spark):
    rows = [("abcabcabc", True), ("cbacbacba é", False)] * 200 + [
        (None, True),
        ("abc", None),
    ]
    model = train_randomness_model(
        spark.createDataFrame(rows, "text string, secret boolean")
    )
    assert model.bits("bcabcabca") > 5 and model.bits("acbacbacb") < -5


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    rows = [
        ("abc é🔌 cab", True, 3),
        ("", False, 2),
        ("a", False, 1),
        ("cbacba", False, 2),
    ]
    weighted_df = spark.createDataFrame(
        rows, "text string, secret boolean, weight int"
    ).coalesce(1)
    repeated_rows = [
        (text, secret) for text, secret, weight in rows for _ in range(weight)
    ]
    repeated_df = spark.createDataFrame(
        repeated_rows, "text string, secret boolean"
    ).repartition(8)
    weighted_ratios, repeated_ratios = (
        train_randomness_model(samples).log_ratios
        for samples in (weighted_df, repeated_df)
    )
    assert weighted_ratios.any() and (weighted_ratios == repeated_ratios).all()


def test_training_samples_include_every_word_of_large_corpus(spark):
    docs = documents(spark, ["zqzq " * (n % 60) for n in range(3000)])
    non_secret_df = generate_training_samples(docs).filter("NOT secret")
    n_occurrences = non_secret_df.agg(
        F.sum(regexp_count(lower("text"), lit("zqzq")))
    ).first()[0]
    assert n_occurrences == sum(n % 60 for n in range(3000))


def test_corpus_spans_match_reference_regexes(spark, corpus):
    docs = read_text_table(spark, corpus, "documents")
    scanned_rows = plans.secret_spans(spark, corpus).join(docs, "doc_id").collect()
    assert len(scanned_rows) == docs.count() and any(
        row.n_assign for row in scanned_rows
    )
    for row in scanned_rows:
        spans = reference_base_spans(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in ("assign", "access", "hex")
        )
