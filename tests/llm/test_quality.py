"""Test text metrics against a pure-Python reference, and outlier fences across differing groups."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, lit

from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattshed.jobs.benchmark import explain_string
from wattshed.llm import plans, quality
from wattshed.llm.dataset import read_text_table
from wattshed.sources.storage import materialize


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeat_words,
        base_failed,
    )


def select_base_columns(evaluated_df):
    return evaluated_df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed")


def generate_hashtag_text(seed: int) -> str:
    return " ".join(f"#{word[1:]}" for word in generate_text(seed).split())


def test_edge_case_counts_match_reference(spark):
    evaluated_df = quality.evaluate_quality(edge_case_documents(spark))
    assert_rows(
        select_base_columns(evaluated_df),
        [(n, *reference_counts(text)) for n, text in EDGE_CASE_ROWS],
    )
    assert evaluated_df.where("kept IS NULL OR (base_failed AND kept)").count() == 0


def test_rows_with_same_id_are_kept_only_if_all_pass(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(2)),
        (2, None),
        (None, generate_text(3)),
        (4, "short"),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_handles_empty_input_and_blank_texts(spark, texts):
    evaluated_df = quality.evaluate_quality(documents(spark, texts))
    assert_rows(evaluated_df.select("kept"), [(False,)] * len(texts))


def test_overlapping_repeats_and_base_rule_thresholds(spark):
    rng = random.Random(2)
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "c\n"], k=n % 30)) for n in range(300)
    ]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)]
    texts += [" ".join(unique_words[:n] + unique_words[:25]) for n in (75, 74)]
    evaluated_df = quality.evaluate_quality(documents(spark, texts))
    assert_rows(
        select_base_columns(evaluated_df),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )
    assert [reference_counts(text)[-1] for text in texts[-4:]] == [
        True,
        False,
        False,
        True,
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word = col("id").cast("string")
    grouped_by_hash = spark.range(400_000).groupBy(F.hash(lit("a"), lit("b"), word))
    _, (word_a, word_b) = (
        grouped_by_hash.agg(collect_list(word).alias("w")).where("size(w) = 2").first()
    )
    metrics_df = quality.compute_text_metrics(
        documents(spark, [f"a b {word_a} a b {word_b}"])
    )
    assert metrics_df.first().n_repeat_words == 0


def test_outlier_fences_adapt_to_each_source(spark):
    rows = [(generate_text(n), "en", "news") for n in range(400)]
    rows += [(generate_hashtag_text(n), "en", "tags") for n in range(60)]
    rows += [(generate_hashtag_text(n), None, None) for n in range(60)]
    probe_groups = [
        ("en", "news"),
        ("en", "tags"),
        ("en", "new"),
        (None, "new"),
        ("new", "new"),
    ]
    rows += [(generate_hashtag_text(0), *group) for group in probe_groups]
    docs = table(spark, "documents", [(n, *row) for n, row in enumerate(rows, -520)])
    rejected_df = quality.evaluate_quality(docs).where("NOT kept")
    assert_rows(
        rejected_df.select("doc_id", "outliers"), [(n, "symbols") for n in (0, 2, 4)]
    )


def test_fences_from_merged_sketches_approximate_exact_quartiles(spark):
    values = np.random.default_rng(1).lognormal(size=20_000)
    signals = [quality.Signal("x", "value", "one", 0.0, two_sided=True)]
    rows = [("en", "web", float(value), 1) for value in values]
    metrics_df = spark.createDataFrame(
        rows, "lang string, source string, value double, one int"
    )
    low_sketch, high_sketch = (
        quality.sketch_signals(metrics_df.where(f"value {op} 1"), signals)
        for op in "<>"
    )
    merged_df = quality.merge_sketches(
        low_sketch.union(high_sketch), ["lang", "source"], signals
    )

    (fences,) = quality.compute_adaptive_fences(
        materialize(merged_df), signals, reach=0
    ).collect()
    assert fences.n_rows == len(values)
    assert [(values < fence).mean() for fence in fences.x] == pytest.approx(
        [0.25, 0.75], abs=0.01
    )


def test_plan_tokenizes_once_and_avoids_python_udfs(spark, corpus):
    docs = read_text_table(spark, corpus, "documents")
    metrics_plan = explain_string(quality.compute_text_metrics(docs))
    assert len(re.findall(r"regexp_extract_all\(text#\d+, \[\^", metrics_plan)) == 1
    assert not re.search("Python|Pandas|Arrow|Exchange", metrics_plan)
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", explain_string(quality.evaluate_quality(docs))
    )


def test_keeps_high_quality_and_rejects_low_quality_corpus_documents(spark, corpus):
    evaluated_df = plans.quality_verdicts(spark, corpus)
    texts = rows_of(
        read_text_table(spark, corpus, "documents").select("doc_id", "text")
    )
    assert_rows(
        select_base_columns(evaluated_df),
        [(n, *reference_counts(text)) for n, text in texts],
    )
    labels = read_text_table(spark, corpus, "labels")
    labelled_df = evaluated_df.where("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        rows_of(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
