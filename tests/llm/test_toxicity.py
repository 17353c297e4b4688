"""Test normalization, term matching and lexicon training. Insults and obfuscations are synthetic."""

from __future__ import annotations

import math
import re
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    edge_case_documents,
    generate_text,
    table,
)
from wattshed.llm import frames, plans, toxicity
from wattshed.llm.dataset import read_text_table
from wattshed.llm.lexicon import TermMatcher, fold
from wattshed.llm.toxicity import STARTER_LEXICON, Lexicon
from wattshed.sources.dataset import table_path

TERMS = ["idiot*", "scum", "loser", "fail", "go away"]

TERM_MATCH_CASES = {
    "You IDIOTS, idiot!!": ["idiot*"] * 2,
    "іdіоt ѕсum ΙDΙΟΤ": ["idiot*", "idiot*", "scum"],
    "ｉｄｉｏｔ 𝐬𝐜𝐮𝐦": ["idiot*", "scum"],
    "lo\u200bs\xader l\u0336o\u0336ser": ["loser"] * 2,
    "1d10t id!ot $cum 5cum$$$ 1053r": ["idiot*", "idiot*", "loser", "scum", "scum"],
    "Go,\n away": ["go away"],
    "scumbag closer antiidiot fall 1053 go awayward": [],
    "p0nd scum is idiot-proof": [],
    "scum pond scum scum": ["scum"] * 2,
}


def logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


@pytest.mark.parametrize("text", TERM_MATCH_CASES)
def test_matches_obfuscated_terms_and_ignores_benign_text(text):
    hits, _ = TermMatcher(TERMS, ["pond scum", "idiot proof"]).count(text)
    assert (
        sorted(TERMS[term_index] for term_index in hits.elements())
        == TERM_MATCH_CASES[text]
    )


def test_fold_preserves_numbers_and_accents():
    assert fold("$455, año!! Café !no") == ["455", "año", "café", "no"]


def test_fold_handles_all_code_points_and_case_folds_non_latin_scripts():
    assert fold(" ".join(map(chr, range(sys.maxunicode + 1))))
    assert fold("ВРАНЬЁ ΒΛΑΚΑ") == fold("враньё βλακα")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.from_regex(r"[ail]{1,3}( a)?\*?", fullmatch=True)),
    st.text("ail ", max_size=40),
)
def test_term_matcher_agrees_with_per_term_regex_search(terms, text):
    normalized_text = " ".join(text.split())
    patterns = [rf"(?=\b{term.replace('*', '[a-z]*')}\b)" for term in terms]
    hits, n_words = TermMatcher(terms).count(text)
    assert [hits[n] for n in range(len(terms))] == [
        len(re.findall(p, normalized_text)) for p in patterns
    ]
    assert n_words == len(text.split())


def test_score_sums_term_weights_and_normalizes_by_length(spark):
    texts = [
        "scum",
        "scum loser scum",
        "scum " + "word " * 399,
        "word " * 999_999 + "scum",
    ]
    lexicon = Lexicon({"scum": 4, "loser": 1}, bias=-3)
    scored_df = toxicity.score_toxicity(documents(spark, texts), lexicon)
    expected = [
        (logistic(1), 1),
        (logistic(6), 3),
        (logistic(-1), 1),
        (logistic(-2.96), 1),
    ]
    assert_rows(
        scored_df.orderBy("doc_id").select("score", "n_hits"), expected, ordered=True
    )


def test_edge_case_rows_get_bias_only_score_and_are_kept(spark):
    docs = edge_case_documents(spark)
    scores = toxicity.score_toxicity(docs).select("score")
    assert_rows(scores, [(logistic(STARTER_LEXICON.bias),)] * len(EDGE_CASE_ROWS))
    assert_rows(toxicity.drop_toxic(docs, Lexicon({})), rows_of(docs))
    assert toxicity.score_toxicity(documents(spark, [])).count() == 0


def test_training_handles_edge_case_labels_and_requires_both_classes(spark):
    docs = edge_case_documents(spark)
    edge_case_labels = [
        (0, 1, 0),
        (1, 1, None),
        (None, 1, 1),
        (4, 1, 0),
        (5, 1, 0),
        (5, 1, 1),
        (99, 1, 1),
    ]
    assert (
        toxicity.learn_lexicon(docs, table(spark, "labels", edge_case_labels)).bias
        > STARTER_LEXICON.bias
    )
    for labels in ([], edge_case_labels[:4]):
        assert (
            toxicity.learn_lexicon(docs, table(spark, "labels", labels))
            == STARTER_LEXICON
        )


def test_learns_stem_without_overfitting_to_near_duplicate_toxic_texts(spark):
    def append_insults(text: str, word_index: int) -> str:
        return f"{text} zwyx{VOCABULARY[word_index]} zwyx{VOCABULARY[word_index + 1]}"

    toxic_texts = [append_insults(generate_text(n), n) for n in range(60)]
    toxic_texts += [append_insults(generate_text(1000), n) for n in range(20)]
    texts = toxic_texts + [generate_text(n) for n in range(100, 700)]
    labels = table(
        spark,
        "labels",
        [(n, None, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels, max_examples=500)

    unseen_texts = [
        append_insults(generate_text(2000), 3000),
        "what an idiot",
        generate_text(1000),
        generate_text(2000),
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, unseen_texts), lexicon)
    assert_rows(filtered_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    "sieve_words", [frames.MAX_SIEVE_WORDS, 1], ids=["roomy", "overfull"]
)
def test_builds_one_training_example_per_distinct_labelled_text(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "MAX_SIEVE_WORDS", sieve_words)
    rows = [(n, f"text {n}") for n in range(600)] + [
        (1, "a"),
        (2, "text 3"),
        (4, "text 4"),
    ]
    labels = spark.createDataFrame(
        [(n, n < 3) for n in range(300)], "doc_id int, toxic boolean"
    )
    examples = toxicity._build_training_examples(
        table(spark, "documents", rows).select("doc_id", "text"), labels
    )
    assert_rows(examples, [(f"text {n}", n <= 3) for n in range(300) if n != 2])


@pytest.mark.parametrize(
    ("terms_held", "n_rows"), [(4, 3), (3, 30)], ids=["roomy", "overfull"]
)
def test_counts_terms_across_batches_in_bounded_memory(monkeypatch, terms_held, n_rows):
    monkeypatch.setattr(toxicity, "_TERMS_HELD", terms_held)
    monkeypatch.setattr(toxicity, "_TERMS_AT_ONCE", 2)
    batches = [pa.record_batch({"text": ["a b a", "b c"], "toxic": [True, False]})] * 10
    rows = [
        row for columns in toxicity._count_terms(iter(batches)) for row in zip(*columns)
    ]
    assert len(rows) == n_rows
    assert Counter("".join(term * n for term, n, _ in rows)) == {
        "a": 10,
        "b": 20,
        "c": 10,
    }
    assert Counter("".join(term * n_toxic for term, _, n_toxic in rows)) == {
        "a": 10,
        "b": 10,
    }


def test_classifies_held_out_documents_accurately(spark, datasets):
    data_dir = str(datasets / "sf0.1")
    scored_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_text_table(spark, data_dir, "labels"), "doc_id")
    flag_rates = dict(rows_of(labelled_df.groupBy("toxic").avg("predicted")))
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    labels = read_text_table(spark, corpus, "labels")
    flipped_label = when(plans.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    docs = read_text_table(spark, corpus, "documents").repartition(3)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    assert plans.learn_dataset_lexicon(
        spark, str(tmp_path)
    ) == plans.learn_dataset_lexicon(spark, corpus)
