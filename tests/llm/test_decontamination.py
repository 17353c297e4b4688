"""Test each step against a reference implementation, and the full search against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattshed.llm import decontamination, plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.decontamination import LeakSearchConfig, find_leaks
from wattshed.llm.latent import fit_latent_space
from wattshed.llm.passages import split_passages, hash_words
from wattshed.llm.subsequence import MAX_SPAN_RATIO, SubsequencePattern

# A synthetic benchmark question.
QUESTION = (
    "A baker sells forty loaves every morning and twelve cakes every evening. How many items "
    "does the baker sell during one whole week?"
)
PARAPHRASED_QUESTION = (
    "Our baker hands out forty loaves each morning, plus twelve cakes each evening. So how many "
    "things does that baker sell in one week?"
)


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row, row = row, [0]
        for n, candidate in enumerate(right):
            row.append(
                prev_row[n] + 1 if word == candidate else max(prev_row[n + 1], row[n])
            )
    return row[-1]


def perturb_text(text: str, rng: random.Random, rate: float) -> str:
    """Delete, replace or insert a word after each word of ``text`` with probability ``rate``."""
    words = text.split()
    return " ".join(
        w if rng.random() > rate else rng.choice(["", "x", f"{w} x"]) for w in words
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=8),
    st.lists(st.integers(0, 5)),
    st.integers(1, 5),
)
def test_bit_parallel_lcs_matches_reference_on_best_window(pattern, words, min_length):
    windows = [words[n : n + MAX_SPAN_RATIO * len(pattern)] for n in range(len(words))]
    max_lcs = max(
        [reference_lcs_length(pattern, window) for window in windows], default=0
    )
    assert SubsequencePattern(pattern).best_match(words, min_length) == (
        max_lcs if max_lcs >= min_length else 0
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=6), st.lists(st.integers(0, 5)))
def test_heaviest_common_subsequence_matches_brute_force(pattern, words):
    subsequences = [
        list(subseq)
        for n in range(len(pattern) + 1)
        for subseq in combinations(pattern, n)
    ]
    common = [
        subseq
        for subseq in subsequences
        if reference_lcs_length(subseq, words) == len(subseq)
    ]
    max_weight = max(sum(3**word for word in subseq) for subseq in common)
    assert (
        SubsequencePattern(pattern).heaviest(words, [3**word for word in pattern])
        == max_weight
    )


def test_word_hashes_are_equal_iff_normalized_words_are_equal():
    texts = [
        "Größe, “GRÖßE”—größe\xa0a_b",
        "",
        "?!",
        "abcdefgh abcdefghi abcdefghijklmnopq" * 2,
    ]
    expected_words = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    words = hash_words(pa.array(texts))
    assert np.diff(words.bounds).tolist() == list(map(len, expected_words))
    pairs = set(zip(sum(expected_words, []), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


def test_passages_overlap_and_cover_each_text():
    passages = split_passages(np.arange(1, 9), np.array([0, 1, 1, 8]), 4)
    assert passages.whole().tolist() == [
        [1, 0, 0, 0],
        [2, 3, 4, 5],
        [4, 5, 6, 7],
        [6, 7, 8, 0],
    ]
    assert list(zip(passages.text, passages.start)) == [(0, 0), (2, 0), (2, 2), (2, 4)]


def test_context_window_extends_one_passage_each_side_within_text_bounds():
    bounds = np.array([0, 3, 3, 22, 29])
    passages = split_passages(np.arange(1, 30), bounds, 4)
    for text_idx, start, row in zip(
        passages.text, passages.start, passages.surroundings(slice(99))
    ):
        term_ids = range(bounds[text_idx] + 1, bounds[text_idx + 1] + 1)
        assert set(row) - {0} == set(term_ids[max(start - 4, 0) : start + 8])


def test_latent_space_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [generate_text(n) for n in range(200)]
    queries = [generate_text(-n, 40) for n in range(300, 330)]
    docs = documents(spark, texts).repartition(5)
    space = fit_latent_space(
        docs, hash_words(pa.array(queries)), 48, rank=20, sample_docs=200
    )
    rows = [
        space.terms.passages(hash_words(pa.array(part))).whole()
        for part in (texts, queries)
    ]
    counts = np.array(
        [np.bincount(row, minlength=space.terms.size)[1:] for row in np.vstack(rows)]
    )
    np.testing.assert_allclose(
        space.idf[1:], np.log1p(len(counts) / (counts > 0).sum(0)), 1e-5
    )

    matrix = counts * space.idf[1:]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[: len(rows[0])] *= (len(rows[1]) / len(rows[0])) ** 0.5
    captured_energy = np.square(
        matrix @ (space.vectors[1:] / space.idf[1:, None])
    ).sum()
    assert captured_energy == pytest.approx(
        np.square(np.linalg.svdvals(matrix)[:20]).sum(), rel=0.01
    )


def test_latent_space_is_fit_on_all_documents_of_large_corpus(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(12)]
    texts = [
        " ".join(rng.choices([*words, "other"], k=rng.randrange(90)))
        for _ in range(3000)
    ]
    queries = [" ".join(words[:7]), " ".join(words[5:])]
    docs = documents(spark, texts).repartition(3)
    sample_size = LeakSearchConfig().sample_docs
    space = fit_latent_space(
        docs, hash_words(pa.array(queries)), 48, rank=12, sample_docs=sample_size
    )

    rows = [
        space.terms.passages(hash_words(pa.array(part))).whole()
        for part in (texts, queries)
    ]
    counts = np.array(
        [np.bincount(row, minlength=space.terms.size)[1:] for row in np.vstack(rows)]
    )
    matrix = counts * space.idf[1:]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    matrix[: len(rows[0])] *= (len(rows[1]) / len(rows[0])) ** 0.5
    projected = matrix @ (space.vectors[1:] / space.idf[1:, None])
    expected_gram = np.diag(np.square(np.linalg.svdvals(matrix)))
    np.testing.assert_allclose(projected.T @ projected, expected_gram, atol=2e-5)


def test_copy_is_always_flagged_but_paraphrase_requires_answer(spark):
    snippets = [
        QUESTION.upper().replace(" ", " *\n"),
        f"{PARAPHRASED_QUESTION} It makes 364 items.",
        f"{PARAPHRASED_QUESTION} It makes 52 items.",
        " ".join(sorted(QUESTION.split())) + " 364 items",
        "364 items",
    ]
    texts = [
        f"{generate_text(n)} {snippet} {generate_text(n + 9)}"
        for n, snippet in enumerate(snippets)
    ]
    docs = documents(spark, texts + [generate_text(n) for n in range(20, 80)])
    items = spark.createDataFrame(
        [("q", QUESTION, "364 items")], ["item_id", "text", "solution"]
    )
    leaks = find_leaks(docs, items, "solution").drop("similarity")
    assert_rows(leaks, [(0, "q", 1.0, False), (1, "q", 14 / 23, True)])


@pytest.mark.parametrize(
    "n_items", [60, 1500], ids=["below the rank", "far above the rank"]
)
def test_search_has_high_recall_and_no_false_positives_on_injected_leaks(
    spark, n_items
):
    rng, config = random.Random(6), LeakSearchConfig()
    items = [generate_text(10_000 + n, rng.randint(15, 48)) for n in range(n_items)]
    injected = [
        perturb_text(items[n % n_items], rng, rng.choice([0, 0.15, 0.3]))
        for n in range(300)
    ]
    texts = [
        f"{generate_text(n, rng.randrange(200))} {leak} {generate_text(-n)}"
        for n, leak in enumerate(injected)
    ]
    docs = documents(spark, texts + [generate_text(n, 300) for n in range(1000, 1300)])
    leaks = find_leaks(docs, table(spark, "benchmark", enumerate(items)), search=config)

    def is_copy(n: int) -> bool:
        item_words = items[n % n_items].split()
        return reference_lcs_length(
            item_words, injected[n].split()
        ) >= config.copy_share * len(item_words)

    detected = set(rows_of(leaks.select("doc_id", "item_id")))
    copies = {(n, n % n_items) for n in range(len(injected)) if is_copy(n)}
    assert len(detected & copies) >= 0.95 * len(copies) > 200
    assert detected <= {(n, n % n_items) for n in range(len(injected))}


def test_handles_edge_case_documents_and_items_across_multiple_blocks(spark):
    suffix = " ".join(generate_text(0, 60_000).split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, suffix),
        (4, suffix),
        (5, suffix),
    ]
    benchmark = with_conflicting_columns(
        table(spark, "benchmark", [*items, (None, generate_text(2, 1000))])
    )
    docs = edge_case_documents(spark)
    leaks = find_leaks(
        docs, benchmark, search=LeakSearchConfig(block_bytes=2000, sample_docs=9)
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(13, 4), (13, 5), (None, None)])

    report = decontamination.contamination_report(docs, leaks)
    expected = [(n, False, 0, None) for n in range(13)] + [
        (13, True, 2, 4),
        (None, True, 1, None),
    ]
    assert_rows(report.select("doc_id", "contaminated", "n_items", "item_id"), expected)
    clean_docs = decontamination.drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select("doc_id", "text"),
        [r for r in EDGE_CASE_ROWS if r[0] not in (13, None)],
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [QUESTION]), ([None], [QUESTION]), (["a"], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    benchmark = table(spark, "benchmark", enumerate(items))
    assert find_leaks(documents(spark, texts), benchmark).isEmpty()


def test_flags_exactly_the_corpus_documents_containing_benchmark_items(spark, corpus):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = rows_of(read_text_table(spark, corpus, table_name))
        return [(row[0], " ".join(re.findall(r"\w+", row[1].lower()))) for row in rows]

    items = read_normalized_texts("benchmark")
    expected = [
        (n, any(item in text for _, item in items))
        for n, text in read_normalized_texts("documents")
    ]
    assert any(contaminated for _, contaminated in expected)
    report = plans.benchmark_contamination(spark, corpus)
    assert_rows(report.select("doc_id", "contaminated"), expected)
