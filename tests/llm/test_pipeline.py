"""End-to-end tests for the corpus pipeline. The insult and the credential are synthetic."""

from __future__ import annotations

import shlex

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    edge_case_documents,
    generate_text,
    table,
)
from tests.test_executor_loss import losing_executors
from wattshed.llm import latent, plans, simhash, toxicity
from wattshed.llm.cli import main
from wattshed.sources.dataset import table_path
from wattshed.sources.storage import materialize

BENCHMARK_ITEM = generate_text(100, 30)
TEXTS = {
    1: f"{generate_text(1, 3000)} {'you idiot ' * 30}",
    2: generate_text(1, 3000),
    3: f"{generate_text(1, 3000)} again",
    4: f"{generate_text(4)} {BENCHMARK_ITEM} {generate_text(5)}",
    5: f"{generate_text(6)} password = not-a-real-one",
    6: generate_text(7),
}
EXPECTED_TEXTS = {
    2: TEXTS[2],
    5: f"{generate_text(6)} password = [SECRET]",
    6: TEXTS[6],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, 1, int(n == 1)) for n in TEXTS]
    tables = {
        "documents": TEXTS.items(),
        "benchmark": [(1, BENCHMARK_ITEM)],
        "labels": labels,
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(corpus_dir, name))
    return corpus_dir


def test_pipeline_applies_all_stages_despite_executor_loss(
    spark, data_dir, piece_model
):
    with losing_executors(spark) as executor_losses:
        result = corpus_pipeline.run(spark, data_dir)
    tokenizer = SentencePieceProcessor(model_file=str(piece_model))
    expected = [
        (n, tokenizer.encode(text, add_eos=True)) for n, text in EXPECTED_TEXTS.items()
    ]
    assert executor_losses
    assert_rows(result.select("doc_id", "ids"), expected)


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, data_dir, home, stopped_at, monkeypatch
):
    with stopped_at(simhash, "drop_near_duplicates"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, home)
    monkeypatch.delattr(toxicity, "drop_toxic")
    assert_rows(
        corpus_pipeline.run_with_checkpoints(spark, data_dir, home).select("doc_id"),
        zip(EXPECTED_TEXTS),
    )
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run_with_checkpoints(spark, f"{data_dir}-other", home)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = materialize(edge_case_documents(spark))
    result = materialize(stage(spark, docs, data_dir))
    # Five texts contain no words, and one row is duplicated.
    assert result.count() == len(EDGE_CASE_ROWS) - (
        5 if name == "near_duplicates" else 0
    )
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert rows_of(stage(spark, materialize(docs.limit(0)), data_dir)) == []


def test_decontamination_fits_latent_space_on_all_documents(
    spark, data_dir, monkeypatch
):
    original_spread_gram = latent._spread_gram
    fitted_row_counts = set()

    def spy_spread_gram(matrix, *factors):
        fitted_row_counts.add(matrix.count())
        return original_spread_gram(matrix, *factors)

    monkeypatch.setattr(latent, "_spread_gram", spy_spread_gram)
    docs = documents(
        spark, [BENCHMARK_ITEM, *(generate_text(n, 20) for n in range(1000, 3499))]
    )
    assert corpus_pipeline.drop_contaminated(spark, docs, data_dir).count() == 2499
    assert fitted_row_counts == {2500}


def test_toxicity_stage_trains_on_all_labelled_documents(spark, tmp_path):
    # Each synthetic insult appears in exactly two texts, the minimum needed to learn a term.
    train_ids = [
        n
        for (n,) in rows_of(
            spark.range(60_000).toDF("doc_id").filter(~plans.is_held_out())
        )
    ]
    insults = {
        doc_id: f"zq{VOCABULARY[n // 2]} " * 3
        for n, doc_id in enumerate(train_ids[:40])
    }
    texts = [(n, f"{insults.get(n, '')}note {n}") for n in train_ids]
    labels = [(n, 1, int(n in insults)) for n in train_ids]
    for name, rows in {"documents": texts, "labels": labels}.items():
        table(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    docs = spark.read.parquet(table_path(str(tmp_path), "documents"))
    filtered_df = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert set(train_ids) - {
        n for (n,) in rows_of(filtered_df.select("doc_id"))
    } == set(insults)


def test_cli_commands_chain_through_parquet_directories(spark, data_dir, tmp_path):
    def run_cli(command: str) -> int:
        return main(
            shlex.split(command.replace("~", str(tmp_path)).replace("@", data_dir)),
            spark,
        )

    assert run_cli("drop-toxic @/documents.parquet ~/polite") == 0
    assert run_cli("drop-near-duplicates ~/polite ~/unique") == 0
    assert run_cli("decontaminate ~/unique @/benchmark.parquet ~/fair") == 0
    assert run_cli("redact-secrets ~/fair ~/safe") == 0
    assert run_cli("count-tokens ~/safe ~/counted") == 0
    token_counts_df = spark.read.parquet(f"{tmp_path}/counted")
    assert_rows(token_counts_df.select("doc_id", "text"), EXPECTED_TEXTS.items())
    assert run_cli("count-tokens ~/safe ~/counted") == 1
