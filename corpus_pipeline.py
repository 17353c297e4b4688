"""Pipeline that cleans raw documents and tokenizes them for training.

Removes toxic documents, near duplicates and benchmark-contaminated documents, in that order, then
redacts secrets and tokenizes the result. Each stage is checkpointed to Parquet and read back by
the next, so executor loss only recomputes part of one stage, and an interrupted run can resume
from the last completed stage.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattshed.llm import decontamination, plans, secret_scan, simhash, toxicity
from wattshed.llm.dataset import read_text_table
from wattshed.sources.storage import Location, read_json, unique_work_folder, write_json

PROGRESS_FILE = "progress.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the dataset's labels.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, plans.learn_dataset_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each cluster.

    Documents are linked when their SimHashes over three-word shingles differ by at most 3 bits.
    Texts with no words, including nulls, form one cluster. Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item.

    Null and empty texts never match. Rows sharing an id (even null) are kept or dropped together.
    """
    leaks = decontamination.find_leaks(
        docs, read_text_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    redacted = secret_scan.redact_secrets(docs, plans.train_corpus_scanner(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids``, with digests of the ids and the decoded text.

    A null or empty text encodes to just the EOS id.
    """
    return plans.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the final stage's output."""
    return run_with_checkpoints(spark, sf_dir, unique_work_folder(spark, "pipeline"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str | Location
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output`` and skip completed stages.

    ``progress.json`` records the directory of each completed stage. Every attempt writes to a new
    directory, so partial output is never read and nothing is renamed or overwritten. The dataset
    must not change between attempts. The result depends only on ``output``, so a job with exclusive
    use of the session can wrap the call in ``temporary_work`` to clean up intermediate tables.
    """
    output = Location(spark, output)
    progress = _load_progress(output, Location(spark, sf_dir).qualified())
    checkpoints = progress["finished"]
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in checkpoints:
            stage_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(str(output / stage_dir))
            checkpoints[name] = stage_dir
            write_json(output / PROGRESS_FILE, progress)
        docs = spark.read.parquet(str(output / checkpoints[name]))
    return docs


def _load_progress(output: Location, dataset: str) -> dict:
    """Load the checkpoint state from ``output``, raising if it belongs to a different dataset."""
    progress = read_json(output / PROGRESS_FILE) or {"dataset": dataset, "finished": {}}
    if progress["dataset"] != dataset:
        raise ValueError(f"{output} holds a run over {progress['dataset']}")
    return progress
