"""Query plans that run each text operator with its default settings over a full dataset table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wattshed.llm import (
    chat,
    decontamination,
    html_text,
    markov,
    pieces,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from wattshed.llm.dataset import read_text_table
from wattshed.llm.url_filter import ALLOW, BLOCK, Rule
from wattshed.llm.vocabularies import (
    BYTE_PAIR_RANKS,
    PIECE_MODEL,
    resolve_tokenizer_path,
)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, with the evidence for any match."""
    docs = read_text_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_text_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, leaks)


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_text_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, based on ``URL_RULES`` or host reputation."""
    return url_filter.filter_urls(read_text_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_text_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = read_text_table(spark, data_dir, "pages")
    return html_text.extract_text(pages).select("page_id", "url", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    return quality.evaluate_quality(read_text_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``.

    Also return per-kind counts and a digest of the spans that match the known patterns.
    """
    docs = read_text_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(docs, train_corpus_scanner(docs)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def chat_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Tokenize the conversations, with a loss mask that selects the assistant's turns."""
    template = chat.ChatTemplate(resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return chat.format_conversations(
        read_text_table(spark, data_dir, "conversations"), template
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from lexicon training."""
    docs = read_text_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, learn_dataset_lexicon(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Count each document's words and tokens by greedy matching on the SentencePiece vocabulary."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    counts = token_counts.count_tokens(
        read_text_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", *token_counts.TOKEN_COUNTS_SCHEMA.names)


def encode_with_digests(
    docs: DataFrame, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Encode each row to ``ids``, with SHA-256 digests of the ids and of the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode_pieces(docs, model_path, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def train_corpus_scanner(docs: DataFrame) -> secret_scan.SecretScanner:
    """Build a secret scanner whose randomness model is trained on ordinary words in ``docs``."""
    return secret_scan.SecretScanner(
        markov.train_randomness_model(markov.generate_training_samples(docs))
    )


def learn_dataset_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train the toxicity lexicon on the dataset's labels, excluding the holdout set."""
    labels = read_text_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.learn_lexicon(read_text_table(spark, data_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
