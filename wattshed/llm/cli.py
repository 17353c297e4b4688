"""``python -m wattshed.llm <command>``: run an operator on Parquet and write to a new folder."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattshed import cli
from wattshed.cli.commands import argument, command, collect_commands, flag_argument
from wattshed.llm import (
    chat,
    decontamination,
    html_text,
    pieces,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from wattshed.llm.plans import train_corpus_scanner
from wattshed.llm.vocabularies import (
    BYTE_PAIR_RANKS,
    PIECE_MODEL,
    resolve_tokenizer_path,
)

DOCS_ARG = argument("docs", "documents with doc_id and text")
PAGES_ARG = argument("pages", "web pages with page_id, url and html")
OUTPUT_ARG = argument("output", "a new folder for the result")
TOKENIZER_ARG = argument(
    "--tokenizer", "its file; by default the usual one in TOKENIZER_DIR"
)


@command(PAGES_ARG, OUTPUT_ARG)
def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Replace each page's HTML with its visible text."""
    html_text.extract_text(spark.read.parquet(pages)).drop("html").write.parquet(output)


@command(
    PAGES_ARG,
    OUTPUT_ARG,
    argument(
        "--allow",
        "hosts and paths to trust",
        nargs="+",
        default=[],
        metavar="HOST/PATH",
    ),
    argument(
        "--block",
        "hosts and paths to block",
        nargs="+",
        default=[],
        metavar="HOST/PATH",
    ),
)
def filter_urls(
    spark: SparkSession, pages: str, output: str, allow: list[str], block: list[str]
) -> None:
    """Classify each page's URL using the allow and block rules or the host link graph."""
    patterns = {url_filter.ALLOW: allow, url_filter.BLOCK: block}
    rules = [
        url_filter.Rule.named(verdict, pattern)
        for verdict in patterns
        for pattern in patterns[verdict]
    ]
    url_filter.filter_urls(spark.read.parquet(pages), rules).write.parquet(output)


@command(argument("docs", "documents with doc_id, text, lang and source"), OUTPUT_ARG)
def judge_quality(spark: SparkSession, docs: str, output: str) -> None:
    """Evaluate each document's quality against the criteria for its language and source."""
    quality.evaluate_quality(spark.read.parquet(docs)).write.parquet(output)


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    argument("--labels", "doc_id and toxic, to learn the lexicon from"),
)
def drop_toxic(spark: SparkSession, docs: str, output: str, labels: str | None) -> None:
    """Filter out toxic documents."""
    docs_df = spark.read.parquet(docs)
    lexicon = toxicity.STARTER_LEXICON
    if labels is not None:
        lexicon = toxicity.learn_lexicon(docs_df, spark.read.parquet(labels))
    toxicity.drop_toxic(docs_df, lexicon).write.parquet(output)


@command(
    DOCS_ARG, OUTPUT_ARG, argument("--bits", "how many may differ", type=int, default=3)
)
def drop_near_duplicates(
    spark: SparkSession, docs: str, output: str, bits: int
) -> None:
    """Deduplicate by SimHash, keeping one document per near-duplicate cluster."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), max_distance=bits
    ).write.parquet(output)


@command(
    DOCS_ARG,
    argument("benchmark", "items with item_id and text"),
    OUTPUT_ARG,
    argument("--answer-column", "the benchmark's column of answers"),
)
def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    output: str,
    answer_column: str | None,
) -> None:
    """Filter out documents that copy or paraphrase a benchmark item."""
    docs_df = spark.read.parquet(docs)
    leaks_df = decontamination.find_leaks(
        docs_df, spark.read.parquet(benchmark), answer_column
    )
    decontamination.drop_contaminated(docs_df, leaks_df).write.parquet(output)


@command(DOCS_ARG, OUTPUT_ARG)
def redact_secrets(spark: SparkSession, docs: str, output: str) -> None:
    """Replace credentials and random-looking tokens with a placeholder."""
    docs_df = spark.read.parquet(docs)
    secret_scan.redact_secrets(docs_df, train_corpus_scanner(docs_df)).write.parquet(
        output
    )


@command(DOCS_ARG, OUTPUT_ARG, TOKENIZER_ARG)
def count_tokens(
    spark: SparkSession, docs: str, output: str, tokenizer: str | None
) -> None:
    """Add word and word-piece token counts to each document."""
    vocabulary = token_counts.read_vocabulary(
        tokenizer or resolve_tokenizer_path(PIECE_MODEL)
    )
    token_counts.count_tokens(spark.read.parquet(docs), vocabulary).write.parquet(
        output
    )


@command(DOCS_ARG, OUTPUT_ARG, TOKENIZER_ARG)
def encode(spark: SparkSession, docs: str, output: str, tokenizer: str | None) -> None:
    """Encode each document as SentencePiece IDs."""
    model_path = tokenizer or resolve_tokenizer_path(PIECE_MODEL)
    pieces.encode_pieces(spark.read.parquet(docs), model_path).write.parquet(output)


@command(argument("encoded", "rows with ids"), OUTPUT_ARG, TOKENIZER_ARG)
def decode(
    spark: SparkSession, encoded: str, output: str, tokenizer: str | None
) -> None:
    """Decode SentencePiece IDs back into text."""
    model_path = tokenizer or resolve_tokenizer_path(PIECE_MODEL)
    pieces.decode_pieces(spark.read.parquet(encoded), model_path).drop(
        "ids"
    ).write.parquet(output)


@command(
    argument("turns", "rows with conv_id, turn, role and text"),
    OUTPUT_ARG,
    TOKENIZER_ARG,
    flag_argument(
        "--train-on-end", "put the assistant's end markers under the loss mask too"
    ),
)
def format_chats(
    spark: SparkSession,
    turns: str,
    output: str,
    tokenizer: str | None,
    train_on_end: bool,
) -> None:
    """Encode conversations as token IDs with a loss mask."""
    ranks_path = tokenizer or resolve_tokenizer_path(BYTE_PAIR_RANKS)
    template = chat.ChatTemplate(ranks_path, train_on_end=train_on_end)
    chat.format_conversations(spark.read.parquet(turns), template).write.parquet(output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    commands = collect_commands(sys.modules[__name__])
    return cli.main(
        argv, spark, cli.build_parser(commands, "Training-data jobs on Spark.")
    )
