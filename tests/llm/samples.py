"""Sample inputs for the text operator tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df
from wattshed.llm.dataset import TEXT_TABLE_SCHEMAS

_SYLLABLES = "an be co da el fi go hu in jo ka le mi no or pa ri su te ul".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    answer block cell fingerprint group host ids identity kept lines n_rows n_tokens n_words part
    path row rule score secrets section shard slice toxic verdict words
    """.split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic words with Zipf-distributed frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading,   inner and trailing  ",
    "line\nbreaks\r\n\n\nline\nline",
    "ÀÉÎ İß ǅ ﬁ \u212a ſ e\u0301 no\xa0break em\u2003space \x1c\x85\x00",
    "日本語のテキスト 🔌👩\u200d🔬 \U0010ffff �\ufeff",
    "▁marked▁▁words ▁ <s></s><unk> <0x41>",
    "x" * 30_000,
    "la " * 5000,
    generate_text(0, 60_000),
]

# Every edge-case text, plus a duplicate row, a duplicate id with different text, and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (5, generate_text(1)),
    (None, generate_text(2)),
    (None, None),
]


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame with the named text table's schema. Omitted columns are null."""
    return make_df(spark, TEXT_TABLE_SCHEMAS[name], rows)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_cols, lit("in the way")))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))
