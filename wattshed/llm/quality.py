"""Quality rules whose cutoffs adapt to each language and source, in built-in functions only.

German words are longer than Spanish ones and a forum has more symbols than a newspaper, so one
fixed cutoff suits none of them. Instead every signal is summarised per language and source in a
mergeable quantile sketch, and a document is rejected if it lies far outside its group's quartiles.
Unlike a cut at a percentile, such fences take nothing from a group that is wholly clean.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from wattshed.llm.frames import text_or_empty, exclude_doc_ids
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
WINDOW_WORDS = 3

# What no group may fall short of, however poor it is as a whole.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A sketch of this size places a quantile to within about 0.3 percent of the rows.
SKETCH_SIZE = 1024


class Signal(NamedTuple):
    """The ratio of two counts, which is suspicious when high and, if ``two_sided``, when low.

    Most documents of a group may have the very same value, such as no symbol at all. The distance
    between the quartiles is therefore taken to be at least ``least_spread``.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts that the signals are made of, for each whole text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words in three-word windows that occur more than once, the first occurrence included.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = docs.select("doc_id", "lang", "source", text_or_empty()).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": lines,
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count("text", lit(UPPERCASE_PATTERN)),
        }
    )
    counted = parts.withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(array_join("words", "")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
        }
    )
    counts = [
        col(name).cast("long") for name in (*COUNT_COLUMNS, "n_capitals", "n_lines")
    ]
    return _with_repeat_count(counted).select("doc_id", "lang", "source", *counts)


def sketch_signals(
    measures: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """For each ``lang`` and ``source``: its ``n_rows``, and a quantile sketch of every signal."""
    sketches = [
        kll_sketch_agg_double(s.value(), SKETCH_SIZE).alias(s.name) for s in signals
    ]
    return measures.groupBy("lang", "source").agg(
        F.count("*").alias("n_rows"), *sketches
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Merge sketches per ``keys``: those of several deliveries, or of a language's sources."""
    merged = [kll_merge_agg_double(s.name, SKETCH_SIZE).alias(s.name) for s in signals]
    return sketches.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), *merged)


def compute_adaptive_fences(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Each ``group`` of the stored ``sketches`` with a ``low`` and ``high`` fence per signal.

    A fence lies ``reach`` times the distance between the quartiles beyond the nearer one. A group
    with fewer than ``min_docs`` values takes the fences of its language, or else of the corpus.
    """

    def fences(name: str, at_least: int) -> Column:
        return struct(
            *[_fence_bounds(signal, reach, at_least) for signal in signals]
        ).alias(name)

    language = struct("lang").alias("language")
    own = sketches.select(_group_key(), language, "n_rows", fences("own", min_docs))
    wider = merge_sketches(sketches, ["lang"], signals).select(
        language, fences("wider", min_docs)
    )
    widest = merge_sketches(sketches, [], signals).select(fences("widest", 1)).scalar()
    chosen = [
        coalesce(*[col(level)[s.name] for level in ("own", "wider", "widest")]).alias(
            s.name
        )
        for s in signals
    ]
    levels = own.join(wider, "language").withColumn("widest", widest)
    return levels.select("group", "n_rows", *chosen)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """``doc_id``, its counts, ``base_failed``, ``kept`` and the ``outliers`` for every row.

    ``base_failed`` marks texts of under 50 words, null and empty ones among them, or with over
    half of their words in repeats. A row is kept if it passes that and no signal is an outlier;
    a value exactly on a fence passes. A null language or source is a group like any other.
    Repeated rows all count and each get their row. Other columns are ignored.
    """
    measures = materialize(compute_text_metrics(docs))
    sketches = materialize(sketch_signals(measures, signals))
    fences = materialize(compute_adaptive_fences(sketches, signals, reach, min_docs))
    fenced = salted_join(
        measures.select("*", _group_key()), fences, find_hot_keys(fences, "group")
    )

    def name_if_outside(signal: Signal) -> Column:
        value, fence = signal.value(), col(signal.name)
        return when((value < fence["low"]) | (value > fence["high"]), signal.name)

    outliers = array_compact(array(*map(name_if_outside, signals)))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | repetitive
    return fenced.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
        array_join(outliers, ",").alias("outliers"),
    )


def drop_low_quality(docs: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``verdicts`` keep.

    By default they are those of :func:`judge_quality`. Rows with the same id, null included, stay
    only if all of them pass.
    """
    verdicts = evaluate_quality(docs) if verdicts is None else verdicts
    return exclude_doc_ids(
        docs, materialize(verdicts.filter("NOT kept").select("doc_id"))
    )


def _group_key() -> Column:
    """As a struct, the pair equals itself in a join even where a part of it is null."""
    return struct("lang", "source").alias("group")


def _fence_bounds(signal: Signal, reach: float, at_least: int) -> Column:
    """The fences from a signal's sketch; null if that has fewer than ``at_least`` values."""
    lower, upper = (
        kll_sketch_get_quantile_double(signal.name, lit(q)) for q in (0.25, 0.75)
    )
    margin = reach * greatest(upper - lower, lit(signal.least_spread))
    low = lower - margin if signal.two_sided else lit(0.0)
    fence = struct(low.alias("low"), (upper + margin).alias("high"))
    return when(kll_sketch_get_n_double(signal.name) >= at_least, fence).alias(
        signal.name
    )


def _with_repeat_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, by sorting the windows of ``words`` within each row.

    Sorting numbers is much cheaper than sorting strings. So each window is first packed into a
    number, its hash above its start, and only those that share a hash are compared as text.
    """
    words = col("words")

    def window(start: Column) -> list[Column]:
        return [words[start + n] for n in range(WINDOW_WORDS)]

    def packed(start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def newly_covered(start: Column, n: Column) -> Column:
        return least(get("repeats", n + 1) - start, lit(WINDOW_WORDS))

    last_start = size(words) - WINDOW_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    same_hash = _filter_adjacent_duplicates(
        "numbers", lambda number: shiftright(number, 32)
    )
    same_text = _filter_adjacent_duplicates("suspects", lambda suspect: suspect["text"])
    covered = aggregate(transform("repeats", newly_covered), lit(0), lambda a, b: a + b)
    return (
        rows.withColumn("numbers", sort_array(transform(starts, packed)))
        .withColumn("suspects", sort_array(transform(same_hash, spelled_out)))
        .withColumn("repeats", sort_array(same_text["start"]))
        .withColumn("n_repeat_words", covered)
    )


def _filter_adjacent_duplicates(
    ordered: str, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array whose ``key`` equals that of the one before or after."""

    def is_repeated(element: Column, n: Column) -> Column:
        return key(element).isin(key(get(ordered, n - 1)), key(get(ordered, n + 1)))

    return F.filter(ordered, is_repeated)
