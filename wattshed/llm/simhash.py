"""Near-duplicate detection with SimHash, using banding and pivot-based candidate pruning.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances
to any pivot differ by at most ``d``. Each distinct fingerprint is therefore compared with a set of
pivots. A pair is pruned as soon as one pivot violates this bound, and the rest are verified.

Pruning is still pairwise, so it runs within small buckets, called cells. The bits that vary within
a cell are split into ``d + 1`` bands. A similar pair must match on at least one band, so it shares
one of the sub-cells keyed by band value. Cells are split recursively until they are small enough,
regardless of the size of the corpus or of a near-duplicate cluster, with no false negatives.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattshed.llm.batches import Columns, with_computed_columns
from wattshed.llm.components import connected_components
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.schemas import BIGINT, struct
from wattshed.sources.storage import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
N_PIVOTS = 32
CELL_SIZE = 256

_SHINGLES_AT_ONCE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    every time. Text shorter than a shingle is treated as one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, computed over the full ``text``. Null is treated as empty."""
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, "text", compute, struct(fingerprint=BIGINT))


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = N_PIVOTS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``low, high`` for every pair of fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be distinct and materialized. A pair appears once per shared cell.
    ``cell_size`` caps the number of fingerprints compared pairwise; it and ``n_pivots`` affect
    performance but not which pairs are found.
    """
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must be at least 0, and cell_size 2 ** max_distance"
        )
    members = _partition_into_cells(
        fingerprints.select("fingerprint"), max_distance + 1, cell_size
    )
    # Pivot distances are several times larger than a fingerprint, so add them after the last shuffle.
    cells = _build_pivot_table(members.repartition("cell"), n_pivots)
    left = cells.select(
        "cell", col("fingerprint").alias("low"), col("to_pivots").alias("a")
    )
    right = cells.select(
        "cell", col("fingerprint").alias("high"), col("to_pivots").alias("b")
    )
    diffs = [F.abs(col("a")[pivot] - col("b")[pivot]) for pivot in range(n_pivots)]
    is_candidate = reduce(
        and_, [diff <= max_distance for diff in diffs], col("low") < col("high")
    )
    is_similar = _hamming_distance(col("low"), col("high")) <= max_distance
    return (
        left.join(right, "cell").filter(is_candidate & is_similar).select("low", "high")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts with no
    words have fingerprint 0 and are matched like any other. Duplicate rows and ids are preserved.
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    rows, fingerprint_stats = _group_by_fingerprint(docs, shingle_words)
    representatives = _assign_representatives(
        fingerprint_stats, max_distance, cell_size
    )
    components = representatives.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    hot_keys = find_hot_keys(fingerprint_stats, "fingerprint")
    grouped = salted_join(
        rows.select("identity.doc_id", "fingerprint"), components, hot_keys
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    any remaining ties arbitrarily.
    """
    _, fingerprint_stats = _group_by_fingerprint(docs, shingle_words)
    representatives = _assign_representatives(
        fingerprint_stats, max_distance, cell_size
    ).filter(col("leader") == col("first"))
    keys_to_keep = representatives.select(col("leader").alias("identity"))
    # Match the join key types exactly so that the join reuses the deduplication shuffle.
    row_key = (
        _row_key().cast(keys_to_keep.schema["identity"].dataType).alias("identity")
    )
    deduplicated = docs.groupBy(row_key).agg(first(F.struct("*")).alias("row"))
    return deduplicated.join(keys_to_keep, "identity", "left_semi").select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    return [
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    ]


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _build_pivot_table(fingerprints: DataFrame, n_pivots: int) -> DataFrame:
    """Add ``to_pivots``, the Hamming distance from each fingerprint to each pivot.

    Fingerprints are uniformly distributed, so pseudo-random pivots work as well as selected ones.
    """
    distances = [
        _hamming_distance(col("fingerprint"), xxhash64(lit(n))) for n in range(n_pivots)
    ]
    return fingerprints.withColumn(
        "to_pivots", array(*distances).cast("array<tinyint>")
    )


def _partition_into_cells(
    fingerprints: DataFrame, n_bands: int, cell_size: int
) -> DataFrame:
    """Return one row per ``cell`` and member ``fingerprint``, at most ``cell_size`` per cell."""
    pending = fingerprints.withColumns(
        {"cell": lit(0), "parts": lit(_initial_band_masks(n_bands))}
    )
    levels = []
    while True:
        band_mask = col("part")
        cell = xxhash64(
            "cell", band_mask, band_mask.bitwiseAND(col("fingerprint"))
        ).alias("cell")
        members = pending.withColumn("part", explode("parts")).select(
            cell, "fingerprint"
        )
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        cell_stats = materialize(
            members.groupBy("cell").agg(count("*").alias("n_rows"), varying_bits)
        )
        within_limit = col("n_rows") <= cell_size
        if cell_stats.filter(~within_limit).isEmpty():
            return reduce(DataFrame.unionByName, levels, members)

        hot_keys = find_hot_keys(cell_stats, "cell")
        levels.append(
            salted_join(
                members, cell_stats.filter(within_limit).select("cell"), hot_keys
            )
        )
        to_split = cell_stats.filter(~within_limit).select(
            "cell", _split_mask(col("varying"), n_bands)
        )
        pending = materialize(salted_join(members, to_split, hot_keys))


def _initial_band_masks(n_bands: int) -> np.ndarray:
    bits = np.left_shift(1, np.arange(BITS, dtype=np.int64))
    return np.array(
        [np.bitwise_or.reduce(bits[band::n_bands]) for band in range(n_bands)]
    )


def _split_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` band masks."""
    bits = F.filter(
        lit(_initial_band_masks(BITS)), lambda bit: bit.bitwiseAND(mask) != 0
    )

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_band_mask, range(n_bands))).alias("parts")


def _row_key() -> Column:
    """Build a key that identifies a row and sorts by id (nulls last), then by text hash."""
    fields = (
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    return F.struct(*fields).alias("identity")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's fingerprint, and each fingerprint's row count and minimum row key."""
    hashed = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    rows = materialize(hashed.select(_row_key(), "fingerprint"))
    aggregations = count("*").alias("n_rows"), F.min("identity").alias("first")
    return rows, materialize(rows.groupBy("fingerprint").agg(*aggregations))


def _assign_representatives(
    fingerprint_stats: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint a ``leader``, the minimum row key in its connected component."""
    roots = connected_components(
        find_similar_pairs(fingerprint_stats, max_distance, cell_size=cell_size)
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    aggregations = count("*").alias("n_rows"), F.min("first").alias("leader")
    groups = materialize(
        roots.join(fingerprint_stats, "fingerprint").groupBy("root").agg(*aggregations)
    )
    representatives = salted_join(
        roots, groups.drop("n_rows"), find_hot_keys(groups, "root")
    )
    return fingerprint_stats.join(representatives, "fingerprint", "left").select(
        "fingerprint", "first", coalesce("leader", "first").alias("leader")
    )
