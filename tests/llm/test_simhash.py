"""Test SimHash fingerprints, similar pairs and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.samples import make_df
from wattshed.jobs.benchmark import explain_string
from wattshed.llm import plans, simhash
from wattshed.llm.components import connected_components
from wattshed.llm.dataset import read_text_table
from wattshed.schemas import BIGINT, struct
from wattshed.sources.storage import materialize

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [f"{xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_pairs(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_roots(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in pairs:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_roots(reference_pairs(value for _, value in fingerprints))
    group_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        group_ids.setdefault(roots.get(value, value), doc_id)
    return [
        (doc_id, value, group_ids.get(roots.get(value, value)))
        for doc_id, value in fingerprints
    ]


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    fingerprints_df = simhash.with_fingerprints(documents(spark, ["One\t twÖ\nTHREE"]))
    assert (
        fingerprints_df.filter(
            col("fingerprint") == xxhash64(lit("one twÖ three"))
        ).count()
        == 1
    )


def test_grouping_preserves_every_edge_case_row(spark):
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_groups(EDGE_CASE_ROWS)
    ]
    assert_rows(
        simhash.find_near_duplicate_groups(edge_case_documents(spark)), expected
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("max_distance", "cell_size"), [(3, 32), (1, 4), (0, 1)])
def test_finds_all_pairs_when_dense_cluster_is_split(spark, max_distance, cell_size):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 17)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 7))
        for n in range(500)
    }
    for value in [rng.getrandbits(64) for _ in range(100)]:
        values |= {
            value ^ sum(1 << bit for bit in rng.sample(range(64), n)) for n in range(5)
        }
    values = [to_signed_int64(value) for value in values]

    fingerprints_df = materialize(
        make_df(spark, struct(fingerprint=BIGINT), zip(values))
    )
    pairs_df = simhash.find_similar_pairs(
        fingerprints_df, max_distance, cell_size=cell_size
    )
    assert_rows(pairs_df.distinct(), reference_pairs(values, max_distance))


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    pairs = list(pairwise(rng.sample(range(-100, 100), 200)))
    pairs += [(2000, leaf) for leaf in range(1000, 1500)]
    pairs += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(150)]
    # Use one edge per Arrow batch and per chunk so that no component is resolved within a task.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    edges = make_df(
        session, struct(a=BIGINT, b=BIGINT), [*pairs, (7000, 7000), (7001, None)]
    )
    assert_rows(
        connected_components(edges, edges_per_task=1), reference_roots(pairs).items()
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (9, text),
        (8, f"{text} and more"),
        (8, f"{text} and more"),
        (None, text.upper()),
    ]
    rows += [
        (7, generate_text(2)),
        (7, generate_text(3)),
        (None, generate_text(4)),
        (5, None),
        (6, " "),
    ]
    docs = with_conflicting_columns(
        table(
            spark, "documents", rows + [(n, generate_text(5)) for n in range(10, 400)]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], *rows[4:8], (10, generate_text(5))],
    )


def test_deduplication_shuffles_text_once(spark, corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain_string(
        simhash.drop_near_duplicates(read_text_table(session, corpus, "documents"))
    )
    assert (
        len(re.findall(r"\) Exchange\nInput.*\b(?:row|valueSet|text)#", plan)) == 1
    ), plan


def test_corpus_groups_match_brute_force(spark, corpus):
    texts = rows_of(
        read_text_table(spark, corpus, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(texts)
    ]
    assert_rows(plans.near_duplicates(spark, corpus), expected)
