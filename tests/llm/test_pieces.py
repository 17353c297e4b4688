"""Test chunk-based SentencePiece encoding against the reference library run on whole texts."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from wattshed.jobs.benchmark import explain_string
from wattshed.llm import plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.pieces import (
    PieceModel,
    _accumulate_blocks,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=str(piece_model))


def test_edge_case_rows_match_reference_encoding_and_decoding(
    spark, piece_model, library
):
    encoded = encode_pieces(edge_case_documents(spark), piece_model, round_trip=True)
    decoded = decode_pieces(with_conflicting_columns(encoded), piece_model).filter(
        "decoded = text"
    )
    expected_ids = [
        library.encode(text or "", add_eos=True) for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, library.decode(ids))
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert_rows(decoded.select("doc_id", "ids", "text"), expected)


def test_arbitrary_whitespace_matches_reference_across_blocks(
    spark, piece_model, library
):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "▁",
        "a",
        "the",
        "ing",
        "é",
        "7",
        ".",
        "🔌",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    encoded = encode_pieces(
        documents(spark, texts), piece_model, True, False, block_bytes=500
    )
    assert_rows(encoded, enumerate(library.encode(texts, add_bos=True)))


def test_block_spans_multiple_batches(spark, piece_model, library):
    texts = [generate_text(n, 1000) for n in range(600)]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(10)
    assert (
        len(list(_accumulate_blocks(iter(batches), PieceModel(piece_model), 2**21)))
        == 2
    )
    encoded = encode_pieces(
        documents(spark, texts).coalesce(1), piece_model, add_eos=False
    )
    assert {n: list(ids) for n, ids in rows_of(encoded)} == dict(
        enumerate(library.encode(texts))
    )


def test_supports_model_that_removes_extra_whitespace(spark, piece_model, tmp_path):
    # The appended protobuf bytes enable the normalizer's remove_extra_whitespaces option.
    path = tmp_path / "trimming.model"
    path.write_bytes(piece_model.read_bytes() + b"\x1a\x02\x20\x01")
    texts = ["  two   words ", " ", "plain"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert expected[1] == []
    assert_rows(
        encode_pieces(documents(spark, texts), path, add_eos=False), enumerate(expected)
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, piece_model, tmp_path
):
    piece = "▁of▁the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "crossing.model").write_bytes(piece_model.read_bytes() + entry)
    with pytest.raises(ValueError, match="crosses a word boundary"):
        encode_pieces(documents(spark, ["of the"]), tmp_path / "crossing.model")


def test_decoding_skips_null_and_out_of_range_ids(spark, piece_model, library):
    (word_id,) = library.encode("word")
    rows = [(0, None), (1, []), (2, [None, word_id, -1, 32000])]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "n long, ids array<int>"), piece_model
    )
    assert_rows(decoded.select("n", "text"), [(0, ""), (1, ""), (2, "word")])


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, piece_model, texts):
    decoded = decode_pieces(
        encode_pieces(documents(spark, texts), piece_model), piece_model
    )
    assert_rows(decoded, [(n, [2], "") for n in range(len(texts))])


def test_only_chunks_and_their_ids_are_shuffled(spark, piece_model):
    plan = explain_string(
        encode_pieces(documents(spark, [generate_text(1)]), piece_model)
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert len(exchanges) == 2 and not any("positions" in node for node in exchanges)
    assert not [t for t in spark.catalog.listTables() if not t.isTemporary]


def test_corpus_digests_match_reference(spark, corpus, library):
    def reference_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        parts = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *[sha256(part.encode()).hexdigest() for part in parts]

    texts = rows_of(
        read_text_table(spark, corpus, "documents").select("doc_id", "text")
    )
    assert_rows(
        plans.piece_digests(spark, corpus),
        [(n, *reference_digests(text)) for n, text in texts],
    )
