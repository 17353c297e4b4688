"""Test the token-counting automaton against a greedy longest-match reference tokenizer."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows, rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, edge_case_documents
from wattshed.llm import plans
from wattshed.llm.dataset import read_text_table
from wattshed.llm.token_counts import (
    TOKEN_COUNTS_SCHEMA,
    PieceCounter,
    count_tokens,
    read_vocabulary,
)


def greedy_tokenize(
    word: str, vocabulary: set[str], max_piece_length: int = 16
) -> list[str]:
    pieces, prefixed_word, start = [], f" {word}", 0
    while start < len(prefixed_word):
        candidates = [
            prefixed_word[start : start + n] for n in range(max_piece_length, 0, -1)
        ]
        pieces.append(
            next((piece for piece in candidates if piece in vocabulary), None)
        )
        if pieces[-1] is None:
            return []
        start += len(pieces[-1])
    return pieces


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.from_regex(r" ?[abc]{0,4}", fullmatch=True)), st.text("abc", max_size=12)
)
def test_piece_counter_matches_greedy_tokenizer(vocabulary, word):
    for pieces in (vocabulary, vocabulary | {" a", " b", "a", "c"}):
        assert PieceCounter(pieces).count(word) == len(greedy_tokenize(word, pieces))


def test_failed_long_match_falls_back_to_multiple_short_pieces():
    counter = PieceCounter([" a", " abcdx", "b", "c", "cdy", "dz"])
    assert [counter.count(word) for word in ("abcdx", "abcdy", "abcdz", "abcd")] == [
        1,
        3,
        4,
        0,
    ]


def test_counts_tokens_for_each_edge_case_row(spark, piece_model):
    vocabulary = set(read_vocabulary(piece_model))

    def reference_counts(text: str | None) -> tuple[int, int, int]:
        piece_counts = [
            len(greedy_tokenize(word, vocabulary)) for word in (text or "").split()
        ]
        return (
            len(piece_counts),
            sum(max(n, 1) for n in piece_counts),
            piece_counts.count(0),
        )

    counts_df = count_tokens(edge_case_documents(spark), vocabulary)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(counts_df.select("doc_id", *TOKEN_COUNTS_SCHEMA.names), expected)
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_wordpiece_vocabulary_counts_match_wordpiece_tokenizer(
    spark, corpus, piece_model, tmp_path
):
    pieces = [
        piece for piece in read_vocabulary(piece_model) if piece.strip().isalpha()
    ]
    lines = [
        "[UNK]",
        *[p[1:] if p[0] == " " else f"##{p}" for p in pieces if p[-1].isalpha()],
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(lines), "utf-8")
    model = models.WordPiece.from_file(
        str(tmp_path / "vocab.txt"), max_input_chars_per_word=10**6
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    docs = read_text_table(spark, corpus, "documents")
    counts_df = count_tokens(docs, read_vocabulary(tmp_path / "vocab.txt"))
    for text, n_tokens, n_unknown in rows_of(
        counts_df.select("text", "n_tokens", "n_unknown")
    ):
        ids = tokenizer.encode(text).ids
        assert (n_tokens, n_unknown) == (len(ids), ids.count(0))


def test_counts_tokens_for_every_corpus_document(spark, corpus):
    counts_df = plans.word_piece_counts(spark, corpus).filter(
        "n_tokens >= n_words AND n_words > 0"
    )
    assert counts_df.count() == read_text_table(spark, corpus, "documents").count()
