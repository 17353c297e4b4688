"""Path resolution for public tokenizer files, which are read once and sent to the executors."""

from __future__ import annotations

import os
from pathlib import Path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

# SentencePiece's marker for the whitespace before a word.
WORD_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, directory: str | Path | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory) / name
