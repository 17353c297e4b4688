from __future__ import annotations

from pathlib import Path

import pytest

from wattshed.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus(datasets: Path) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def piece_model() -> Path:
    return resolve_tokenizer_path(PIECE_MODEL)
