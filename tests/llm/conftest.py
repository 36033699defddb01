from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def odd_docs(spark):
    """Made-up rows: NULLs in every column, empty and blank texts, ties, a long text, odd spacing and
    columns named like those that operators add."""
    rows = [
        (1, "One two  three\n\n four. It's 12,5 %", "en", 1),
        (2, "", None, None),
        (3, None, "en", 2),
        (4, "été 東京 \U0001f600 naïve\t x   y ", "fr", 3),
        (5, "spam and eggs " * 3000, None, 4),
        (6, "spam and eggs " * 3000, None, 5),
        (7, " \n ", "en", 6),
        (8, "an <|endoftext|> in text", "en", 7),
        (None, "no id", None, None),
        (10, "same", "en", 8),
        (10, "same", "en", 8),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, start int")
