import os

import pytest

from hitlens.llm.common import tokenizer_path

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b  c \n d", "é " * 300, "x" * 5000, "The cat. The cat.\nThe cat.", "<|endoftext|> in text",
             "  lead and trail  ", "▁ mark", "日本語 テキスト", "same", "same", "Same", "one two three four five six " * 400]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, copies, a repeated row, a row without id, and columns whose names might clash."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "\n\n", "en", "s1", "x", 1), (None, "same", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string, row int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_bpe(byte_bpe) -> str:
    return tokenizer_path("piece_bpe_32k.model")
