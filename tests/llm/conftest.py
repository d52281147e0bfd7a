import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """Folder of the public tokenizers."""
    return os.environ["TOKENIZER_DIR"]


#: texts made up for the tests: null, empty, blank, long, repeated, with runs of spaces and odd characters
ODD_TEXTS = [
    None, "", " ", "\n\t\n", "word", "Word word WORD", "two  spaces and a tail  ", " lead", "tab\tand\r\nlines\n\n\nend",
    "é ü 漢字 😀 ▁ <s> <|endoftext|> \x00   x", "a" * 3000, "same text twice", "same text twice", "1,234.5 km in 2024",
    " ".join(f"w{i % 7}" for i in range(5000)),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """``ODD_TEXTS`` with columns whose names also occur in results, a repeated row and a null id."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start long, key string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
