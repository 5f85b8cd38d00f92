import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs, with extra columns whose names clash with internal ones."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "web", None, 7, "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, length int, KIND string",
        )

    return build
