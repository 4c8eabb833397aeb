import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Documents from texts, numbered from 0; other columns stay null."""
    return lambda texts: spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
