"""Small tables with odd rows, made up for these tests."""

import os

import pytest

@pytest.fixture(scope="session")
def documents(spark):
    """`rows(texts)` gives documents 0, 1, ... with those texts and the usual columns."""

    def rows(texts, **columns):
        n = len(texts)
        ids = columns.get("ids", list(range(n)))
        langs = columns.get("langs", ["en"] * n)
        return spark.createDataFrame(
            list(zip(ids, texts, langs, ["web"] * n, [len(t or "") for t in texts])), "doc_id long, text string, lang string, source string, n_chars long"
        )

    return rows


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
