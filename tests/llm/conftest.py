from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture
def docs(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) tuples."""
    return partial(corpora.frame, spark)


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
