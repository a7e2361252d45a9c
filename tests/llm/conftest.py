from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from clickmill.session import settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample corpus as (doc_id, text) pairs sorted by doc_id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
