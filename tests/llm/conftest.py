"""Small corpus fixtures shared by all corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return make_documents_df(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
