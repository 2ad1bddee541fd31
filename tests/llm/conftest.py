"""Document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.corpus import read_corpus_table
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory for ``(doc_id, text)`` DataFrames with extra, conflicting column names."""

    def create_documents(rows: list[tuple], partitions: int = 3):
        docs = table(DOCUMENT_SCHEMA, rows).repartition(partitions)
        return docs.withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_rows(spark, sample_tables) -> list[tuple[int, str]]:
    docs = read_corpus_table(spark, sample_tables, "documents")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
