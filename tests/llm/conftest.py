"""Corpus fixtures for the LLM tests."""

import pytest

from tests.llm.corpus import (
    document_table,
    edge_case_documents,
    edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return the path to a corpus of edge-case documents and pages."""
    folder = tmp_path_factory.mktemp("odd")
    return write_corpus(
        folder, documents=edge_case_documents(), pages=edge_case_pages()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a corpus with empty document and page tables."""
    folder = tmp_path_factory.mktemp("empty")
    return write_corpus(
        folder, documents=edge_case_documents()[:0], pages=edge_case_pages()[:0]
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents_of(spark):
    """Return a factory that builds a DataFrame from ``(id, text[, lang[, source]])`` tuples."""
    return lambda rows: spark.createDataFrame(document_table(rows))
