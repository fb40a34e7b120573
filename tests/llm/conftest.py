import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def documents_of(frame):
    """Return a factory that creates a multi-partition documents DataFrame from rows starting with (doc_id, text)."""
    return lambda rows: frame(DOCUMENTS_SCHEMA, rows).repartition(3, "doc_id")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path_factory) -> str:
    """Return the path to a directory containing a documents table."""
    if request.param == "sample":
        return request.getfixturevalue("sample")
    rows = make_edge_case_documents() if request.param == "odd" else []
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows, labels=[])
