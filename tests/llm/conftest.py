"""Corpus fixtures for the operator tests."""

import pytest

from tests.llm.corpora import edge_case_documents, write_documents
from tests.support.tables import configured


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory of synthetic edge-case documents with unique ids."""
    return write_documents(tmp_path_factory.mktemp("odd"), edge_case_documents())


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("none"), [])


@pytest.fixture(params=["sample_dir", "odd_dir", "no_documents_dir"])
def corpus_dir(request):
    """Parametrize a test over the realistic sample, the edge-case documents, and an empty table."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins for small tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
