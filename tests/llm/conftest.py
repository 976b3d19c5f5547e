import pytest

from tests.llm.support import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})
