"""Tests for the corpus queries against reference SQL and on empty tables."""

import pytest

from fleetmix.llm import queries
from tests.llm.support import run_reference_query
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [
    "archived_pages",
    "near_duplicate_groups",
    "nearest_vectors",
    "repeated_passages",
]
QUERIES_WITHOUT_SQL = [
    "document_languages",
    "mixed_documents",
    "packed_pieces",
    "page_texts",
    "toxicity_scores",
]


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = getattr(queries, name)(spark, data_dir)
    expected = run_reference_query(name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, name):
    assert len(getattr(queries, name)(spark, empty_corpus_dir).toArrow()) == 0


@pytest.mark.parametrize("name", ["document_languages", "toxicity_scores"])
def test_classifiers_score_every_edge_case_document(spark, odd_corpus_dir, name):
    result = getattr(queries, name)(spark, odd_corpus_dir).toPandas()
    assert (
        len(result)
        == result.doc_id.nunique()
        == len(run_reference_query("repeated_passages", odd_corpus_dir))
    )
    assert result.score.between(0, 1).all()
