"""Check that each query with a SQL equivalent returns the same columns and rows as DuckDB."""

import pytest

from gistmill.queries import dataset, reports, text, vocabulary
from tests.support import assert_rows

SQL_BY_TRANSFORM = {
    text.article_tokens: text.ARTICLE_TOKENS_SQL,
    text.parse_marked_sections: text.MARKED_SECTIONS_SQL,
    dataset.split_dataset: dataset.SPLITS_SQL,
    dataset.write_listing: dataset.ID_LINES_SQL,
    vocabulary.term_counts: vocabulary.TERM_COUNTS_SQL,
    vocabulary.top_terms: vocabulary.TOP_TERMS_SQL,
    vocabulary.build_vocabulary: vocabulary.VOCABULARY_SQL,
    vocabulary.write_vocabulary: vocabulary.VOCABULARY_LINES_SQL,
    vocabulary.count_vectors: vocabulary.COUNT_VECTORS_SQL,
    vocabulary.vocabulary_coverage: vocabulary.VOCABULARY_COVERAGE_SQL,
    vocabulary.load_vocabulary: vocabulary.CHECKED_VOCABULARY_LINES_SQL,
    vocabulary.compare_vocabularies: vocabulary.VOCABULARY_CHANGES_SQL,
    vocabulary.unknown_terms_by_journal: vocabulary.UNKNOWN_TERMS_BY_JOURNAL_SQL,
    reports.reconcile_manifest: reports.MANIFEST_RECONCILIATION_SQL,
    reports.dataset_statistics: reports.DATASET_STATISTICS_SQL,
    reports.section_title_counts: reports.SECTION_TITLE_COUNTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM)
def test_query_matches_reference_sql(spark, tables, query):
    expected_columns, expected_rows = tables.sql(SQL_BY_TRANSFORM[query])
    result_df = tables.run(spark, query)
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
