"""Reporting queries for the corpus, its file and ID lists, and the tokenized dataset."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators import corpus_reports, estimates, lists, marked_text, versions
from gistmill.operators.articles import extract_articles, keep_complete_articles
from gistmill.operators.dataset import split_dataset, filter_train_split
from gistmill.plans import released
from gistmill.queries import sql
from gistmill.queries.extraction import article_files
from gistmill.queries.text import MARKED_SECTIONS_SQL
from gistmill.sources.tables import (
    ARTICLE_FILES,
    MANIFEST_LINES,
    RELEASED_IDS,
    TOKENIZED_ARTICLES,
)
from gistmill.storage.workspace import get_side_output_folder

SWEEP_THRESHOLDS = (1, 6, 20, 50, 100)


def corpus_yield_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each journal's article files by pipeline stage passed and by final outcome."""
    return corpus_reports.corpus_yield(
        article_files(spark, data_dir, "journal"), "journal"
    )


def markup_text_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the text dropped during extraction, grouped by XML element type."""
    return corpus_reports.markup_text_loss(article_files(spark, data_dir))


def section_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset size at five thresholds for minimum body section length."""
    return corpus_reports.section_threshold_sweep(
        article_files(spark, data_dir), SWEEP_THRESHOLDS
    )


def repeated_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate article IDs in the dataset, whether from copies or different versions."""
    files = article_files(spark, data_dir, "journal", "modified_at")
    return corpus_reports.find_duplicate_article_ids(
        keep_complete_articles(extract_articles(files))
    )


def link_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share identifiers and count the splits each group spans."""
    return versions.link_article_versions(article_files(spark, data_dir))


def audit_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the released ID lists for conflicts, missing articles and split mismatches."""
    files = article_files(spark, data_dir)
    id_lines = RELEASED_IDS.read(spark, data_dir)
    return released.audit_id_lists(
        files, id_lines, get_side_output_folder(spark, "id-audit")
    )


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the existing manifest against the files in the directory tree."""
    manifest = MANIFEST_LINES.read(spark, data_dir)
    files = ARTICLE_FILES.read(spark, data_dir)
    return lists.reconcile_manifest(manifest, files)


MANIFEST_RECONCILIATION_SQL = """
SELECT path,
       CASE WHEN present IS NULL THEN 'missing' WHEN n IS NULL THEN 'unlisted'
            WHEN ends_with(path, '.nxml') THEN 'listed' ELSE 'other_file' END AS status,
       coalesce(n, 0) AS n_lines, first_line_no
FROM (SELECT path, count(*) AS n, min(line_no) AS first_line_no
      FROM manifest_lines WHERE path <> '' GROUP BY path)
FULL JOIN (SELECT path, true AS present FROM article_files) USING (path)
WHERE n IS NOT NULL OR ends_with(path, '.nxml')"""


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, section and sentence statistics for abstracts and bodies in each split."""
    return marked_text.dataset_statistics(_read_articles_with_splits(spark, data_dir))


DATASET_STATISTICS_SQL = f"""
SELECT split, part, count(*) AS n_texts, sum(n_words)::BIGINT AS total_words,
       avg(n_words) AS mean_words, stddev_pop(n_words) AS stddev_words, max(n_words) AS max_words,
       avg(len([t FOR t IN tokens IF t = '<sec>'])) AS mean_sections,
       avg(len([t FOR t IN tokens IF t = '<s>'])) AS mean_sentences
FROM (SELECT *, len([t FOR t IN tokens IF NOT regexp_full_match(t, '</?(sec|s|t)>')]) AS n_words
      FROM {sql.TEXTS} WHERE split IS NOT NULL)
GROUP BY split, part"""


def section_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean section length of each abstract and body section title."""
    return marked_text.section_title_counts(_read_tokenized_articles(spark, data_dir))


SECTION_TITLE_COUNTS_SQL = f"""
SELECT part, title, count(*) AS n_sections, count(DISTINCT row_id) AS n_articles,
       count(DISTINCT journal) AS n_journals, avg(n_words) AS mean_words
FROM ({MARKED_SECTIONS_SQL}) JOIN tokenized_articles USING (row_id)
WHERE title IS NOT NULL GROUP BY part, title"""


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens per journal and overall."""
    return estimates.approx_distinct_tokens(
        _read_tokenized_articles(spark, data_dir), "journal"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens that make up at least 0.1% of the train split, with approximate counts."""
    return estimates.approx_frequent_terms(
        filter_train_split(_read_tokenized_articles(spark, data_dir))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract and body length percentiles per split from a length histogram."""
    return estimates.length_quantiles(_read_articles_with_splits(spark, data_dir))


def _read_tokenized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TOKENIZED_ARTICLES.read(spark, data_dir, spread=True)


def _read_articles_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_dataset(
        _read_tokenized_articles(spark, data_dir).filter("pmc_id IS NOT NULL")
    )
