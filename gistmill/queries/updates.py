"""Queries that run an initial load of the article files, then apply incremental deliveries."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.plans.article_store import ArticleStore
from gistmill.plans.vocabulary_store import VocabularyStore
from gistmill.sources.tables import ARTICLE_DELIVERIES, ARTICLE_FILES
from gistmill.storage.workspace import new_work_folder

N_MERGE_BATCHES = 3


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the article table in batches and return the updated table."""
    store = _build_article_store(spark, data_dir)
    store.merge_backlog(ARTICLE_DELIVERIES.read(spark, data_dir), N_MERGE_BATCHES)
    return store.articles()


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored token counts from changed files and return the vocabulary."""
    article_store = _build_article_store(spark, data_dir)
    vocabulary_store = VocabularyStore(
        article_store, new_work_folder(spark, "vocabulary")
    )
    vocabulary_store.refresh()
    article_store.merge(ARTICLE_DELIVERIES.read(spark, data_dir))
    return vocabulary_store.refresh()


def _build_article_store(spark: SparkSession, data_dir: str) -> ArticleStore:
    store = ArticleStore(spark, new_work_folder(spark, "articles"))
    store.load(ARTICLE_FILES.read(spark, data_dir, spread=True))
    return store
