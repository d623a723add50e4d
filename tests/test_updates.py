"""Tests for upserting deliveries into the article store and refreshing the vocabulary."""

import random

import pytest

from gistmill.plans.article_store import ArticleStore
from gistmill.plans.vocabulary_store import VocabularyStore
from gistmill.queries import updates
from gistmill.settings import Settings
from gistmill.sinks import tables as table_sink
from gistmill.storage import segments
from tests import brute_force as plain
from tests.samples import EDGE_CASE_DELIVERIES, EDGE_CASE_TABLES
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    configured,
    create_input_df,
    read_lines,
    get_shuffled_columns,
)

FILES = EDGE_CASE_TABLES["article_files"]


def get_active_versions(files, deliveries):
    latest_versions = plain.get_latest_versions(files, deliveries).values()
    return [version for version in latest_versions if not version.get("withdrawn")]


def get_merged_articles(files, deliveries):
    delivery_ids = {
        version["path"]: version.get("delivery_id")
        for version in get_active_versions(files, deliveries)
    }
    complete_articles = plain.extract_complete_articles(
        get_active_versions(files, deliveries)
    )
    return [
        (path, delivery_ids[path], *article.fields)
        for path, article in complete_articles.items()
    ]


def build_merged_vocabulary(files, deliveries):
    return plain.build_train_vocabulary(
        plain.examples(get_active_versions(files, deliveries))
    )


@pytest.fixture
def store(spark, tmp_path):
    article_store = ArticleStore(spark, tmp_path / "articles")
    article_store.load(create_input_df(spark, "article_files", FILES))
    return article_store


def merge(store, deliveries):
    store.merge(create_input_df(store.table.spark, "article_deliveries", deliveries))


def test_upsert_articles(spark, tables):
    assert_rows(
        tables.run(spark, updates.upsert_articles),
        get_merged_articles(
            tables.rows("article_files"), tables.rows("article_deliveries")
        ),
        "path string, delivery_id bigint, pmc_id string, abstract string, full_text string",
    )


def test_refresh_vocabulary(spark, tables):
    assert_rows(
        tables.run(spark, updates.refresh_vocabulary),
        build_merged_vocabulary(
            tables.rows("article_files"), tables.rows("article_deliveries")
        ),
        "token string, term_count bigint, token_id int",
    )


def test_merges_out_of_order_batches_across_compactions(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MIN_DELTAS", 2)
    vocabulary = VocabularyStore(store, tmp_path / "vocabulary")
    deliveries = random.Random(4).sample(
        EDGE_CASE_DELIVERIES, len(EDGE_CASE_DELIVERIES)
    )
    for end in (4, 8, 12, 16):
        merge(store, deliveries[end - 4 : end])
        assert_rows(store.articles(), get_merged_articles(FILES, deliveries[:end]))
        if end != 8:
            assert_rows(
                vocabulary.refresh(), build_merged_vocabulary(FILES, deliveries[:end])
            )
    assert len(list(tmp_path.glob("articles/snapshot-*"))) > 1
    assert list(tmp_path.glob("vocabulary/term_counts/snapshot-*"))
    lines = [
        f"{token} {token_id}"
        for token, _, token_id in build_merged_vocabulary(FILES, deliveries)
    ]
    assert read_lines(tmp_path / "vocabulary/vocab") == lines


def test_merge_is_idempotent(spark, store, tmp_path):
    vocabulary = VocabularyStore(store, tmp_path / "vocabulary")
    merge(store, EDGE_CASE_DELIVERIES)
    vocabulary.update_counts()
    n_stored = store.table.read().count()
    merge(store, EDGE_CASE_DELIVERIES)
    store.load(create_input_df(spark, "article_files", FILES))
    assert store.table.read().count() == n_stored
    assert_rows(
        vocabulary.refresh(), build_merged_vocabulary(FILES, EDGE_CASE_DELIVERIES)
    )


def test_failed_merge_leaves_table_readable(store, monkeypatch):
    def fail_commit(*_):
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(table_sink, "commit_folder", fail_commit)
        merge(store, EDGE_CASE_DELIVERIES)
    assert_rows(store.articles(), get_merged_articles(FILES, []))
    merge(store, EDGE_CASE_DELIVERIES)
    assert_rows(store.articles(), get_merged_articles(FILES, EDGE_CASE_DELIVERIES))


def test_store_allows_new_vocabulary_size_but_rejects_new_extraction_settings(
    spark, store
):
    merge(ArticleStore(spark, store.table.folder, Settings(vocabulary_size=5)), [])
    with pytest.raises(ValueError, match="other settings"):
        merge(ArticleStore(spark, store.table.folder, Settings(min_body_words=1)), [])


def test_snapshot_text_is_not_shuffled_when_changes_cannot_be_broadcast(
    spark, store, capsys
):
    with configured(spark, NO_BROADCAST_CONF):
        merge(store, EDGE_CASE_DELIVERIES)
        assert_rows(store.articles(), get_merged_articles(FILES, EDGE_CASE_DELIVERIES))
        details_df = store.table.read().groupBy("path").count()
        enriched_df = store.versions(details=details_df)
        shuffled_columns = get_shuffled_columns(enriched_df, capsys)
        rows = enriched_df.collect()
    assert "row_index" in shuffled_columns and not shuffled_columns & {
        "abstract",
        "full_text",
    }
    assert_rows(store.versions().join(details_df, "path"), rows)
