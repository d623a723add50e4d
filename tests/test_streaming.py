"""Tests for streaming jobs, with a restart after each input batch and a crash during the second."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gistmill.settings import Settings
from gistmill.sinks import tables as table_sink
from gistmill.sources.tables import (
    ARTICLE_DELIVERIES,
    MARKED_ARTICLES,
    TOKENIZED_ARTICLES,
)
from gistmill.storage import segments
from gistmill.storage.workspace import new_work_folder
from gistmill.streaming import articles as article_streams
from gistmill.streaming.articles import DatasetAppendJob, TermCountsJob
from gistmill.streaming.deliveries import (
    ArticleExtractionJob,
    DailyYieldJob,
    ArticleUpsertJob,
)
from gistmill.streaming.shards import ShardIngestionJob
from tests import brute_force as plain
from tests import expected
from tests.samples import (
    EDGE_CASE_TABLES,
    create_arrow_table,
    payload,
    shard,
    write_tables,
)
from tests.support import assert_rows, create_input_df, read_visible_files, write_tree

N_BATCHES = 3


def split_into_batches(rows):
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[n::N_BATCHES] for n in range(N_BATCHES)]


@pytest.fixture
def crashing(monkeypatch):
    """Run a stream and crash it after its first sink commit, before Spark checkpoints the batch."""
    original_commit = table_sink.commit_folder

    def commit_and_fail(staging_dir, target):
        original_commit(staging_dir, target)
        raise OSError("failure made up for the test")

    def run(run_stream):
        with monkeypatch.context() as patch:
            patch.setattr(table_sink, "commit_folder", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="made up"):
                run_stream()

    return run


@pytest.fixture
def feed(spark, tmp_path, crashing):
    """Feed rows to a job in batches and return the job. The last batch redelivers `resent` rows."""

    def run(job_class, table, rows, resent=(), after_batch=lambda: None):
        input_dir = tmp_path / "feed"
        input_dir.mkdir()

        def run_stream():
            job_class(spark, tmp_path / "out").catch_up(
                table.read_stream(spark, input_dir)
            )

        for batch_idx, batch in enumerate(split_into_batches(rows)):
            batch += resent if batch_idx == N_BATCHES - 1 else ()
            pq.write_table(
                create_arrow_table(table.name, batch),
                input_dir / f"{batch_idx}.parquet",
            )
            if batch_idx == 1:
                crashing(run_stream)
                after_batch()
            run_stream()
            after_batch()
        return job_class(spark, tmp_path / "out")

    return run


def feed_deliveries(feed, job_class, tables):
    rows = tables.rows("article_deliveries")
    return feed(job_class, ARTICLE_DELIVERIES, rows, resent=rows[:12])


def test_article_extraction(feed, tables):
    rows = expected.extract_deliveries(tables.rows("article_deliveries"))
    job = feed_deliveries(feed, ArticleExtractionJob, tables)
    assert_rows(
        job.read(),
        rows,
        "delivery_id bigint, path string, pmc_id string, abstract string, full_text string, "
        "reject_reason string",
    )
    assert_rows(job.quarantine.read(), [row for row in rows if row[-1]])


def test_article_upsert(feed, tables, monkeypatch):
    monkeypatch.setattr(segments, "MIN_DELTAS", 2)
    assert_rows(
        feed_deliveries(feed, ArticleUpsertJob, tables).read(),
        expected.get_active_articles(tables.rows("article_deliveries")),
        "path string, delivery_id bigint, n_versions bigint, status string, pmc_id string, "
        "split string, abstract string, full_text string",
    )


def test_daily_yield(feed, tables):
    assert_rows(
        feed_deliveries(feed, DailyYieldJob, tables).read(),
        expected.compute_daily_yield(tables.rows("article_deliveries")),
        "event_day date, outcome string, n_files bigint, n_bytes bigint, n_late bigint",
    )


def test_streaming_term_counts(feed, tables):
    rows = tables.rows("tokenized_articles")
    job = feed(TermCountsJob, TOKENIZED_ARTICLES, rows)
    assert_rows(
        job.read(), expected.count_train_tokens(rows), "token string, term_count bigint"
    )


def test_processing_time_trigger_keeps_stream_running(spark, tmp_path):
    rows = EDGE_CASE_TABLES["tokenized_articles"]
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    job = TermCountsJob(spark, tmp_path / "out")
    query = job.start(
        TOKENIZED_ARTICLES.read_stream(spark, input_dir), "100 milliseconds"
    )
    try:
        for batch_idx, batch in enumerate(split_into_batches(rows)):
            pq.write_table(
                create_arrow_table("tokenized_articles", batch), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"{batch_idx}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), expected.count_train_tokens(rows))


def test_dataset_append(feed, tables, tmp_path):
    rows = tables.rows("marked_articles")
    published_files = {}

    def assert_published_files_are_unchanged():
        current_files = {
            file["path"]: file["content"]
            for file in read_visible_files(tmp_path / "out/chunked")
        }
        assert published_files.items() <= current_files.items() and all(
            current_files.values()
        )
        published_files.update(current_files)

    job = feed(
        DatasetAppendJob,
        MARKED_ARTICLES,
        rows,
        (),
        assert_published_files_are_unchanged,
    )
    examples = expected.build_incremental_examples(rows)
    records = job.dataset.records().select("split", "article", "abstract")
    assert_rows(records, [example[2:] for example in examples])
    lines = [
        (s, line) for s in expected.SPLITS for line in expected.id_lines(examples, s)
    ]
    assert_rows(job.dataset.id_lines(), lines)
    quarantined_ids = zip(
        {row["row_id"] for row in rows} - {example[0] for example in examples}
    )
    assert_rows(job.quarantine.read().select("row_id"), quarantined_ids)


def test_shard_count_scales_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(article_streams, "SHARD_BYTES", 250)
    fields = {"pmc_id": "1", "abstract": "four", "full_text": "five."}
    batch_df = create_input_df(
        spark, "marked_articles", [{"row_id": n, **fields} for n in range(1000)]
    )
    job = DatasetAppendJob(spark, tmp_path)
    job.process(batch_df, 0)
    job.process(batch_df.filter("row_id < 1"), 1)
    assert len(list(tmp_path.glob("chunked/train/*"))) == 40 + 1
    assert job.dataset.records().count() == 1001


def test_repeated_polls_clean_up_intermediate_tables_and_compact_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MIN_DELTAS", 2)
    work_root = new_work_folder(spark, "unused").parent
    names_before = work_root.names()
    job = ShardIngestionJob(spark, tmp_path / "shards", tmp_path / "out")
    for n in range(5):
        file = {"path": f"chunked/val/{n}.bin", "content": shard(payload("a", str(n)))}
        write_tree(tmp_path / "shards", [file])
        job.take_new_files()
    assert work_root.names() == names_before
    assert (
        len({file.rpartition("/")[0] for file in job.examples.read().inputFiles()}) <= 2
    )
    assert_rows(job.examples.read().select("abstract"), zip("01234"))


def test_restart_fails_on_changed_settings_or_missing_checkpoint(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    write_tables(
        tmp_path / "feed", {"marked_articles": EDGE_CASE_TABLES["marked_articles"]}
    )
    stream = MARKED_ARTICLES.read_stream(spark, tmp_path / "feed")
    output_dir = tmp_path / "out"
    DatasetAppendJob(spark, output_dir).catch_up(stream)
    with pytest.raises(ValueError, match="other settings"):
        DatasetAppendJob(spark, output_dir, Settings(n_shards=2)).catch_up(stream)
    (output_dir / "_checkpoint").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="no checkpoint"):
        DatasetAppendJob(spark, output_dir).catch_up(stream)


def test_shard_ingestion(spark, tables, tmp_path, crashing):
    files = tables.rows("shard_files")
    root = tmp_path / "shards"
    for batch_idx, batch in enumerate(split_into_batches(files)):
        job = ShardIngestionJob(spark, write_tree(root, batch), tmp_path / "out")
        if batch_idx == 1 and batch:
            crashing(job.take_new_files)
        job.take_new_files()
    job.take_new_files()
    assert_rows(
        job.examples.read(),
        expected.get_streamed_records(files),
        "path string, record_idx bigint, split string, article string, abstract string",
    )
    audits = [(f["path"], *plain.read_shard(f["content"])[1:]) for f in files]
    corrupt_audits = [
        row for row in audits if plain.is_shard_path(row[0]) and row[2] is not None
    ]
    assert_rows(job.damaged.read().drop("n_records"), corrupt_audits)


def test_deleted_shard_does_not_fail_stream(spark, tmp_path):
    files = [
        {"path": f"chunked/val/{n}.bin", "content": shard(payload("a", "b"))}
        for n in "12"
    ]
    job = ShardIngestionJob(
        spark, write_tree(tmp_path / "shards", files), tmp_path / "out"
    )
    job.announce_new_files()
    (tmp_path / "shards/chunked/val/1.bin").unlink()
    job.catch_up(job.arrivals())
    assert_rows(job.examples.read().select("path"), [("chunked/val/2.bin",)])
    assert_rows(
        job.damaged.read().select("path", "status"),
        [("chunked/val/1.bin", "unreadable")],
    )
