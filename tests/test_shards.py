"""Tests for reading, writing and ordering example shards."""

import math
import os
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gistmill.operators import dataset, feeding
from gistmill.plans import shards as jobs
from gistmill.plans.dataset import Dataset
from gistmill.plans.export import export_examples
from gistmill.queries import dataset as dataset_queries
from gistmill.queries import shards as queries
from gistmill.settings import Settings
from gistmill.sinks import shards as shard_sink
from gistmill.sources.example_format import ExampleCodec
from gistmill.sources.shards import (
    CorruptShardError,
    CorruptionLog,
    TableShards,
    FileShards,
    refuse_damage,
)
from gistmill.sources.tree import find_files
from gistmill.storage.location import resolve_location
from tests import brute_force as plain
from tests.expected import get_ordered_records
from tests.samples import EDGE_CASE_TABLES, TRAIN_ID, payload, shard
from tests.support import (
    NO_BROADCAST_CONF,
    CrossProcessCounter,
    assert_rows,
    configured,
    create_input_df,
    get_shuffled_columns,
    read_visible_files,
    write_tree,
)

TEXTS_SCHEMA = "article string, abstract string"
ARTICLES_SCHEMA = "row_id bigint, pmc_id string, processed_full_text string, processed_abstract string"


def get_expected_audits(files):
    expected = []
    for file in (file for file in files if plain.is_shard_path(file["path"])):
        _, status, offset = plain.read_shard(file["content"])
        records = plain.records([file])
        n_incomplete = sum(None in record[3:] for record in records)
        size = len(file["content"] or b"")
        expected.append(
            (file["path"], size, status, offset, len(records), n_incomplete)
        )
    return expected


def get_train_records(tables):
    return [r for r in plain.records(tables.rows("shard_files")) if "/train/" in r[0]]


def assert_shards_balanced(assignments, n_shards):
    sizes = Counter(map(tuple, assignments))
    assert all(0 <= shard_id < n_shards for _, shard_id in sizes)
    for split, total in Counter(split for split, _ in assignments).items():
        mean = total / n_shards
        assert all(
            abs(sizes[split, n] - mean) <= 10 + 6 * math.sqrt(mean)
            for n in range(n_shards)
        )


def test_serialized_record_matches_expected_bytes(spark, tmp_path):
    articles = spark.createDataFrame([(1, TRAIN_ID, "a b", "c")], ARTICLES_SCHEMA)
    export_examples(articles, tmp_path, Settings(n_shards=1))
    assert (tmp_path / "chunked/train/train-0.bin").read_bytes().hex() == (
        "2900000000000000"
        "0a270a110a08616273747261637412050a030a01630a120a0761727469636c6512070a050a03612062"
    )


def test_audit_shards(spark, tables):
    assert_rows(
        tables.run(spark, queries.audit_shards),
        get_expected_audits(tables.rows("shard_files")),
        "path string, n_bytes bigint, status string, damage_offset bigint, n_records bigint, "
        "n_incomplete bigint",
    )


def test_scan_examples(spark, tables, tmp_path):
    files = tables.rows("shard_files")
    result = jobs.scan_examples(
        spark, write_tree(tmp_path / "in", files), tmp_path / "out"
    )
    schema = f"path string, record_idx bigint, position bigint, {TEXTS_SCHEMA}"
    assert_rows(result, get_ordered_records(files), schema)
    corrupt_audits = [row for row in get_expected_audits(files) if row[3] is not None]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/damaged_shards")), corrupt_audits
    )


def test_fail_on_damage_raises_for_corrupt_shards(spark, tmp_path):
    root = write_tree(tmp_path / "in", EDGE_CASE_TABLES["shard_files"])
    with pytest.raises(CorruptShardError, match="5 damaged"):
        jobs.scan_examples(spark, root, tmp_path / "out", fail_on_damage=True)
    assert read_visible_files(tmp_path / "out") == []
    valid_df = jobs.scan_examples(
        spark, root, tmp_path / "out", "*/train/train-[0-4].bin", True
    )
    assert valid_df.count() == 3


@pytest.mark.parametrize("block_bytes", [1, 200])
def test_splitting_files_into_blocks_preserves_results(spark, tmp_path, block_bytes):
    large_shard = shard(*(payload(f"text {n}", str(n)) for n in range(300)))
    files = [
        *EDGE_CASE_TABLES["shard_files"],
        {"path": "chunked/val/large.bin", "content": large_shard + b"x"},
    ]
    listing = find_files(spark, write_tree(tmp_path, files), "chunked/*/*.bin")
    shards = FileShards(listing, block_bytes)
    assert_rows(shards.audit(), get_expected_audits(files))
    assert_rows(feeding.read_ordered_examples(shards), get_ordered_records(files))
    corruption_log = CorruptionLog(spark)
    shards.payloads(corruption_log.note).count()
    assert_rows(
        corruption_log.damaged_files(),
        [row for row in get_expected_audits(files) if row[3] is not None],
    )
    large_shard_df = shards.examples().filter(F.col("path") == "chunked/val/large.bin")
    assert (
        large_shard_df.select(F.spark_partition_id()).distinct().count()
        == listing.n_tasks
        > 1
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_missing_shard_handling_is_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    files = [
        {"path": f"chunked/val/{n}.bin", "content": shard(payload("a", n))}
        for n in "12"
    ]
    listing = find_files(spark, write_tree(tmp_path, files), "chunked/*/*.bin")
    audited_shards = FileShards(listing, block_bytes)
    assert audited_shards.damaged_files().isEmpty()
    (tmp_path / "chunked/val/1.bin").unlink()
    with pytest.raises(PythonException, match="1.bin.*unreadable"):
        audited_shards.examples().collect()
    assert_rows(
        FileShards(listing, block_bytes).examples().select("abstract"), [("2",)]
    )
    with pytest.raises(PythonException, match="1.bin.*unreadable"):
        FileShards(listing, block_bytes).examples(on_damage=refuse_damage).collect()


def test_dataset_read_fails_on_corrupt_shard(spark, tmp_path):
    # Truncate the shard to simulate corruption.
    write_tree(
        tmp_path,
        [{"path": "chunked/val/0.bin", "content": shard(payload("a", "b"))[:-1]}],
    )
    with pytest.raises(PythonException, match="cut_payload"):
        Dataset(spark, tmp_path).records().collect()


@pytest.mark.parametrize("job", [jobs.reshard_examples, jobs.vocabulary_from_shards])
@pytest.mark.parametrize("is_packed", [True, False])
def test_job_decodes_each_shard_once_and_reports_corruption(
    spark, tmp_path, monkeypatch, job, is_packed
):
    files = EDGE_CASE_TABLES["shard_files"]
    decode_counter = CrossProcessCounter(tmp_path / "n")
    original_records = ExampleCodec.records
    monkeypatch.setattr(
        ExampleCodec,
        "records",
        lambda *args: decode_counter.add("file") or original_records(*args),
    )
    if is_packed:
        shards = TableShards(create_input_df(spark, "shard_files", files))
    else:
        shards = FileShards.find(spark, write_tree(tmp_path / "in", files))
    job(shards, tmp_path / "out")
    corrupt_audits = [row for row in get_expected_audits(files) if row[3] is not None]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/damaged_shards")), corrupt_audits
    )
    assert decode_counter.counts()["file"] == len(get_expected_audits(files))
    with pytest.raises(CorruptShardError):
        job(shards, tmp_path / "strict", fail_on_damage=True)
    assert read_visible_files(tmp_path / "strict") == []


def test_file_backed_epochs_shuffle_only_offsets(spark, tmp_path, capsys):
    root = write_tree(tmp_path, EDGE_CASE_TABLES["shard_files"])
    with configured(spark, NO_BROADCAST_CONF):
        shuffled_columns = get_shuffled_columns(
            jobs.shuffle_epochs(spark, root, 2, seed=1), capsys
        )
    assert "start" in shuffled_columns and not shuffled_columns & {
        "content",
        "article",
        "abstract",
    }


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(100, 3), (1000, 10), (9000, 24)])
def test_write_tasks_scale_with_data_size_up_to_one_per_file(
    spark, tmp_path, monkeypatch, n_rows, n_tasks
):
    task_counter = CrossProcessCounter(tmp_path / "tasks")
    original_write_files = shard_sink._write_files
    rows = [(n, str(n), "ten bytes.", "") for n in range(n_rows)]
    articles = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    export_examples(articles, tmp_path / "few", Settings(n_shards=8))

    def write_files_spy(batches, **kwargs):
        task_counter.add("task")
        return original_write_files(batches, **kwargs)

    monkeypatch.setattr(shard_sink, "TASK_BYTES", 1000)
    monkeypatch.setattr(shard_sink, "_write_files", write_files_spy)
    export_examples(articles, tmp_path / "many", Settings(n_shards=8))
    assert task_counter.counts()["task"] == n_tasks
    assert read_visible_files(tmp_path / "many/chunked") == read_visible_files(
        tmp_path / "few/chunked"
    )


def test_scan_example_features(spark, tables):
    expected = []
    for path, record_idx, data, *_ in plain.records(tables.rows("shard_files")):
        for name, (kind, values) in plain.decode(data).items():
            for value_idx, value in enumerate(values):
                if kind == "bytes":
                    fields = (
                        len(value),
                        plain.get_text_feature({"": (kind, [value])}, ""),
                        None,
                        None,
                    )
                else:
                    fields = (
                        (None, None, value, None)
                        if kind == "float"
                        else (None,) * 3 + (value,)
                    )
                expected.append((path, record_idx, name, value_idx, kind, *fields))
    assert_rows(
        tables.run(spark, queries.scan_example_features),
        expected,
        "path string, record_idx bigint, feature string, value_idx int, kind string, "
        "n_bytes bigint, text_value string, float_value double, int_value bigint",
    )


def test_shuffle_epochs(spark, tables):
    records = get_train_records(tables)
    result = tables.run(spark, queries.shuffle_epochs)
    assert result.dtypes[3] == ("position", "bigint")
    assert_rows(
        result.drop("position"),
        [(epoch, *record[:2], *record[3:]) for epoch in range(3) for record in records],
        f"epoch int, path string, record_idx bigint, {TEXTS_SCHEMA}",
    )
    ordered_rows = result.orderBy("position").collect()
    assert [row.position for row in ordered_rows] == list(range(3 * len(records)))
    assert [row.epoch for row in ordered_rows] == sorted(
        row.epoch for row in ordered_rows
    )
    shard_groups = [
        list(rows)
        for _, rows in groupby(ordered_rows, lambda row: (row.epoch, row.path))
    ]
    assert all(
        [row.record_idx for row in rows] == list(range(len(rows)))
        for rows in shard_groups
    )
    paths = tuple(sorted({record[0] for record in records}))
    shard_orders = {
        tuple(rows[0].path for rows in shard_groups if rows[0].epoch == n)
        for n in range(3)
    }
    assert len(paths) < 12 or len(shard_orders | {paths}) == 4


def test_epoch_order_depends_on_seed_not_input_layout(spark, generated, tmp_path):
    files = generated.rows("shard_files")
    table_shards = TableShards(
        create_input_df(spark, "shard_files", files[::-1]).repartition(3)
    )
    file_shards = FileShards.find(spark, write_tree(tmp_path, files))
    expected = feeding.shuffle_epochs(table_shards, 2, seed=7).collect()
    assert_rows(feeding.shuffle_epochs(file_shards, 2, seed=7), expected)
    assert set(feeding.shuffle_epochs(file_shards, 2, seed=8).collect()) != set(
        expected
    )


def test_vocabulary_from_shards(spark, tables):
    expected = plain.build_vocabulary(
        [text for record in get_train_records(tables) for text in record[3:]]
    )
    result = tables.run(spark, queries.vocabulary_from_shards)
    assert_rows(result, expected, "token string, term_count bigint, token_id int")


def test_reshard_examples(spark, tables):
    records = plain.records(tables.rows("shard_files"))
    result = tables.run(spark, queries.reshard_examples)
    assert result.dtypes[1:3] == [("shard", "int"), ("record_idx", "bigint")]
    assert_rows(
        result.drop("shard", "record_idx"),
        [(record[0].split("/")[1], len(record[2]), *record[3:]) for record in records],
        f"split string, payload_bytes bigint, {TEXTS_SCHEMA}",
    )
    assert_shards_balanced(result.select("split", "shard").collect(), 16)


def test_resharding_preserves_payloads_and_source_without_stale_shards(spark, tmp_path):
    def get_sorted_payloads(files):
        return sorted(
            (record[0].split("/")[1], record[2]) for record in plain.records(files)
        )

    source = write_tree(tmp_path / "in", EDGE_CASE_TABLES["shard_files"])
    files_before = read_visible_files(source)
    shards = FileShards.find(spark, source)
    for n_shards in (16, 2):
        jobs.reshard_examples(shards, tmp_path / "out", n_shards)
        assert get_sorted_payloads(
            read_visible_files(tmp_path / "out")
        ) == get_sorted_payloads(EDGE_CASE_TABLES["shard_files"])
    with pytest.raises(ValueError, match="another folder"):
        jobs.reshard_examples(shards, source)
    assert read_visible_files(source) == files_before


def test_assign_shards(spark, tables):
    rows = [
        row for row in tables.rows("tokenized_articles") if row["pmc_id"] is not None
    ]
    result = tables.run(spark, dataset_queries.assign_shards)
    assert result.dtypes[-1] == ("shard", "int")
    expected = [(row["row_id"], plain.assign_split(row["pmc_id"])) for row in rows]
    assert_rows(result.drop("shard"), expected, "row_id bigint, split string")
    assert_shards_balanced(result.drop("row_id").collect(), 1000)


def test_shards_are_balanced_with_skewed_article_ids(spark):
    article_id = F.when(F.col("id") % 3 == 0, TRAIN_ID).otherwise(
        F.col("id").cast("string")
    )
    skewed_df = spark.range(0, 90_000_000, 1000).withColumn("pmc_id", article_id)
    sharded_df = dataset.assign_shards(dataset.split_dataset(skewed_df), "id")
    assert_shards_balanced(sharded_df.select("split", "shard").collect(), 1000)


def test_write_examples(spark, tables):
    columns = ("pmc_id", "processed_full_text", "processed_abstract")
    rows = [
        [row[name] for name in columns] for row in tables.rows("tokenized_articles")
    ]
    expected = [
        (plain.assign_split(row[0]), len(payload(*row[1:])), *row[1:])
        for row in rows
        if None not in row
    ]
    result = tables.run(spark, dataset_queries.write_examples)
    assert result.dtypes[1:3] == [("shard_path", "string"), ("record_idx", "bigint")]
    schema = f"split string, payload_bytes bigint, {TEXTS_SCHEMA}"
    assert_rows(result.drop("shard_path", "record_idx"), expected, schema)
    record_keys = {
        (row.split, row.shard_path, row.record_idx) for row in result.collect()
    }
    assert len(record_keys) == len(expected)
    for split, path, record_idx in record_keys:
        assert path in {f"chunked/{split}/{split}-{n}.bin" for n in range(1000)}
        assert record_idx == 0 or (split, path, record_idx - 1) in record_keys


def test_task_retry_after_mid_file_crash_writes_identical_bytes(
    spark, tmp_path, monkeypatch
):
    class CrashingCodec(ExampleCodec):
        n_encoded = 0

        def encode(self, *texts):
            self.n_encoded += 1
            if self.n_encoded == 60 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                os._exit(1)
            return super().encode(*texts)

    articles = spark.createDataFrame(
        [(n, str(n), f"text {n}", "") for n in range(3000)], ARTICLES_SCHEMA
    )
    export_examples(articles, tmp_path / "calm", Settings(n_shards=32))
    monkeypatch.setattr(shard_sink, "ExampleCodec", CrashingCodec)
    export_examples(articles, tmp_path / "retried", Settings(n_shards=32))
    assert (tmp_path / "died").exists()
    assert read_visible_files(tmp_path / "retried/chunked") == read_visible_files(
        tmp_path / "calm/chunked"
    )


def test_worker_does_not_publish_last_file_on_truncated_input(spark, tmp_path):
    batch = pa.record_batch(
        {"file": ["a.bin", "a.bin", "b.bin"], "payload": [b"1", b"2", b"3"]}
    )
    list(
        shard_sink._write_files(
            [batch],
            resolve_location(tmp_path / "out"),
            resolve_location(tmp_path),
            bytes,
        )
    )
    assert read_visible_files(tmp_path / "out") == [
        {"path": "a.bin", "content": shard(b"1", b"2")}
    ]


def test_rerun_overwrites_shards_and_failed_run_preserves_output(spark, tmp_path):
    rows = [(n, str(n), f"text {n}", "") for n in range(40)] + [(40, "40", None, "")]
    articles = spark.createDataFrame(rows, ARTICLES_SCHEMA)
    export_examples(articles, tmp_path)
    export_examples(articles.filter("row_id >= 30"), tmp_path, Settings(n_shards=2))
    output_files = read_visible_files(tmp_path)
    assert sorted(record[3] for record in plain.records(output_files)) == [
        r[2] for r in rows[30:40]
    ]
    assert all(file["content"] for file in output_files)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "row_id", "missing_field"
    )
    assert_rows(quarantined_df, [(40, "processed_full_text")])

    @F.udf("string")
    def inject_failure(text):
        if text == "text 7":
            raise OSError("failure made up for the test")
        return text

    with pytest.raises(PythonException, match="made up"):
        failing_df = articles.withColumn(
            "processed_full_text", inject_failure("processed_full_text")
        )
        export_examples(failing_df, tmp_path)
    assert read_visible_files(tmp_path) == output_files
