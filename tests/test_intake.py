"""Tests for discovering and reading files in a directory tree."""

import os
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gistmill.functions.paths import matches_glob, glob_base_dir, glob_to_regex
from gistmill.operators.articles import extract_articles
from gistmill.plans import intake
from gistmill.sources import article_xml, tree
from gistmill.sources.tables import MANIFEST_LINES
from gistmill.sources.tree import find_files
from tests.expected import extract_manifest_articles
from tests.samples import EDGE_CASE_ARTICLES, EDGE_CASE_TABLES
from tests.support import (
    CrossProcessCounter,
    assert_rows,
    read_lines,
    as_remote_storage,
    write_tree,
)

EDGE_CASE_PATHS = [(path,) for path in EDGE_CASE_ARTICLES if path.endswith(".nxml")]


def test_discover_files(spark, tables, tmp_path):
    root = write_tree(tmp_path / "in", tables.rows("article_files"))
    paths = [file["path"] for file in tables.article_files()]
    result = intake.discover_files(spark, root, tmp_path / "out")
    assert_rows(
        result, [(p, p.split("/")[-1]) for p in paths], "path string, file_name string"
    )
    assert sorted(read_lines(tmp_path / "out/filelist")) == sorted(
        p for p in paths if "\n" not in p
    )


def test_scan_manifest(spark, tables, tmp_path):
    files = tables.rows("article_files")
    valid_rows, quarantined_rows = extract_manifest_articles(
        files, tables.rows("manifest_lines")
    )
    manifest_df = MANIFEST_LINES.read(spark, tables.folder)
    assert_rows(
        intake.scan_manifest(
            manifest_df, write_tree(tmp_path / "in", files), tmp_path / "out"
        ),
        valid_rows,
        "line_no bigint, path string, file_name string, pmc_id string, abstract string, "
        "full_text string",
    )
    reader = spark.read.schema("line_no bigint, reject_reason string")
    assert_rows(reader.parquet(str(tmp_path / "out/quarantine")), quarantined_rows)


def test_multi_pass_listing_matches_single_pass(spark, tmp_path):
    root = write_tree(tmp_path, EDGE_CASE_TABLES["article_files"])
    single_pass = find_files(spark, root)
    multi_pass = find_files(spark, root, entries_per_search=1)
    assert_rows(multi_pass.files.select("path"), EDGE_CASE_PATHS)
    for attr in ("n_files", "n_bytes", "max_file_bytes", "fingerprint"):
        assert getattr(multi_pass, attr) == getattr(single_pass, attr)


def test_reads_from_remote_file_system(spark, tmp_path):
    root = as_remote_storage(
        write_tree(tmp_path / "tree", EDGE_CASE_TABLES["article_files"])
    )
    expected = find_files(spark, tmp_path / "tree").read().collect()
    assert_rows(find_files(spark, root).read(), expected)


def test_listing_handles_symlinks_and_undecodable_names(spark, tmp_path):
    (tmp_path / "real.nxml").write_bytes(b"<a/>")
    (tmp_path / "link.nxml").symlink_to(tmp_path / "real.nxml")
    (tmp_path / "broken.nxml").symlink_to(tmp_path / "nowhere")
    (tmp_path / "loop.nxml").symlink_to(tmp_path)
    (tmp_path / os.fsdecode(b"\xff.nxml")).write_bytes(b"<a/>")
    (tmp_path / os.fsdecode(b"caf\xe9/deep")).mkdir(parents=True)
    (tmp_path / os.fsdecode(b"caf\xe9/deep/a.nxml")).write_bytes(b"<b/>")
    (tmp_path / r"\xff.nxml").write_bytes(b"<c/>")
    expected = dict.fromkeys(["real.nxml", "link.nxml", "\0ff.nxml"], b"<a/>")
    expected |= {
        "caf\0e9/deep/a.nxml": b"<b/>",
        r"\xff.nxml": b"<c/>",
        "broken.nxml": None,
    }
    for limit in (1, 1000):
        assert_rows(
            find_files(spark, tmp_path, entries_per_search=limit).read(),
            expected.items(),
        )


def test_stat_calls_for_one_directory_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    files = [{"path": f"flat/{n}.nxml", "content": b"x" * n} for n in range(60)]
    root = write_tree(tmp_path / "in", files)
    task_counter = CrossProcessCounter(tmp_path / "tasks")
    baseline = find_files(spark, root)
    original_stat = tree._size_and_time

    def stat_and_record_task(file):
        task_counter.add(TaskContext.get().taskAttemptId())
        return original_stat(file)

    monkeypatch.setattr(tree, "MEASURED_PER_FOLDER", 6)
    monkeypatch.setattr(tree, "_size_and_time", stat_and_record_task)
    listing = find_files(spark, root)
    assert sorted(task_counter.counts().values()) == [6, 18, 18, 18]
    assert (listing.n_bytes, listing.fingerprint) == (
        baseline.n_bytes,
        baseline.fingerprint,
    )


def test_files_are_read_and_parsed_incrementally_in_one_operator(
    spark, tmp_path, monkeypatch, capsys
):
    listing = find_files(spark, write_tree(tmp_path, EDGE_CASE_TABLES["article_files"]))
    expected = extract_articles(listing.read()).drop("detail").collect()
    monkeypatch.setattr(article_xml, "_BLOCK_BYTES", 7)
    for root in (listing.root, as_remote_storage(tmp_path)):
        extracted_df = extract_articles(listing.spread().select("path"), xml=root)
        assert_rows(extracted_df.drop("detail"), expected)
    extracted_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_missing_root_raises_but_unmatched_glob_returns_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_files(spark, tmp_path / "nowhere")
    assert find_files(spark, tmp_path, "chunked/train/*.bin").n_files == 0


def test_inaccessible_root_fails_task_instead_of_dropping_files(spark, tmp_path):
    listing = find_files(
        spark, write_tree(tmp_path / "in", EDGE_CASE_TABLES["article_files"][:1])
    )
    (tmp_path / "in").rename(tmp_path / "unmounted")
    with pytest.raises(PythonException, match="No such folder"):
        listing.read().collect()


@pytest.mark.parametrize(
    ("pattern", "folder", "matching", "others"),
    [
        (
            "**/*.nxml",
            "",
            [".nxml", "a/b\n/_c.nxml"],
            ["a.nxml\n", "a.nxml/b", "axnxml"],
        ),
        ("a/b (1)/x?_*", "a/b (1)", ["a/b (1)/xé_"], ["a/b (1)/x_", "a/b (1)/x1_/y"]),
        ("s/v-[!0-4].bin", "s", ["s/v-5.bin"], ["s/v-3.bin", "s/v-/.bin"]),
        ("s/one.bin", "s", ["s/one.bin"], ["s/ONE.bin"]),
    ],
)
def test_glob_matching_is_consistent_in_python_and_spark(
    spark, pattern, folder, matching, others
):
    paths = [*matching, *others]
    assert glob_base_dir(pattern) == folder
    assert [
        path for path in paths if re.fullmatch(glob_to_regex(pattern), path)
    ] == matching
    paths_df = spark.createDataFrame(zip(paths), "path string")
    assert_rows(paths_df.filter(matches_glob(F.col("path"), pattern)), zip(matching))
