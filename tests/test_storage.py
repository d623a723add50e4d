"""Tests for storage locations, publishing, segmented tables and the work directory."""

from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from gistmill.storage import location as locations
from gistmill.storage import segments
from gistmill.storage.location import Location, resolve_location
from gistmill.storage.publishing import (
    resume_publish,
    mark_complete,
    publish,
    publishing,
)
from gistmill.storage.segments import RunningTotals, SegmentedTable
from gistmill.storage.workspace import materialize, materialize_result, new_work_folder
from tests.support import (
    assert_rows,
    killed_on_reaching,
    read_visible_files,
    write_tree,
)

pytestmark = pytest.mark.usefixtures("spark")


def read_folder_contents(folder):
    return {file["path"]: file["content"] for file in read_visible_files(folder)}


def publish_files(output_dir, files):
    with publishing(output_dir) as staging_dir:
        for path, content in files.items():
            (staging_dir / path).parent.make_folder()
            (staging_dir / path).write_bytes(content)


@pytest.fixture(params=["by rename", "file by file"])
def any_store(request, monkeypatch):
    """Run the test on a file system and on a simulated object store without directory renames.

    Return a function mapping a file path to the directory or file that is moved to publish it.
    """
    if request.param == "by rename":
        return lambda path: path.split("/")[0]
    monkeypatch.setattr(locations, "_STORES_WITHOUT_FOLDER_RENAME", ("local",))
    return lambda path: path


@pytest.mark.parametrize("address", ["/a/b %20", "file:/a/b %20", "file:///a/b %20/"])
def test_local_paths_and_file_uris_are_normalized(address):
    child = resolve_location(address) / "c[1]"
    assert (child.uri, child.path) == ("file:///a/b %20/c[1]", "/a/b %20/c[1]")
    assert child.literal_uri == r"file:///a/b %20/c\[1\]"


def test_bucket_uri_preserves_s3a_scheme(monkeypatch):
    filesystems = {"s3://bucket/": (LocalFileSystem(), "bucket")}
    monkeypatch.setattr(
        locations, "FileSystem", SimpleNamespace(from_uri=filesystems.get)
    )
    child = resolve_location("s3a://bucket/a b/") / "c"
    assert (child.uri, child.path) == ("s3a://bucket/a b/c", "bucket/a b/c")


def test_publish_archives_replaced_entries_and_preserves_others(tmp_path, any_store):
    publish_files(tmp_path, {"shards/1": b"old", "shards/2": b"old", "other": b"other"})
    publish_files(tmp_path, {"shards/1": b"new"})
    assert read_folder_contents(tmp_path) == {"shards/1": b"new", "other": b"other"}
    [archive_dir] = tmp_path.glob("_superseded/*")
    assert read_folder_contents(archive_dir) == {"shards/1": b"old", "shards/2": b"old"}
    assert not list(tmp_path.glob("_scratch-*"))


def test_failed_write_leaves_output_unchanged(tmp_path):
    publish_files(tmp_path, {"a": b"old"})
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(TypeError):
        publish_files(tmp_path, {"a": b"new", "b": None})
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert read_folder_contents(tmp_path) == {"a": b"old"}


def test_failed_publish_is_rolled_back(tmp_path, monkeypatch, any_store):
    old_files = {"a": b"old", "b/1": b"old"}
    publish_files(tmp_path, old_files)
    original_move = Location.move_to

    def move_or_fail(source, target):
        if "_scratch" in source.path and target.path == str(
            tmp_path / any_store("b/3")
        ):
            raise OSError("failure made up for the test")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises((OSError, PythonException), match="made up"):
        publish_files(tmp_path, dict.fromkeys(["a", "b/2", "b/3", "b/4"], b"new"))
    assert read_folder_contents(tmp_path) == old_files
    assert (tmp_path / "_SUCCESS").exists()


def test_interrupted_publish_can_be_resumed(tmp_path, any_store):
    publish_files(tmp_path, {"a/1": b"old", "b/1": b"old"})
    new_files = dict.fromkeys(["a/2", "b/2", "b/3", "b/4"], b"new")
    staging_dir = write_tree(
        tmp_path / "_stage", [{"path": p, "content": c} for p, c in new_files.items()]
    )
    mark_complete(resolve_location(staging_dir))
    with killed_on_reaching(tmp_path / any_store("b/3")):
        publish(resolve_location(staging_dir), resolve_location(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists()
    resume_publish(resolve_location(tmp_path))
    assert read_folder_contents(tmp_path) == new_files
    assert (tmp_path / "_SUCCESS").exists()


def test_object_store_moves_run_on_executors(tmp_path, monkeypatch):
    monkeypatch.setattr(locations, "_STORES_WITHOUT_FOLDER_RENAME", ("local",))
    original_move, driver_moves = Location.move_to, []

    def move_spy(source, target):
        driver_moves.append(target.name)
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_spy)
    files = {f"shards/{n % 3}/{n}": b"new" for n in range(200)}
    publish_files(tmp_path, files)
    assert read_folder_contents(tmp_path) == files
    assert driver_moves == ["_SUCCESS", "_PUBLISHING", "_SUCCESS"]


def test_append_is_idempotent_and_uncommitted_versions_are_ignored(
    spark, tmp_path, any_store
):
    table = SegmentedTable(spark, resolve_location(tmp_path), "id bigint")
    assert (table.version(), table.read().count()) == (-1, 0)
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    spark.range(7, 9).write.parquet(table.delta(1).uri)
    (tmp_path / table.delta(1).name / "_SUCCESS").unlink()
    assert table.version() == 0
    table.append(spark.range(2, 3), 1)
    assert_rows(table.read(), zip(range(3)))
    assert_rows(table.read(until=0), zip(range(2)))


def test_small_deltas_defer_compaction_of_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MIN_DELTAS", 1)
    monkeypatch.setattr(segments, "MAX_DELTAS", 3)
    table = SegmentedTable(spark, resolve_location(tmp_path), "id bigint, n bigint")
    totals = RunningTotals(table, ["id"])
    totals.add(spark.range(50_000).selectExpr("id", "1L AS n"), 0)
    snapshot_versions = []
    for version in (1, 2, 3):
        totals.add(
            spark.range(version, version + 1).selectExpr("id", "-1L AS n"), version
        )
        snapshot_versions.append(table.snapshot_version())
    assert snapshot_versions == [0, 0, 3]
    assert_rows(totals.read().filter("id < 5"), [(0, 1), (4, 1)])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        file.startswith(f"{resolve_location(checkpoint_dir)}/")
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_materialize_result_cleans_up_intermediate_tables(spark):
    work_root = new_work_folder(spark, "unused").parent
    names_before = set(work_root.names())
    result = materialize_result(
        spark, lambda: materialize(spark.range(3), "step"), "result"
    )
    assert [name.split("-")[0] for name in set(work_root.names()) - names_before] == [
        "result"
    ]
    assert result.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")
