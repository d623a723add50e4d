"""Intermediate tables in the cluster's shared checkpoint folder.

These tables are written to shared storage, so losing an executor only costs a task retry.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gistmill.storage.location import Location, resolve_location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Location]] = ContextVar("scoped_folders")
_side_output_root: ContextVar[Location] = ContextVar("kept_outputs")


def new_work_folder(spark: SparkSession, prefix: str, scoped: bool = True) -> Location:
    """Return a unique path on shared storage, deleted at process exit or, if `scoped`, scope exit."""
    folder = (
        _create_process_folder(_get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    if scoped:
        _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def work_scope() -> Iterator[None]:
    """On exit, delete the scoped work folders that this thread created inside the block."""
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _remove_folder(folder)


def get_side_output_folder(spark: SparkSession, prefix: str) -> Location:
    """Return the folder for a query's side outputs, defaulting to a new work folder."""
    return _side_output_root.get(None) or new_work_folder(spark, prefix)


@contextmanager
def keeping_side_outputs(folder: Location) -> Iterator[None]:
    """Direct the side outputs of queries inside the block to `folder`, where they are retained."""
    token = _side_output_root.set(folder)
    try:
        yield
    finally:
        _side_output_root.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to an intermediate table and read it back, truncating the lineage."""
    return _write_and_read_back(df, new_work_folder(df.sparkSession, prefix))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    folder = new_work_folder(spark, prefix)
    with work_scope():
        return _write_and_read_back(compute(), folder)


def _write_and_read_back(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.literal_uri)


def _get_shared_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@cache
def _create_process_folder(root: str) -> Location:
    """Create a per-process folder under `root` and register it for deletion at exit."""
    folder = resolve_location(root) / f"gistmill-{uuid.uuid4().hex}"
    folder.make_folder()
    atexit.register(_remove_folder, folder)
    return folder


def _remove_folder(folder: Location) -> None:
    with suppress(OSError):
        folder.filesystem.delete_dir(folder.path)
