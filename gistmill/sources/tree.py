"""Recursively list and read files on the executors.

Spark's file sources hold the whole listing in one process, and skip empty files and names that
start with a dot or an underscore. Here the listing is a DataFrame, and nothing is skipped.

String columns cannot hold file names that are not valid UTF-8. Each invalid byte in a listed path
is therefore escaped as a NUL character, which no file name can contain, and two hex digits.
"""

from __future__ import annotations

import errno
import math
import os
import re
import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from typing import BinaryIO, TypeVar

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import (
    ARTICLE_PATTERN,
    folder_name,
    glob_base_dir,
    glob_to_regex,
)
from gistmill.sources.batches import flat_map
from gistmill.storage.location import Address, Location, resolve_location
from gistmill.storage.workspace import materialize

# A search under one folder stops descending after this many entries and defers the rest to the
# next pass. Listing a folder costs as much as FOLDER_COST entries.
ENTRIES_PER_SEARCH = 50_000
FOLDER_COST = 10
FOLDERS_PER_TASK = 2_000

# A mounted file system lists names quickly but needs a stat call for each file's size. The search
# stats up to this many files per folder inline, and the rest are distributed across tasks.
MEASURED_PER_FOLDER = 1_000

# Target number of bytes per read task, where opening a file costs as much as reading
# OPEN_COST_BYTES.
BYTES_PER_TASK = 512 << 20
OPEN_COST_BYTES = 16 << 10

# Concurrent requests per task, to hide the latency of remote storage.
REMOTE_READ_THREADS = 16

# Backoff delays for retrying a read after a transient error. The task fails once they run out.
RETRY_DELAYS_SECONDS = (0.1, 1.0)

# Errors caused by the path itself, which a retry cannot fix.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
_NON_RETRYABLE_ERRNOS = (errno.ENAMETOOLONG, errno.ELOOP)

T = TypeVar("T")


@dataclass(frozen=True)
class FileListing:
    """The files found under `root`.

    Attributes:
        files: one row per file, with its `path` relative to the root, `n_bytes` and `modified_ns`.
        fingerprint: changes when a file is added, removed, resized or touched.
    """

    root: Location
    files: DataFrame
    n_files: int
    n_bytes: int
    max_file_bytes: int
    fingerprint: int

    @classmethod
    def of(cls, root: Location, files_df: DataFrame) -> FileListing:
        """Build a listing from a DataFrame of `path`, `n_bytes` and `modified_ns`."""
        return cls(
            root, files_df, *files_df.agg(*_listing_aggregates(F.lit(True))).first()
        )

    @property
    def n_tasks(self) -> int:
        """The number of tasks to use for reading these files."""
        return estimate_task_count(
            self.files.sparkSession, self.n_bytes + self.n_files * OPEN_COST_BYTES
        )

    def share(self, bucket_idx: int, n_buckets: int) -> FileListing:
        """Return one of `n_buckets` roughly equal buckets of files, assigned by path hash."""
        if n_buckets == 1:
            return self
        in_bucket = F.pmod(F.xxhash64("path"), F.lit(n_buckets)) == bucket_idx
        return FileListing.of(self.root, self.files.filter(in_bucket))

    def spread(self) -> DataFrame:
        """Repartition `files` round-robin to avoid skew from uneven folder sizes."""
        return self.files.repartition(max(1, min(self.n_tasks, self.n_files)))

    def read(self) -> DataFrame:
        """Return one row per file with its `path` and `content`."""
        return read_files(self.spread().select("path"), self.root)

    def pack(self) -> DataFrame:
        """Read the files as `ARTICLE_FILES` rows, using each file's folder name as its journal."""
        since_epoch = F.make_dt_interval(
            secs=F.col("modified_ns").cast("decimal(19)") / 10**9
        )
        metadata_df = self.spread().select(
            "path",
            folder_name(F.col("path")).alias("journal"),
            (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias(
                "modified_at"
            ),
        )
        return read_files(metadata_df, self.root)


def find_files(
    spark: SparkSession,
    root: Address,
    pattern: str = ARTICLE_PATTERN,
    entries_per_search: int = ENTRIES_PER_SEARCH,
) -> FileListing:
    """List the files whose path relative to `root` matches `pattern`.

    The search runs in passes. It traverses breadth-first until its entry budget is spent, then
    distributes the unvisited folders across the tasks of the next pass. A small tree takes one
    pass, and the pass count never exceeds the tree depth. Symlinks to folders are not followed.
    """
    root = resolve_location(root)
    _require_folder(root)
    path_regex = re.compile(glob_to_regex(pattern))

    def search(folder: str) -> Iterator[tuple]:
        _require_folder(root)
        pending = deque([folder])
        budget = entries_per_search
        while pending and budget > 0:
            budget -= FOLDER_COST
            for path, is_folder, *file_stats in _list_entries(
                root, pending.popleft(), path_regex
            ):
                budget -= 1
                if is_folder:
                    pending.append(path)
                else:
                    yield path, False, *file_stats
        yield from ((path, True, 0, 0) for path in pending)

    is_file = ~F.col("is_folder")
    schema = "path string, is_folder boolean, n_bytes bigint, modified_ns bigint"
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(glob_base_dir(pattern)).alias("path")
    )
    listing_dfs = []
    while True:
        entries_df = materialize(
            flat_map(folders_df, search, ["path"], schema), "listing"
        )
        files_df = entries_df.filter(is_file).drop("is_folder")
        needs_stat = F.isnull("n_bytes")
        counts = F.count_if("is_folder"), F.count_if(needs_stat)
        n_folders, n_to_stat, *totals = entries_df.agg(
            *counts, *_listing_aggregates(is_file)
        ).first()
        listing_dfs.append(files_df.filter(~needs_stat))
        if n_to_stat:
            listing_dfs.append(
                _stat_files(files_df.filter(needs_stat), n_to_stat, root)
            )
        if not n_folders:
            break
        n_tasks = max(
            spark.sparkContext.defaultParallelism, n_folders // FOLDERS_PER_TASK
        )
        folders_df = entries_df.filter("is_folder").select("path").repartition(n_tasks)
    if len(listing_dfs) == 1:
        return FileListing(root, listing_dfs[0], *totals)
    return FileListing.of(root, reduce(DataFrame.union, listing_dfs))


def read_files(paths_df: DataFrame, root: Address) -> DataFrame:
    """Add a `content` column by reading each row's `path` relative to `root`.

    The content is null where `read_file` returns None. A file of 2 GiB or more exceeds the value
    size limit and fails the job; `parse_articles` reads files of any size.
    """
    root = resolve_location(root)

    def read_content(path: str | None) -> list[tuple]:
        return [(read_file(root, path, lambda stream: stream.read()),)]

    return flat_map(
        paths_df,
        read_content,
        ["path"],
        "content binary",
        threads=get_read_thread_count(root),
    )


def read_file(
    root: Location, path: str | None, read_fn: Callable[[BinaryIO], T]
) -> T | None:
    """Apply `read_fn` to the open file. Return None for a missing file, folder or denied access.

    Other I/O errors, such as timeouts, are retried and then raised, so an outage is never mistaken
    for missing files. Paths must be in the format a listing produces. A path that is absolute or
    has an empty, `.` or `..` segment is treated as missing, which prevents path traversal from an
    external manifest.
    """
    if (
        not path
        or b"\0" in _unescape(path)
        or not {"", ".", ".."}.isdisjoint(path.split("/"))
    ):
        return None
    retry_delays = iter(RETRY_DELAYS_SECONDS)
    while True:
        try:
            with open_listed_file(root, path) as stream:
                return read_fn(stream)
        except OSError as error:
            if is_non_retryable(error) or (root / path).is_folder():
                _require_folder(root)
                return None
            if (delay := next(retry_delays, None)) is None:
                raise
            time.sleep(delay)


def open_listed_file(root: Location, path: str) -> BinaryIO:
    """Open the file at a listed path for unbuffered reading."""
    file = root / path
    return (
        open(_unescape(file.path), "rb", buffering=0)
        if root.is_mounted
        else file.open()
    )


def is_non_retryable(error: OSError) -> bool:
    return (
        isinstance(error, _NON_RETRYABLE_ERRORS) or error.errno in _NON_RETRYABLE_ERRNOS
    )


def get_read_thread_count(root: Location) -> int:
    return 1 if root.is_mounted else REMOTE_READ_THREADS


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for reading `n_bytes`, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_bytes / BYTES_PER_TASK / n_cores))


def _require_folder(root: Location) -> None:
    """Raise if `root` is not a folder.

    Tasks also run this check, since every file would appear missing on a node without the mount.
    """
    if not root.is_folder():
        raise FileNotFoundError(f"No such folder: {root}")


def _listing_aggregates(is_file: Column) -> list[Column]:
    """Return the aggregate expressions for the `FileListing` statistics, in field order."""
    metadata_hash = F.when(is_file, F.xxhash64("path", "n_bytes", "modified_ns"))
    aggs = [
        F.count_if(is_file),
        F.sum("n_bytes"),
        F.max("n_bytes"),
        F.bit_xor(metadata_hash),
    ]
    return [F.coalesce(agg, F.lit(0)) for agg in aggs]


def _list_entries(
    root: Location, folder: str, path_regex: re.Pattern
) -> Iterator[tuple]:
    """Yield `(path, is_folder, n_bytes, modified_ns)` for each subfolder and matching file."""
    location = root / folder
    prefix = f"{folder}/" if folder else ""
    if root.is_mounted:
        yield from _list_mounted_entries(location.path, prefix, path_regex)
        return
    selector = FileSelector(location.path, allow_not_found=True)
    for info in location.filesystem.get_file_info(selector):
        path = prefix + info.base_name
        if info.type == FileType.Directory:
            yield path, True, 0, 0
        elif path_regex.fullmatch(path):
            yield path, False, info.size, info.mtime_ns


def _list_mounted_entries(
    folder: str, prefix: str, path_regex: re.Pattern
) -> Iterator[tuple]:
    """Lazily list a folder of any size on a mounted file system."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        _unescape(folder)
    ) as entries:
        for index, entry in enumerate(entries):
            path = prefix + _escape(entry.name)
            if entry.is_dir(follow_symlinks=False):
                yield path, True, 0, 0
            elif path_regex.fullmatch(path) and not (
                entry.is_symlink() and os.path.isdir(entry.path)
            ):
                should_stat = index < MEASURED_PER_FOLDER
                yield path, False, *(
                    _size_and_time(entry.path) if should_stat else (None, None)
                )


def _stat_files(files_df: DataFrame, n_files: int, root: Location) -> DataFrame:
    def stat_file(path: str) -> list[tuple]:
        return [_size_and_time(_unescape((root / path).path))]

    repartitioned_df = files_df.repartition(
        estimate_task_count(files_df.sparkSession, n_files * OPEN_COST_BYTES)
    )
    stats_df = flat_map(
        repartitioned_df, stat_file, ["path"], "n_bytes bigint, modified_ns bigint"
    )
    return materialize(stats_df, "listing")


def _size_and_time(file: bytes) -> tuple[int, int]:
    try:
        stat_result = os.stat(file)
    except OSError as error:
        if is_non_retryable(error):
            return 0, 0
        raise
    return stat_result.st_size, stat_result.st_mtime_ns


def _escape(name: bytes) -> str:
    text = name.decode(errors="surrogateescape")
    return re.sub("[\udc80-\udcff]", lambda match: f"\0{ord(match[0]) & 0xFF:x}", text)


def _unescape(path: str) -> bytes:
    return re.sub(
        b"\0([89a-f][0-9a-f])", lambda match: bytes([int(match[1], 16)]), path.encode()
    )
