"""Publish output with all-or-nothing semantics.

Output is written to a hidden staging folder and then renamed into place. Output from previous runs
is never deleted: replaced entries are backed up under `_superseded`, which readers ignore.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gistmill.sources.batches import flat_map
from gistmill.sources.tree import find_files, get_read_thread_count
from gistmill.storage.location import (
    SUCCESS_MARKER,
    Address,
    Location,
    resolve_location,
)
from gistmill.storage.workspace import work_scope

log = logging.getLogger(__name__)

SUPERSEDED = "_superseded"

# A staging folder's success marker is renamed to this once conflicting output has been backed up.
_IN_PROGRESS_MARKER = "_PUBLISHING"


@contextmanager
def scratch_folder(parent: Location) -> Iterator[Location]:
    """Create a hidden temporary folder and delete it, along with its contents, on exit."""
    folder = parent / f"_scratch-{uuid.uuid4().hex}"
    folder.make_folder()
    try:
        yield folder
    finally:
        try:
            folder.filesystem.delete_dir(folder.path)
        except OSError as error:
            log.warning("Could not remove %s: %s", folder, error)


@contextmanager
def publishing(output: Address) -> Iterator[Location]:
    """Yield a staging folder and publish its contents to `output` if the block succeeds."""
    output = resolve_location(output)
    with scratch_folder(output) as staging:
        yield staging
        mark_complete(staging)
        publish(staging, output)


def publish(staging: Location, output: Location) -> None:
    """Move the visible entries of `staging`, a completed subfolder of `output`, into `output`.

    Existing entries with the same names are backed up first; others are left untouched. The success
    marker is removed first and added last, so an output folder with a marker never mixes two runs.
    If a move fails, all moves are rolled back. If the process is killed, `resume_publish` recovers.
    """
    resume_publish(output)
    publish_moves = _plan_moves(staging, output)
    backup_folder = _new_backup_folder(output)
    replaced = [target for _, target in reversed(publish_moves) if target.exists()]
    moves = [(entry, backup_folder / entry.name) for entry in replaced]
    moves += [(staging / SUCCESS_MARKER, staging / _IN_PROGRESS_MARKER), *publish_moves]
    for n_attempted, (source, target) in enumerate(moves, 1):
        try:
            _move(source, target)
        except BaseException:
            for origin, destination in reversed(moves[:n_attempted]):
                if destination.exists():
                    _move(destination, origin)
            raise
    if replaced:
        log.info(
            "Kept the earlier %s in %s",
            ", ".join(entry.name for entry in replaced),
            backup_folder,
        )


def resume_publish(output: Location) -> None:
    """Resume a publish that was killed after backing up the conflicting entries in `output`."""
    for staging in (output / name for name in output.names() if name.startswith("_")):
        if (staging / _IN_PROGRESS_MARKER).exists():
            for source, target in _plan_moves(staging, output):
                _move(source, target)


def commit_folder(staging: Location, target: Location) -> None:
    """Rename a fully written folder to `target`. No-op if `target` is already complete."""
    if is_complete(target):
        return
    if target.exists():
        _move(target, _new_backup_folder(target.parent) / target.name)
    if not is_complete(staging):
        mark_complete(staging)
    _move(staging, target)


def mark_complete(folder: Location, note: str = "") -> None:
    """Write a success marker containing `note` to `folder`."""
    folder.make_folder()
    temp_marker = folder / f"_marker-{uuid.uuid4().hex}"
    temp_marker.write_bytes(note.encode())
    temp_marker.move_to(folder / SUCCESS_MARKER)


def is_complete(folder: Location, note: str | None = None) -> bool:
    """Return whether `folder` has a success marker, with contents matching `note` if given."""
    marker = folder / SUCCESS_MARKER
    return marker.exists() and (note is None or marker.read_bytes() == note.encode())


def _move(source: Location, target: Location) -> None:
    """Rename a file or folder.

    Object stores cannot rename folders, so the executors list the files and move them individually.
    Success markers are moved last, so a folder with a marker is always complete.
    """
    if source.renames_folders or not source.is_folder():
        source.move_to(target)
        return

    def move_file(path: str) -> list[tuple]:
        try:
            (source / path).move_to(target / path)
        except OSError:
            already_moved = not (source / path).exists() and (target / path).exists()
            if not already_moved:
                raise
        return []

    is_marker = F.col("path").endswith(SUCCESS_MARKER)
    with work_scope():
        files_df = (
            find_files(SparkSession.active(), source, "**/*").spread().select("path")
        )
        for subset_df in (files_df.filter(~is_marker), files_df.filter(is_marker)):
            moves_df = flat_map(
                subset_df,
                move_file,
                ["path"],
                "moved int",
                threads=get_read_thread_count(source),
            )
            moves_df.write.save(format="noop", mode="append")


def _plan_moves(staging: Location, output: Location) -> list[tuple[Location, Location]]:
    moves = [(staging / name, output / name) for name in staging.visible_names()]
    return [*moves, (staging / _IN_PROGRESS_MARKER, output / SUCCESS_MARKER)]


def _new_backup_folder(folder: Location) -> Location:
    return (
        folder
        / SUPERSEDED
        / f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
