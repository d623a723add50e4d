"""A file or folder location that both Spark and Python tasks can use."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cache

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Marker file indicating that a folder is complete, as in Spark's own output.
SUCCESS_MARKER = "_SUCCESS"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORES_WITHOUT_FOLDER_RENAME = ("s3", "gcs")


@dataclass(frozen=True)
class Location:
    """The location of a file or folder.

    Attributes:
        uri: the URI used by Spark.
        path: the path within `filesystem`.
    """

    uri: str
    path: str = field(compare=False, repr=False)
    filesystem: FileSystem = field(compare=False, repr=False)

    def __truediv__(self, relative: str) -> Location:
        if not relative:
            return self
        uri = self.uri.removesuffix("/")
        path = self.path.removesuffix("/")
        return Location(f"{uri}/{relative}", f"{path}/{relative}", self.filesystem)

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.uri.rpartition("/")[0], self.path.rpartition("/")[0], self.filesystem
        )

    @property
    def literal_uri(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def is_mounted(self) -> bool:
        """Whether `path` is on a local or mounted file system that the OS can open directly."""
        return isinstance(self.filesystem, LocalFileSystem)

    @property
    def renames_folders(self) -> bool:
        """Whether folders can be renamed. False on object stores, where they are key prefixes."""
        return self.filesystem.type_name not in _STORES_WITHOUT_FOLDER_RENAME

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != FileType.NotFound

    def is_folder(self) -> bool:
        return self.filesystem.get_file_info(self.path).type == FileType.Directory

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self.filesystem.get_file_info(
            FileSelector(self.path, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def visible_names(self) -> list[str]:
        """Return `names`, excluding those that Spark's readers skip as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def folder_bytes(self) -> int:
        """Return the total size of the files in this folder, excluding subfolders."""
        entries = self.filesystem.get_file_info(FileSelector(self.path))
        return sum(entry.size for entry in entries if entry.is_file)

    def make_folder(self) -> None:
        self.filesystem.create_dir(self.path)

    def open(self) -> NativeFile:
        return self.filesystem.open_input_file(self.path)

    def create(self) -> NativeFile:
        return self.filesystem.open_output_stream(
            self.path, compression=None, buffer_size=1 << 16
        )

    def read_bytes(self) -> bytes:
        with self.open() as stream:
            return stream.read()

    def write_bytes(self, content: bytes) -> None:
        with self.create() as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Rename a file or folder within one file system. Folders require `renames_folders`."""
        target.parent.make_folder()
        self.filesystem.move(self.path, target.path)


Address = str | os.PathLike | Location


def resolve_location(address: Address) -> Location:
    """Resolve a URI or path to a `Location`.

    As in Spark, an absolute path resolves against the active session's default file system. A
    relative path or a `file:` URI is local, so on a cluster it must be mounted on every node.
    """
    if isinstance(address, Location):
        return address
    path_or_uri = os.fspath(address)
    if path_or_uri.startswith("/"):
        path_or_uri = (
            _default_filesystem(SparkSession.active().sparkContext) + path_or_uri
        )
    parts = _URI.fullmatch(path_or_uri)
    if parts is None or parts["scheme"] == "file":
        path = os.path.abspath(parts["path"] if parts else path_or_uri)
        return Location(f"file://{path}", path, LocalFileSystem())
    scheme = parts["scheme"]
    host = parts["host"] or ""
    path = parts["path"].rstrip("/")
    filesystem, base = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return Location(f"{scheme}://{host}{path}", base.rstrip("/") + path, filesystem)


@cache
def _default_filesystem(sc: SparkContext) -> str:
    return SparkSession(sc).sql("SET fs.defaultFS").first()["value"].removesuffix("/")
