"""Shared test helpers."""

import os
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PythonException

from gistmill.storage.location import Location
from tests import samples

NO_BROADCAST_CONF = {
    "spark.gistmill.broadcastBytes": "0",
    "spark.gistmill.rowsPerSalt": "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


@dataclass(frozen=True)
class InputTables:
    """A directory of Parquet input tables."""

    folder: Path

    def rows(self, table_name):
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pylist()

    def article_files(self):
        return [
            row for row in self.rows("article_files") if row["path"].endswith(".nxml")
        ]

    def run(self, spark, query):
        return query(spark, str(self.folder))

    def sql(self, statement):
        """Run a SQL statement in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for table_name in samples.EDGE_CASE_TABLES:
                connection.read_parquet(
                    str(self.folder / f"{table_name}.parquet")
                ).create_view(table_name)
            result = connection.sql(statement)
            return result.columns, result.fetchall()


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the schema of the named input table."""
    table = samples.create_arrow_table(table_name, rows)
    spark_types = {
        "int64": "bigint",
        "bool": "boolean",
        "timestamp[us]": "timestamp_ntz",
    }
    column_defs = (
        f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in table.schema
    )
    return spark.createDataFrame(table, ", ".join(column_defs))


def assert_rows(df, expected, expected_schema=None):
    """Assert that a DataFrame matches the expected rows, in any order, and schema, if given."""
    if expected_schema is not None:
        assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    actual, expected = (
        Counter(map(_normalize_row, rows)) for rows in (df.collect(), expected)
    )
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def _normalize_row(row):
    return tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)


def write_tree(root, files):
    """Write rows of `path` and `content` as files. Null content is written as an empty file."""
    root.mkdir(exist_ok=True)
    for row in files:
        (root / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / row["path"]).write_bytes(row["content"] or b"")
        if "modified_at" in row:
            os.utime(
                root / row["path"],
                (0, row["modified_at"].replace(tzinfo=UTC).timestamp()),
            )
    return root


def read_visible_files(root):
    """Read files as rows of `path` and `content`, skipping hidden files and directories."""
    paths = (
        file.relative_to(root) for file in sorted(root.rglob("*")) if file.is_file()
    )
    visible_paths = [
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    ]
    return [
        {"path": str(path), "content": (root / path).read_bytes()}
        for path in visible_paths
    ]


def read_lines(path):
    """Read the lines of a text file, or of all visible files in a directory."""
    files = (
        [{"content": path.read_bytes()}] if path.is_file() else read_visible_files(path)
    )
    return [
        line for file in files for line in file["content"].decode().split("\n")[:-1]
    ]


@contextmanager
def configured(spark, overrides):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def killed_on_reaching(path):
    """Inject a crash on the move to `path` and all later moves, and assert the block fails."""
    original_move_to = Location.move_to
    with TemporaryDirectory() as marker_dir:
        crash_marker = Path(marker_dir, "reached")

        def move_or_crash(source, target):
            if crash_marker.exists() or target.path == str(path):
                crash_marker.touch()
                raise SimulatedCrash
            original_move_to(source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            (SimulatedCrash, PythonException)
        ):
            patch.setattr(Location, "move_to", move_or_crash)
            yield
        assert crash_marker.exists()


def as_remote_storage(local_dir):
    """Wrap a local directory as a simulated remote Location that the OS cannot open directly."""
    filesystem = SubTreeFileSystem(str(local_dir.parent), LocalFileSystem())
    return Location(f"other://{local_dir.name}", local_dir.name, filesystem)


@dataclass(frozen=True)
class CrossProcessCounter:
    """Counts events across processes by writing one file per event."""

    folder: Path

    def add(self, event):
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(str(event))

    def counts(self):
        return Counter(file.read_text() for file in self.folder.glob("*"))


def get_shuffled_columns(df, capsys):
    """Return the names of all columns shuffled in a DataFrame's physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
