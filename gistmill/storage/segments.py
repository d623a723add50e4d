"""A versioned table of Parquet segments, where write cost scales with the change, not the table.

`delta-N` holds the rows appended at version N and `snapshot-N` the full table as of version N. Each
segment is immutable and committed by a single rename, so readers always see a complete version,
writes are idempotent, and earlier versions stay readable. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gistmill.sinks.tables import write_folder
from gistmill.sources.batches import MAX_BATCH_ROWS
from gistmill.sources.tree import estimate_task_count
from gistmill.storage.location import Location
from gistmill.storage.publishing import is_complete

# Compact once at least MIN_DELTAS deltas total MAX_DELTA_SHARE of the last snapshot's size, which
# keeps the rewrite cost proportional to the appended data. Always compact at MAX_DELTAS.
MIN_DELTAS, MAX_DELTAS = 16, 1024
MAX_DELTA_SHARE = 0.25

_SEGMENT = re.compile(r"(delta|snapshot)-([0-9]+)")


@dataclass(frozen=True)
class SegmentedTable:
    """A table stored as segments in `folder`. Methods that take `until` read as of that version."""

    spark: SparkSession
    folder: Location
    schema: str

    def version(self, until: int | None = None) -> int:
        """Return the latest version, or -1 if nothing has been written."""
        snapshot, deltas = self._live(until)
        return max([-1, *snapshot, *deltas])

    def snapshot_version(self, until: int | None = None) -> int:
        """Return the version of the latest snapshot, or -1 if there is none."""
        return max(self._live(until)[0], default=-1)

    def delta(self, version: int) -> Location:
        return self._segment("delta", version)

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as the delta for `version`. No-op if that delta is already committed."""
        write_folder(df, self.delta(version))

    def extend(self, df: DataFrame, version: int) -> None:
        """Append `df` to an append-only table, then compact it if needed."""
        self.append(df, version)
        self.compact(self.read)

    def snapshot(self, df: DataFrame, version: int) -> None:
        """Write a full snapshot as of `version`, so readers can skip all segments up to it."""
        write_folder(df, self._segment("snapshot", version))

    def compact(self, read_table: Callable[[], DataFrame]) -> None:
        """Snapshot the result of `read_table()` if the deltas reach a compaction threshold."""
        snapshot, deltas = self._live(None)
        if len(deltas) >= MAX_DELTAS or (
            len(deltas) >= MIN_DELTAS
            and _size(deltas) >= MAX_DELTA_SHARE * _size(snapshot)
        ):
            self.snapshot(read_table(), max(deltas))

    def read(self, until: int | None = None) -> DataFrame:
        """Read the latest snapshot and all subsequent deltas."""
        snapshot, deltas = self._live(until)
        return self._scan([*snapshot.values(), *deltas.values()])

    def read_deltas(self, after: int, until: int) -> DataFrame:
        """Read the rows appended in versions `(after, until]`. Fails if a delta was removed."""
        return self._scan(
            [self.delta(version) for version in range(after + 1, until + 1)]
        )

    def pick_from_snapshot(
        self, version: int, key: str, select_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join or filter a snapshot by its unique `key` without shuffling its other columns.

        `select_rows` receives the keys with their file names and row indexes, and may filter rows
        and add columns. One task then streams each file, holding only its selected row positions.
        """
        folder = self._segment("snapshot", version)
        table_schema = StructType.fromDDL(self.schema)
        keys_df = self._scan([folder]).select(
            key, "_metadata.file_name", "_metadata.row_index"
        )
        positions_df = select_rows(keys_df).drop(key)
        extra_schema = positions_df.drop("file_name", "row_index").schema

        def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            positions = pa.concat_batches(list(batches)).sort_by("row_index")
            row_indexes = positions["row_index"].to_numpy()
            offset = 0
            with (folder / positions["file_name"][0].as_py()).open() as stream:
                for batch in pq.ParquetFile(stream).iter_batches(
                    MAX_BATCH_ROWS, None, table_schema.names
                ):
                    batch_slice = slice(
                        *row_indexes.searchsorted([offset, offset + len(batch)])
                    )
                    columns = batch.take(row_indexes[batch_slice] - offset).columns
                    columns += positions[batch_slice].select(extra_schema.names).columns
                    yield pa.record_batch(
                        columns, table_schema.names + extra_schema.names
                    )
                    offset += len(batch)

        partitioned_df = positions_df.repartition(
            estimate_task_count(self.spark, folder.folder_bytes()), "file_name"
        )
        return partitioned_df.groupBy("file_name").applyInArrow(
            fetch_rows, StructType([*table_schema, *extra_schema])
        )

    def _live(
        self, until: int | None
    ) -> tuple[dict[int, Location], dict[int, Location]]:
        snapshots_desc = sorted(
            self._listed("snapshot", -1, until).items(), reverse=True
        )
        snapshot = next(
            ({n: folder} for n, folder in snapshots_desc if is_complete(folder)), {}
        )
        deltas = self._listed("delta", max(snapshot, default=-1), until)
        return snapshot, {
            n: folder for n, folder in deltas.items() if is_complete(folder)
        }

    def _listed(self, kind: str, after: int, until: int | None) -> dict[int, Location]:
        matches = filter(None, map(_SEGMENT.fullmatch, self.folder.names()))
        versions = [int(match[2]) for match in matches if match[1] == kind]
        versions_in_range = [
            n for n in versions if n > after and (until is None or n <= until)
        ]
        return {n: self._segment(kind, n) for n in versions_in_range}

    def _segment(self, kind: str, version: int) -> Location:
        return self.folder / f"{kind}-{version:010d}"

    def _scan(self, folders: Sequence[Location]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(f.literal_uri for f in folders)
        )
        return df if folders else df.limit(0)


@dataclass(frozen=True)
class RunningTotals:
    """Running totals per key, stored as one segment of increments per version."""

    table: SegmentedTable
    keys: Sequence[str]

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Append the increments for `version`, unless that version is already committed."""
        self.table.append(increments_df, version)
        self.table.compact(self.read)

    def read(self) -> DataFrame:
        """Sum each non-key column by key, dropping keys whose sums are all 0."""
        df = self.table.read()
        measures = [name for name in df.columns if name not in self.keys]
        totals_df = df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return totals_df.filter(
            F.greatest(F.lit(False), *(F.col(name) != 0 for name in measures))
        )


def _size(segments: dict[int, Location]) -> int:
    return sum(folder.folder_bytes() for folder in segments.values())
