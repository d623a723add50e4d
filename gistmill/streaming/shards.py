"""Incrementally ingest example shards from a folder.

Spark's file source would track every seen file name in one process, skip names starting with a dot
or an underscore, and load each file in full. Instead, new files are discovered by a distributed
listing and appended to a Parquet feed, which serves as the streaming source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import ALL_SHARDS, folder_name
from gistmill.plans.dataset import DAMAGED_SHARDS, EXAMPLES
from gistmill.plans.steps import run_concurrently
from gistmill.sources.shards import FileShards
from gistmill.sources.tables import Table
from gistmill.sources.tree import FileListing, find_files
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.segments import SegmentedTable
from gistmill.storage.workspace import work_scope
from gistmill.streaming.job import StreamJob

_ARRIVALS = Table("arrivals", "path string, n_bytes bigint, modified_ns bigint")


class ShardIngestionJob(StreamJob):
    """Appends records from new files under `root` to `examples`, ingesting each file exactly once.

    Files must be fully written before they appear under their final name. For a corrupt file, the
    records before the corruption are ingested and a row is added to `damaged_shards`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Address,
        output: Address,
        pattern: str = ALL_SHARDS,
    ) -> None:
        super().__init__(spark, output)
        self.root = resolve_location(root)
        self.pattern = pattern
        self._feed = self.output / "_feed" / _ARRIVALS.name
        self._feed.make_folder()

    @property
    def examples(self) -> SegmentedTable:
        schema = "path string, record_idx bigint, split string, article string, abstract string"
        return self.table(EXAMPLES, schema)

    @property
    def damaged(self) -> SegmentedTable:
        schema = "path string, status string, damage_offset bigint, n_records bigint"
        return self.table(DAMAGED_SHARDS, schema)

    @work_scope()
    def announce_new_files(self) -> None:
        """Append newly discovered files to the feed, where a running stream will pick them up."""
        files_df = find_files(self.spark, self.root, self.pattern).files
        new_files_df = files_df.join(
            _ARRIVALS.read_at(self.spark, self._feed), "path", "left_anti"
        )
        if not new_files_df.isEmpty():
            new_files_df.write.mode("append").parquet(self._feed.uri)

    def arrivals(self) -> DataFrame:
        """Return the feed as a streaming DataFrame."""
        return _ARRIVALS.read_stream(self.spark, self._feed)

    def take_new_files(self) -> None:
        """Discover new files and process all pending ones, blocking until done."""
        self.announce_new_files()
        self.catch_up(self.arrivals())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        shards = FileShards(FileListing.of(self.root, batch_df))
        damaged_df = shards.damaged_files()
        records_df = shards.examples().withColumn("split", folder_name(F.col("path")))
        run_concurrently(
            self.spark,
            lambda: self.examples.extend(records_df.drop("payload_bytes"), batch_id),
            lambda: self.damaged.extend(damaged_df, batch_id),
        )
