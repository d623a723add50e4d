"""Input table definitions and their schemas."""

import math
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gistmill.storage.location import Address, Location, resolve_location

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored in a data folder as the file or folder `NAME.parquet`."""

    name: str
    schema: str

    def read(
        self, spark: SparkSession, data_dir: Address, spread: bool = False
    ) -> DataFrame:
        """Read this table from a data folder. See `read_at` for `spread`."""
        return self.read_at(
            spark, resolve_location(data_dir) / f"{self.name}.parquet", spread
        )

    def read_at(
        self, spark: SparkSession, address: Address, spread: bool = False
    ) -> DataFrame:
        """Read the table at `address` with this schema.

        Set `spread` before expensive per-row work. A table with too few row groups to keep every
        core busy is then repartitioned by its first column. Large tables are never shuffled.
        """
        location = resolve_location(address)
        df = spark.read.schema(self.schema).parquet(location.literal_uri)
        n_cores = spark.sparkContext.defaultParallelism
        if spread and not _fills_cores(location, n_cores):
            return df.repartition(n_cores, df.columns[0])
        return df

    def read_stream(
        self, spark: SparkSession, folder: Address, max_batch_bytes: int = 64 << 30
    ) -> DataFrame:
        """Stream Parquet files with this schema as they arrive in a folder."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default, Spark ignores new files over a week older than the latest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            resolve_location(folder).literal_uri
        )


ARTICLE_FILES = Table(
    "article_files",
    "path string, journal string, modified_at timestamp_ntz, content binary",
)
ARTICLE_DELIVERIES = Table(
    "article_deliveries",
    "delivery_id bigint, path string, journal string, modified_at timestamp_ntz, "
    "received_at timestamp_ntz, withdrawn boolean, content binary",
)
MANIFEST_LINES = Table("manifest_lines", "line_no bigint, path string")
MARKED_ARTICLES = Table(
    "marked_articles",
    "row_id bigint, journal string, file_name string, pmc_id string, "
    "abstract string, full_text string",
)
TOKENIZED_ARTICLES = Table(
    "tokenized_articles",
    "row_id bigint, journal string, file_name string, pmc_id string, "
    "processed_abstract string, processed_full_text string",
)
SHARD_FILES = Table("shard_files", "path string, content binary")
RELEASED_IDS = Table("released_ids", "split string, id_line string")
RELEASED_VOCAB = Table("released_vocab", "line_no bigint, vocab_line string")
DOCUMENTS = Table("documents", "doc_id bigint, text string")


def _fills_cores(table: Location, n_cores: int) -> bool:
    """Return whether a scan gives most cores a task, reading as few Parquet footers as possible."""
    tasks_needed = math.ceil(n_cores * 0.75)
    if table.is_folder():
        parts = [table / name for name in table.visible_names()]
    else:
        parts = [table]
    if len(parts) >= n_cores or any(part.is_folder() for part in parts):
        return True
    for part in parts:
        with part.open() as stream:
            n_splits = math.ceil(stream.size() / _MIN_SPLIT_BYTES)
            tasks_needed -= min(n_splits, pq.read_metadata(stream).num_row_groups)
        if tasks_needed <= 0:
            return True
    return False
