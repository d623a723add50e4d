"""Streaming jobs for marked or tokenized articles."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.operators.dataset import (
    assign_shards,
    missing_field,
    split_dataset,
    tokenize_as_examples,
    filter_train_split,
)
from gistmill.operators.vocabulary import term_counts
from gistmill.plans.dataset import QUARANTINE, Dataset
from gistmill.plans.steps import run_concurrently
from gistmill.plans.vocabulary_store import TERM_COUNTS, TERM_COUNTS_SCHEMA
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_id_lists
from gistmill.sinks.shards import OutputSizeEstimate, column_bytes, write_examples
from gistmill.sources.tables import MARKED_ARTICLES
from gistmill.storage.location import Address
from gistmill.storage.segments import RunningTotals, SegmentedTable
from gistmill.streaming.job import StreamJob

# Micro-batches are usually much smaller than a corpus, so they default to fewer shards. A large
# batch gets one shard per SHARD_BYTES, numbered from that batch's reserved range of shard ids.
STREAM_DEFAULTS = replace(DEFAULTS, n_shards=16)
SHARD_BYTES = 128 << 20
SHARD_IDS_PER_BATCH = 100_000


class TermCountsJob(StreamJob):
    """Maintains token counts for the train split, so a vocabulary can be built at any time."""

    @property
    def counts(self) -> RunningTotals:
        return RunningTotals(self.table(TERM_COUNTS, TERM_COUNTS_SCHEMA), ["token"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(
            term_counts(filter_train_split(batch_df, self.settings)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the cumulative `term_count` for each `token`."""
        return self.counts.read()


class DatasetAppendJob(StreamJob):
    """Tokenizes marked articles and appends their shards and id lists to a dataset.

    Each batch uses at least `settings.n_shards` shard ids from its own range, so published files
    are never modified. Rows with a null id, abstract or full text are written to `quarantine`.
    """

    FREE_SETTINGS = ("vocabulary_size",)

    def __init__(
        self, spark: SparkSession, output: Address, settings: Settings = STREAM_DEFAULTS
    ) -> None:
        super().__init__(spark, output, settings)

    @property
    def dataset(self) -> Dataset:
        return Dataset(self.spark, self.output)

    @property
    def quarantine(self) -> SegmentedTable:
        return self.table(QUARANTINE, f"{MARKED_ARTICLES.schema}, missing_field string")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        required_columns = ["pmc_id", "abstract", "full_text"]
        checked_df = batch_df.withColumn(
            "missing_field", missing_field(*required_columns)
        )
        invalid_df = checked_df.filter(F.col("missing_field").isNotNull())
        n_bytes = column_bytes(batch_df, required_columns)
        n_shards = max(self.settings.n_shards, math.ceil(n_bytes / SHARD_BYTES))
        settings = replace(self.settings, n_shards=min(n_shards, SHARD_IDS_PER_BATCH))
        size_estimate = OutputSizeEstimate(n_bytes, settings.n_shards)

        valid_df = split_dataset(batch_df.dropna(subset=required_columns), settings)
        shard_offset = F.lit(batch_id * SHARD_IDS_PER_BATCH).cast("bigint")
        sharded_df = assign_shards(valid_df, "row_id", settings)
        renumbered_df = sharded_df.withColumn("shard", shard_offset + F.col("shard"))
        examples_df = tokenize_as_examples(renumbered_df, settings, keep_sentences=True)
        run_concurrently(
            self.spark,
            lambda: write_examples(examples_df, self.output, ["row_id"], size_estimate),
            lambda: write_id_lists(valid_df, self.output, f"batch-{batch_id:010d}"),
            lambda: self.quarantine.extend(invalid_df, batch_id),
        )
