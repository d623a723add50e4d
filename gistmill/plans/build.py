"""Build a summarization dataset from a directory tree of article XML.

Files are read, parsed and tokenized in one stage into a Parquet table, from which all other output
is written. Article text is shuffled only once, when it is written to shards.

A build checkpoints completed work in a hidden staging folder keyed by its input and settings. A
restarted build skips that work, down to individual extraction batches and shard files, and
rerunning a completed build is a no-op. Output becomes visible to readers only when all of it is
complete.
"""

import hashlib
import json
import logging
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import SHARD_FOLDER, shard_path
from gistmill.functions.placement import SPLITS
from gistmill.operators.articles import extract_articles
from gistmill.operators.dataset import (
    assign_shards,
    split_dataset,
    tokenize_as_examples,
)
from gistmill.plans.dataset import EXAMPLES, QUARANTINE, Dataset, write_train_vocabulary
from gistmill.plans.steps import run_concurrently
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_file_list, write_id_lists
from gistmill.sinks.shards import OutputSizeEstimate, write_examples
from gistmill.sinks.tables import write_partitioned
from gistmill.sources.tree import FileListing, find_files
from gistmill.storage.location import Address, Location, resolve_location
from gistmill.storage.pinning import serialize_settings
from gistmill.storage.publishing import (
    resume_publish,
    is_complete,
    mark_complete,
    publish,
)

log = logging.getLogger(__name__)

# Input bytes per committed extraction batch. Batches grow as needed to stay within MAX_BATCHES.
BATCH_BYTES = 128 << 30
MAX_BATCHES = 64


def build_dataset(
    spark: SparkSession,
    input_folder: Address,
    output_folder: Address,
    settings: Settings = DEFAULTS,
) -> Dataset:
    """Build the dataset, or resume an interrupted build.

    `settings.n_shards` is the number of shards per split. If the input or the settings have changed
    since an earlier build in the same folder, its output is fully replaced.
    """
    return DatasetBuild(spark, input_folder, output_folder, settings).run()


class DatasetBuild:
    """A single build attempt. The constructor lists the input files."""

    def __init__(
        self,
        spark: SparkSession,
        input_folder: Address,
        output_folder: Address,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark, self.settings = spark, settings
        self.output = resolve_location(output_folder)
        self.listing = find_files(spark, input_folder)
        self.identity = json.dumps(
            {
                "input": self.listing.root.uri,
                "n_files": self.listing.n_files,
                "fingerprint": self.listing.fingerprint,
                "settings": serialize_settings(settings),
            }
        )
        digest = hashlib.sha256(self.identity.encode()).hexdigest()
        self.stage = self.output / f"_build-{digest[:16]}"

    def run(self) -> Dataset:
        """Run any remaining build steps and return the published dataset."""
        resume_publish(self.output)
        if is_complete(self.output, self.identity):
            log.info("%s is up to date", self.output)
        else:
            self.write_outputs(self.extract())
            mark_complete(self.stage, self.identity)
            publish(self.stage, self.output)
            log.info("Built %s from %d files", self.output, self.listing.n_files)
        return Dataset(self.spark, self.output)

    def extract(self) -> DataFrame:
        """Write the examples and quarantine tables in a single pass, and return the examples."""
        n_batches = min(math.ceil(self.listing.n_bytes / BATCH_BYTES), MAX_BATCHES) or 1
        for batch_idx in range(n_batches):
            partition = f"batch={batch_idx}"
            tables = {
                name: self.stage / name / partition for name in (EXAMPLES, QUARANTINE)
            }
            if not all(map(is_complete, tables.values())):
                self.extract_batch(self.listing.share(batch_idx, n_batches), tables)
        return Dataset(self.spark, self.stage).examples()

    def extract_batch(self, batch: FileListing, tables: dict[str, Location]) -> None:
        files = batch.spread().select("path")
        settings = self.settings
        extracted = extract_articles(files, settings, batch.root, rejected_texts=False)
        sharded = assign_shards(split_dataset(extracted, settings), "path", settings)
        target_table = F.when(F.col("reject_reason").isNull(), EXAMPLES).otherwise(
            QUARANTINE
        )
        write_partitioned(
            tokenize_as_examples(sharded, settings).drop("parsed", "bucket"),
            target_table,
            tables,
        )

    def write_outputs(self, examples: DataFrame) -> None:
        """Write the file list, id lists, vocabulary and shards, skipping any that already exist."""
        run_concurrently(
            self.spark,
            lambda: self.write_shards(examples),
            lambda: write_train_vocabulary(examples, self.stage, self.settings),
            lambda: write_id_lists(examples, self.stage),
            lambda: write_file_list(self.listing.files, self.stage),
        )

    def write_shards(self, examples: DataFrame) -> None:
        """Write the missing shards, filtering out rows of completed shards before the shuffle."""
        folders = [f"{SHARD_FOLDER}/{split}" for split in SPLITS]
        completed_paths = [
            f"{f}/{name}" for f in folders for name in (self.stage / f).names()
        ]
        if completed_paths:
            log.info("Keeping %d finished shards", len(completed_paths))
            # Small enough to broadcast: at most one row per split and shard.
            completed = F.broadcast(
                self.spark.createDataFrame(pa.table({"file": completed_paths}))
            )
            join_condition = shard_path(F.col("split"), F.col("shard")) == F.col("file")
            examples = examples.join(completed, join_condition, "left_anti")
        size_estimate = OutputSizeEstimate(self.listing.n_bytes, self.settings.n_shards)
        write_examples(examples, self.stage, ["path"], size_estimate)
