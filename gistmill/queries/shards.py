"""Queries on the shard files of an existing dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import ALL_SHARDS, TRAIN_SHARDS, parse_shard_number
from gistmill.operators import feeding
from gistmill.plans import shards
from gistmill.settings import DEFAULTS
from gistmill.sources.shards import TableShards
from gistmill.sources.tables import SHARD_FILES
from gistmill.storage.workspace import get_side_output_folder

N_EPOCHS = 3


def audit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid record count and any corruption for each shard file."""
    return _read_shards(spark, data_dir, ALL_SHARDS).audit()


def scan_example_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature values for each example."""
    return _read_shards(spark, data_dir, ALL_SHARDS).features()


def shuffle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three epochs over the train shards, reshuffling the file order for each."""
    return feeding.shuffle_epochs(
        _read_shards(spark, data_dir, TRAIN_SHARDS), N_EPOCHS, DEFAULTS.seed
    )


def reshard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each split as 16 balanced shards, then read back and return their records."""
    source = _read_shards(spark, data_dir, ALL_SHARDS)
    records = shards.reshard_examples(
        source, get_side_output_folder(spark, "resharded")
    ).records()
    shard = parse_shard_number(F.col("path")).alias("shard")
    return records.select(
        "split", shard, "record_idx", "payload_bytes", "article", "abstract"
    )


def vocabulary_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary file from the train shards, and return its entries."""
    source = _read_shards(spark, data_dir, TRAIN_SHARDS)
    return shards.vocabulary_from_shards(
        source, get_side_output_folder(spark, "vocabulary")
    )


def _read_shards(spark: SparkSession, data_dir: str, pattern: str) -> TableShards:
    return TableShards(SHARD_FILES.read(spark, data_dir, spread=True), pattern)
