"""Jobs that process the shards of an existing dataset.

A corrupt file is read up to the first error. Jobs with an output folder report it in the
`damaged_shards` table or, if `fail_on_damage` is set, raise `CorruptShardError` without publishing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.paths import ALL_SHARDS, TRAIN_SHARDS, folder_name
from gistmill.functions.placement import assign_shard
from gistmill.operators import feeding
from gistmill.operators.vocabulary import EXAMPLE_TEXTS, build_vocabulary, term_counts
from gistmill.plans.dataset import DAMAGED_SHARDS, Dataset
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_vocabulary
from gistmill.sinks.shards import OutputSizeEstimate, write_payloads
from gistmill.sources.shards import CorruptionLog, Shards, FileShards, report_corruption
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.publishing import publishing
from gistmill.storage.workspace import materialize


def scan_examples(
    spark: SparkSession,
    root: Address,
    output: Address,
    pattern: str = ALL_SHARDS,
    fail_on_damage: bool = False,
) -> DataFrame:
    """Return each record once, in order, from the files under `root` that match `pattern`."""
    shards = FileShards.find(spark, root, pattern)
    with publishing(output) as staging_dir:
        report_corruption(
            shards.damaged_files(), staging_dir / DAMAGED_SHARDS, fail_on_damage
        )
    return feeding.read_ordered_examples(shards)


def shuffle_epochs(
    spark: SparkSession,
    root: Address,
    epochs: int,
    seed: int,
    pattern: str = TRAIN_SHARDS,
) -> DataFrame:
    """Read the files under `root` that match `pattern`, reshuffled for each training epoch."""
    return feeding.shuffle_epochs(FileShards.find(spark, root, pattern), epochs, seed)


def reshard_examples(
    shards: Shards, output: Address, n_shards: int = 16, fail_on_damage: bool = False
) -> Dataset:
    """Rewrite each split as `n_shards` even shards in another folder.

    Payloads are copied byte for byte, so features other than the two texts survive.
    """
    if isinstance(shards, FileShards) and shards.root == resolve_location(output):
        raise ValueError(
            f"The new shards need another folder than their source, {shards.root}"
        )
    key_columns = ["path", "record_idx"]
    corruption_log = CorruptionLog(shards.spark)
    records = shards.payloads(corruption_log.note).withColumns(
        {
            "split": folder_name(F.col("path")),
            "shard": assign_shard(F.struct(*key_columns), n_shards),
        }
    )
    with publishing(output) as staging_dir:
        write_payloads(
            records,
            staging_dir,
            key_columns,
            OutputSizeEstimate(shards.total_bytes(), n_shards),
        )
        report_corruption(
            corruption_log.damaged_files(), staging_dir / DAMAGED_SHARDS, fail_on_damage
        )
    return Dataset(records.sparkSession, output)


def vocabulary_from_shards(
    train_shards: Shards,
    output: Address,
    settings: Settings = DEFAULTS,
    fail_on_damage: bool = False,
) -> DataFrame:
    """Write the `vocab` file from a dataset's train shards, and return its entries."""
    corruption_log = CorruptionLog(train_shards.spark)
    counts = term_counts(
        train_shards.examples(on_damage=corruption_log.note), EXAMPLE_TEXTS
    )
    vocabulary = materialize(
        build_vocabulary(counts, settings.vocabulary_size), "vocabulary"
    )
    with publishing(output) as staging_dir:
        report_corruption(
            corruption_log.damaged_files(), staging_dir / DAMAGED_SHARDS, fail_on_damage
        )
        write_vocabulary(vocabulary, staging_dir)
    return vocabulary
