"""Export individual dataset artifacts from a table of tokenized articles.

Each job overwrites its own previous output in the folder and leaves other artifacts unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.dataset import (
    assign_shards,
    missing_field,
    split_dataset,
    filter_train_split,
)
from gistmill.operators.vocabulary import PROCESSED_TEXTS, build_vocabulary, term_counts
from gistmill.plans.dataset import QUARANTINE, Dataset
from gistmill.plans.steps import run_concurrently
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_id_lists, write_vocabulary
from gistmill.sinks.shards import OutputSizeEstimate, column_bytes, write_examples
from gistmill.storage.location import Address
from gistmill.storage.publishing import publishing
from gistmill.storage.workspace import materialize


def export_vocabulary(
    articles: DataFrame, output: Address, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the `vocab` file from the train split, limited to `settings.vocabulary_size`.

    Returns its entries: `token`, `term_count` and `token_id`.
    """
    return publish_vocabulary(
        term_counts(filter_train_split(articles, settings)), output, settings
    )


def publish_vocabulary(
    counts: DataFrame, output: Address, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like `export_vocabulary`, but from precomputed `token` and `term_count` rows."""
    vocabulary = materialize(
        build_vocabulary(counts, settings.vocabulary_size), "vocabulary"
    )
    with publishing(output) as staging_dir:
        write_vocabulary(vocabulary, staging_dir)
    return vocabulary


def export_id_lists(
    articles: DataFrame, output: Address, settings: Settings = DEFAULTS
) -> Dataset:
    """Write the id list of each split, so that others can reproduce it."""
    with publishing(output) as staging_dir:
        write_id_lists(split_dataset(articles, settings), staging_dir)
    return Dataset(articles.sparkSession, output)


def export_examples(
    articles: DataFrame,
    output: Address,
    settings: Settings = DEFAULTS,
    key: str = "row_id",
) -> Dataset:
    """Write the shards of each split, using the unique column `key` as the shard key.

    Rows with a null id or text are written to the `quarantine` table with their `missing_field`.
    """
    flagged = articles.withColumn(
        "missing_field", missing_field("pmc_id", *PROCESSED_TEXTS)
    )
    incomplete = flagged.filter(F.col("missing_field").isNotNull())
    complete = articles.dropna(subset=["pmc_id", *PROCESSED_TEXTS]).select(
        key,
        "pmc_id",
        F.col("processed_full_text").alias("article"),
        F.col("processed_abstract").alias("abstract"),
    )
    examples = assign_shards(split_dataset(complete, settings), key, settings)
    size_estimate = OutputSizeEstimate(
        column_bytes(articles, PROCESSED_TEXTS), settings.n_shards
    )
    with publishing(output) as staging_dir:
        run_concurrently(
            articles.sparkSession,
            lambda: write_examples(examples, staging_dir, [key], size_estimate),
            lambda: incomplete.write.parquet((staging_dir / QUARANTINE).uri),
        )
    return Dataset(articles.sparkSession, output)
