"""Standalone ingestion jobs: file discovery, manifest-based extraction and quarantining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.operators.articles import (
    extract_articles,
    get_rejected_articles,
    with_file_name,
)
from gistmill.plans.dataset import QUARANTINE, Dataset
from gistmill.settings import DEFAULTS, Settings
from gistmill.sinks.listings import write_file_list
from gistmill.sinks.tables import write_partitioned
from gistmill.sources.tree import find_files, estimate_task_count
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.publishing import publishing

ARTICLES = "articles"

# Used to estimate the task count when file sizes are unknown.
TYPICAL_ARTICLE_BYTES = 128 << 10


def discover_files(spark: SparkSession, root: Address, output: Address) -> DataFrame:
    """Write the `filelist` for `root`, and return each article file's `path` and `file_name`."""
    files = find_files(spark, root).files.select("path")
    with publishing(output) as staging_dir:
        write_file_list(files, staging_dir)
    return with_file_name(files)


def scan_manifest(
    manifest: DataFrame, root: Address, output: Address, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the file for each manifest row (`line_no`, `path`), regardless of its extension.

    Complete articles are written to the `articles` table, which is returned, and all other rows to
    `quarantine`. Rows are partitioned by line number to avoid skew from duplicate paths.
    """
    spark = manifest.sparkSession
    n_tasks = estimate_task_count(spark, manifest.count() * TYPICAL_ARTICLE_BYTES)
    lines = manifest.select("line_no", "path").repartition(n_tasks, "line_no")
    files = with_file_name(lines)
    extracted = extract_articles(
        files, settings, resolve_location(root), rejected_texts=False
    ).drop("parsed")
    with publishing(output) as staging_dir:
        target_table = F.when(F.col("reject_reason").isNull(), ARTICLES).otherwise(
            QUARANTINE
        )
        write_partitioned(
            extracted,
            target_table,
            {name: staging_dir / name for name in (ARTICLES, QUARANTINE)},
        )
    articles = Dataset(spark, output).table(ARTICLES, extracted.schema)
    return articles.select(
        "line_no", "path", "file_name", "pmc_id", "abstract", "full_text"
    )


def quarantine_rejections(
    files: DataFrame, output: Address, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the `quarantine` table of rejected files' `reject_reason` and `detail`."""
    rejected = get_rejected_articles(extract_articles(files, settings))
    with publishing(output) as staging_dir:
        rejected.write.parquet((staging_dir / QUARANTINE).uri)
    return Dataset(files.sparkSession, output).table(QUARANTINE, rejected.schema)
