"""Reconcile published ID lists and old file manifests against the current corpus.

Each side is aggregated to one row per join key first, so duplicates cannot skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.identifiers import listed_id
from gistmill.functions.paths import is_article_path
from gistmill.functions.placement import SPLITS, assign_split
from gistmill.functions.text import strip
from gistmill.operators.articles import validate_articles
from gistmill.settings import DEFAULTS, Settings


def aggregate_listed_ids(id_lines: DataFrame) -> DataFrame:
    """Group (`split`, `id_line`) rows by `listed_id`, returning `n_lines` and sorted `splits`."""
    ids = id_lines.select("split", _parse_listed_id().alias("listed_id")).dropna(
        subset="listed_id"
    )
    listed_splits = [
        F.when(F.bool_or(F.col("split") == split), split) for split in sorted(SPLITS)
    ]
    return ids.groupBy("listed_id").agg(
        F.count("*").alias("n_lines"),
        F.array_compact(F.array(*listed_splits)).alias("splits"),
    )


def get_invalid_id_lines(id_lines: DataFrame) -> DataFrame:
    """Return rows that `aggregate_listed_ids` skips: missing prefix, empty ID or unknown split."""
    return id_lines.filter(_parse_listed_id().isNull())


def audit_id_lists(
    id_lines: DataFrame, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one audit row per listed ID, matching corpus files on their trimmed ID.

    `n_usable` counts the valid articles, and `n_moved` counts those whose current split is not in
    `listed_splits`. `status` is `conflict`, `missing`, `rejected` or `usable`.
    """
    split_if_valid = F.when(
        F.col("reject_reason").isNull(), assign_split(F.col("pmc_id"), settings.seed)
    )
    corpus_counts = (
        validate_articles(files.select("content"), settings)
        .select(
            strip(F.col("pmc_id")).alias("listed_id"), split_if_valid.alias("split")
        )
        .groupBy("listed_id")
        .agg(
            F.count("*").alias("n_files"),
            F.count("split").alias("n_usable"),
            *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS),
        )
    )
    moved_counts = [
        F.when(F.array_contains("splits", s), 0).otherwise(F.col(s)) for s in SPLITS
    ]
    status = (
        F.when(F.size("splits") > 1, "conflict")
        .when(F.col("n_files") == 0, "missing")
        .when(F.col("n_usable") == 0, "rejected")
        .otherwise("usable")
    )
    joined_df = (
        aggregate_listed_ids(id_lines)
        .join(corpus_counts, "listed_id", "left")
        .fillna(0)
    )
    return joined_df.select(
        F.col("listed_id").alias("pmc_id"),
        "n_lines",
        F.array_join("splits", ",").alias("listed_splits"),
        "n_files",
        "n_usable",
        sum(moved_counts, F.lit(0)).alias("n_moved"),
        status.alias("status"),
    )


def reconcile_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per path that is in the manifest or is an article file in the corpus.

    `files` must have one row per corpus `path`. `status` is `listed`, `unlisted`, `other_file`
    (listed and present, but not an article) or `missing`. Paths are compared exactly.
    """
    path = F.col("path")
    manifest_paths = (
        manifest.filter(path != "")
        .groupBy("path")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
    joined_df = manifest_paths.join(
        files.select("path", F.lit(True).alias("present")), "path", "full"
    )
    is_listed = F.col("n_lines").isNotNull()
    status = (
        F.when(F.col("present").isNull(), "missing")
        .when(~is_listed, "unlisted")
        .when(is_article_path(path), "listed")
        .otherwise("other_file")
    )
    return joined_df.filter(is_listed | is_article_path(path)).select(
        "path",
        status.alias("status"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "first_line_no",
    )


def _parse_listed_id() -> Column:
    return F.when(F.col("split").isin(*SPLITS), listed_id(F.col("id_line")))
