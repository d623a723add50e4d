"""Link versions of the same article to check that splitting by archive ID causes no leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.identifiers import extract_linking_ids
from gistmill.functions.placement import SPLITS, assign_split
from gistmill.operators.articles import validate_articles
from gistmill.operators.components import MAX_LOCAL_EDGES, connected_components
from gistmill.operators.joins import lookup_join
from gistmill.settings import DEFAULTS, Settings
from gistmill.storage.workspace import materialize


def link_article_versions(
    files: DataFrame, settings: Settings = DEFAULTS, finish_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Group parseable files into connected components linked by shared identifiers.

    Each file gets `group_path` (the group's minimum path), `group_size` and `n_splits`, the number
    of splits in which the group has a valid article. `n_splits` > 1 means leakage across splits.
    """
    split_if_valid = F.when(
        F.col("reject_reason").isNull(), assign_split(F.col("pmc_id"), settings.seed)
    )
    parsed_df = (
        validate_articles(files.select("path", "content"), settings)
        .filter(F.col("parse_error").isNull())
        .select(
            "path",
            split_if_valid.alias("split"),
            extract_linking_ids(F.col("ids")).alias("identifiers"),
        )
    )
    parsed_df = materialize(parsed_df, "identifiers")

    components = connected_components(_build_edges(parsed_df), finish_edges).toDF(
        "path", "component"
    )
    members = materialize(
        parsed_df.drop("identifiers").join(components, "path", "left"), "members"
    )
    split_flags = [
        (F.count_if(F.col("split") == split) > 0).cast("int") for split in SPLITS
    ]
    linked_df = members.filter(F.col("component").isNotNull())
    group_stats = linked_df.groupBy("component").agg(
        F.min("path").alias("group_path"),
        F.count("*").alias("group_size"),
        sum(split_flags, F.lit(0)).alias("n_splits"),
    )
    singletons = members.filter(F.col("component").isNull()).select(
        "path",
        F.col("path").alias("group_path"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.col("split").isNotNull().cast("int").alias("n_splits"),
    )
    joined_df = lookup_join(linked_df, group_stats, "component", spread_by="path")
    return joined_df.select(singletons.columns).union(singletons)


def _build_edges(parsed_df: DataFrame) -> DataFrame:
    """Link each file to the minimum path per shared identifier (a star graph, not all pairs)."""
    file_ids = parsed_df.select("path", F.explode("identifiers").alias("identifier"))
    shared_ids = (
        file_ids.groupBy("identifier")
        .agg(F.min("path").alias("first_path"), F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
        .drop("n_files")
    )
    return lookup_join(file_ids, shared_ids, "identifier", spread_by="path").select(
        "path", "first_path"
    )
