"""Queries that split tokenized articles and write them as id lists and shards."""

from pyspark.sql import DataFrame, SparkSession

from gistmill.operators import dataset
from gistmill.plans.export import export_examples, export_id_lists
from gistmill.queries import sql
from gistmill.sources.tables import TOKENIZED_ARTICLES
from gistmill.storage.workspace import get_side_output_folder


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket and split to each article."""
    articles = TOKENIZED_ARTICLES.read(spark, data_dir)
    return dataset.split_dataset(articles.select("row_id", "pmc_id"))


SPLITS_SQL = f"SELECT row_id, pmc_id, bucket, split FROM {sql.ARTICLES}"


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a split and shard to each article with a non-null id."""
    with_id = split_dataset(spark, data_dir).filter("pmc_id IS NOT NULL")
    return dataset.assign_shards(with_id, "row_id").select("row_id", "split", "shard")


def write_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id list of each split, then read back and return the lines."""
    articles = TOKENIZED_ARTICLES.read(spark, data_dir)
    return export_id_lists(
        articles, get_side_output_folder(spark, "id-lists")
    ).id_lines()


ID_LINES_SQL = f"""
SELECT split, 'pmc' || pmc_id AS id_line FROM {sql.ARTICLES}
WHERE NOT contains(pmc_id, chr(10)) AND NOT contains(pmc_id, chr(13))"""


def write_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards of each split, then read back and return the records."""
    articles = TOKENIZED_ARTICLES.read(spark, data_dir)
    records = export_examples(
        articles, get_side_output_folder(spark, "examples")
    ).records()
    return records.withColumnRenamed("path", "shard_path").select(
        "split", "shard_path", "record_idx", "payload_bytes", "article", "abstract"
    )
