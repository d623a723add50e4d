"""Convert articles to training examples and assign splits and shards, without shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.placement import (
    FIRST_VAL_BUCKET,
    assign_shard,
    assign_split_bucket,
    bucket_to_split,
)
from gistmill.operators.articles import process_articles
from gistmill.operators.sentence_model import SentenceModel
from gistmill.settings import DEFAULTS, Settings


def split_dataset(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `bucket` and `split` (train, val or test) based on `pmc_id`; null if the id is null."""
    bucketed = articles.withColumn(
        "bucket", assign_split_bucket(F.col("pmc_id"), settings.seed)
    )
    return bucketed.withColumn("split", bucket_to_split(F.col("bucket")))


def filter_train_split(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows whose `pmc_id` is assigned to the train split."""
    return articles.filter(
        assign_split_bucket(F.col("pmc_id"), settings.seed) < FIRST_VAL_BUCKET
    )


def assign_shards(
    df: DataFrame, key_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `shard` based on the unique `key_col`, distributing each split evenly across shards."""
    return df.withColumn("shard", assign_shard(F.col(key_col), settings.n_shards))


def tokenize_as_examples(
    articles: DataFrame, settings: Settings = DEFAULTS, keep_sentences: bool = False
) -> DataFrame:
    """Replace marked `full_text` and `abstract` with tokenized `article` and `abstract`.

    A configured sentence model also re-marks the abstract's sentences, unless `keep_sentences`.
    """
    if settings.sentence_model:
        model = SentenceModel.load(articles.sparkSession, settings.sentence_model)
        processed = model.process_articles(articles, keep_sentences)
    else:
        processed = process_articles(articles, settings)
    renames = {"processed_full_text": "article", "processed_abstract": "abstract"}
    return processed.drop("abstract", "full_text").withColumnsRenamed(renames)


def missing_field(*names: str) -> Column:
    """Return the name of the first null column in each row, or null if all are non-null."""
    return F.coalesce(*(F.when(F.col(name).isNull(), name) for name in names))
