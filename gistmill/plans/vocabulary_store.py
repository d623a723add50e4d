"""Incrementally maintained token counts and vocabulary for an article table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.tokenizer import split_tokens
from gistmill.operators.dataset import tokenize_as_examples, filter_train_split
from gistmill.operators.vocabulary import EXAMPLE_TEXTS
from gistmill.plans.article_store import ArticleStore
from gistmill.plans.export import publish_vocabulary
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.segments import RunningTotals, SegmentedTable

TERM_COUNTS = "term_counts"
TERM_COUNTS_SCHEMA = "token string, term_count bigint"


class VocabularyStore:
    """Maintains the train split's `term_counts` table and `vocab` file in a folder.

    The counts record the article table version they reflect. A refresh applies only the changes
    since then, so it is idempotent, safe to interrupt and can catch up on any number of merges.
    """

    def __init__(self, articles: ArticleStore, folder: Address) -> None:
        self.articles = articles
        self.folder = resolve_location(folder)
        table = SegmentedTable(
            articles.table.spark, self.folder / TERM_COUNTS, TERM_COUNTS_SCHEMA
        )
        self.counts = RunningTotals(table, ["token"])

    def update_counts(self) -> None:
        """Increment token counts for added articles and decrement them for removed articles."""
        counts_version = self.counts.table.version()
        latest_version = self.articles.table.version()
        if counts_version >= latest_version:
            return
        if counts_version < 0:
            changes = self.articles.articles(latest_version).withColumn(
                "sign", F.lit(1)
            )
        else:
            removed, added = self.articles.changes(counts_version, latest_version)
            changes = removed.withColumn("sign", F.lit(-1)).union(
                added.withColumn("sign", F.lit(1))
            )
        settings = self.articles.settings
        count_deltas = (
            tokenize_as_examples(filter_train_split(changes, settings), settings)
            .select("sign", F.explode(split_tokens(*EXAMPLE_TEXTS)).alias("token"))
            .groupBy("token")
            .agg(F.sum("sign").alias("term_count"))
        )
        self.counts.add(count_deltas.filter(F.col("term_count") != 0), latest_version)

    def refresh(self) -> DataFrame:
        """Update the counts, replace the vocabulary file and return its entries."""
        self.update_counts()
        return publish_vocabulary(
            self.counts.read(), self.folder, self.articles.settings
        )
