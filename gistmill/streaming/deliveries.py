"""Streaming jobs for the article delivery feed, read with `ARTICLE_DELIVERIES.read_stream`.

Redelivered messages are deduplicated no matter how late they arrive. Results are independent of
batch boundaries, arrival order and restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.placement import assign_split
from gistmill.operators.articles import extract_articles, filter_article_files
from gistmill.operators.joins import semi_join
from gistmill.plans.article_store import ArticleStore, extract_deliveries
from gistmill.plans.steps import run_concurrently
from gistmill.sinks.tables import write_partitioned
from gistmill.storage.segments import RunningTotals, SegmentedTable
from gistmill.streaming.job import StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


class DeliveryJob(StreamJob):
    """Base job that tracks processed messages in the `deliveries` table for deduplication."""

    @property
    def seen(self) -> SegmentedTable:
        return self.table("deliveries", "delivery_id bigint, path string")

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate article files by `delivery_id`, within this batch and against earlier ones.

        The history scan reads only the id column, uses Parquet statistics to skip data outside the
        batch's id range, and is filtered to the batch's ids before any shuffle.
        """
        batch_df = filter_article_files(batch_df)
        deduplicated_df = batch_df.dropDuplicates(["delivery_id"])
        if batch_id == 0:
            return deduplicated_df
        min_id, max_id = batch_df.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        history_df = self.seen.read(batch_id - 1).filter(
            F.col("delivery_id").between(min_id, max_id)
        )
        duplicate_ids_df = semi_join(
            history_df.select("delivery_id"), batch_df.select("delivery_id")
        )
        return deduplicated_df.join(duplicate_ids_df, "delivery_id", "left_anti")

    def remember(self, new_df: DataFrame, batch_id: int) -> None:
        """Record the deliveries returned by `first_deliveries` as processed."""
        self.seen.append(new_df.select("delivery_id", "path"), batch_id)
        self.seen.compact(lambda: self.seen.read().orderBy("delivery_id"))


class ArticleExtractionJob(DeliveryJob):
    """Appends each delivered version to `articles` if it is complete, otherwise to `quarantine`."""

    _SCHEMA = (
        "delivery_id bigint, path string, pmc_id string, abstract string, full_text string, "
        "reject_reason string"
    )

    @property
    def articles(self) -> SegmentedTable:
        return self.table("articles", self._SCHEMA)

    @property
    def quarantine(self) -> SegmentedTable:
        return self.table("quarantine", self._SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.first_deliveries(
            batch_df.filter(~F.col("withdrawn").eqNullSafe(True)), batch_id
        )
        extracted_df = extract_articles(
            new_df.select("delivery_id", "path", "content"), self.settings
        )
        partition_key = F.when(F.col("reject_reason").isNull(), "kept").otherwise(
            "dropped"
        )
        targets = {
            "kept": self.articles.delta(batch_id),
            "dropped": self.quarantine.delta(batch_id),
        }
        run_concurrently(
            self.spark,
            lambda: write_partitioned(
                extracted_df.drop("parsed"), partition_key, targets
            ),
            lambda: self.remember(new_df, batch_id),
        )
        for table in (self.articles, self.quarantine):
            table.compact(table.read)

    def read(self) -> DataFrame:
        """Return the union of `articles` and `quarantine`."""
        return self.articles.read().union(self.quarantine.read())


class ArticleUpsertJob(DeliveryJob):
    """Upserts the latest version of each path into an `ArticleStore`."""

    @property
    def store(self) -> ArticleStore:
        return ArticleStore(self.spark, self.output / "articles", self.settings)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates cannot change the merge result, so only the version count needs deduplication.
        run_concurrently(
            self.spark,
            lambda: self.store.merge(batch_df),
            lambda: self.remember(self.first_deliveries(batch_df, batch_id), batch_id),
        )

    def read(self) -> DataFrame:
        """Return one row per path with `n_versions` and the latest version's `status` and texts."""
        version_counts_df = (
            self.seen.read().groupBy("path").agg(F.count("*").alias("n_versions"))
        )
        split = assign_split(F.col("pmc_id"), self.settings.seed).alias("split")
        return self.store.versions(details=version_counts_df).select(
            "path",
            "delivery_id",
            "n_versions",
            "status",
            "pmc_id",
            split,
            "abstract",
            "full_text",
        )


class DailyYieldJob(DeliveryJob):
    """Counts deliveries by sender-side event date and outcome."""

    @property
    def counts(self) -> RunningTotals:
        schema = "event_day date, outcome string, n_files bigint, n_bytes bigint, n_late bigint"
        return RunningTotals(
            self.table("daily_yield", schema), ["event_day", "outcome"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.first_deliveries(batch_df, batch_id)
        metrics_df = new_df.select(
            "withdrawn",
            "content",
            F.to_date(F.coalesce("modified_at", "received_at")).alias("event_day"),
            F.coalesce(F.length("content"), F.lit(0)).alias("n_bytes"),
            (
                F.col("received_at") - F.col("modified_at")
                > F.expr(LATE_ARRIVAL_THRESHOLD)
            ).alias("is_late"),
        )
        outcomes_df = extract_deliveries(metrics_df, self.settings)
        increments_df = outcomes_df.groupBy(
            "event_day", F.col("status").alias("outcome")
        ).agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count_if("is_late").alias("n_late"),
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.add(increments_df, batch_id),
            lambda: self.remember(new_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return `n_files`, `n_bytes` and `n_late` for each `event_day` and `outcome`."""
        return self.counts.read()
