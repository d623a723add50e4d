"""A persistent table of extracted articles, upserted from new, revised and withdrawn deliveries.

A path's current version is the one with the latest `modified_at`, with nulls ordered first. On a
tie, a delivery takes precedence over the initial load, then the highest `delivery_id` wins.
Withdrawn and rejected versions are stored as tombstones without text, so a late-arriving older
version cannot restore an article. The result does not depend on batch size or order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.operators.articles import extract_articles, filter_article_files
from gistmill.operators.joins import fits_broadcast, semi_join
from gistmill.settings import DEFAULTS, Settings
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.pinning import pin_settings
from gistmill.storage.segments import SegmentedTable

# A version's `status` is one of these or its reject reason.
KEPT, WITHDRAWN = "kept", "withdrawn"

_VERSION_COLUMNS = ("path", "modified_at", "delivery_id")
_ARTICLE_COLUMNS = ("pmc_id", "abstract", "full_text")
_SCHEMA = (
    "path string, modified_at timestamp_ntz, delivery_id bigint, status string, "
    "pmc_id string, abstract string, full_text string"
)


def extract_deliveries(
    deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each delivery's `status`, plus its id and texts if kept. Withdrawals are not parsed."""
    is_withdrawn = F.col("withdrawn").eqNullSafe(True)
    masked = deliveries.withColumn("content", F.when(~is_withdrawn, F.col("content")))
    status = F.when(is_withdrawn, WITHDRAWN).otherwise(
        F.coalesce("reject_reason", F.lit(KEPT))
    )
    pmc_id = F.when(F.col("reject_reason").isNull(), F.col("pmc_id"))
    extracted = extract_articles(masked, settings, rejected_texts=False)
    return extracted.withColumns({"status": status, "pmc_id": pmc_id})


class ArticleStore:
    """A versioned article table stored in a folder.

    A merge atomically appends only the versions that become current. An interrupted merge leaves
    the table unchanged and can be retried with the same batch.
    """

    def __init__(
        self, spark: SparkSession, folder: Address, settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self.table = SegmentedTable(spark, resolve_location(folder), _SCHEMA)

    def is_new(self) -> bool:
        """Return whether the table has never been written."""
        return self.table.version() < 0

    def load(self, files: DataFrame) -> None:
        """Run the initial load from file rows with `path`, `modified_at` and `content`.

        This is a no-op once the table has been written, so a restarted job can safely call it.
        """
        if self.is_new():
            self._pin_settings()
            defaults = {
                "delivery_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
            }
            self.table.snapshot(
                self._extract(filter_article_files(files).withColumns(defaults)), 0
            )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert a batch, extracting only deliveries that become their path's current version."""
        self._pin_settings()
        batch = filter_article_files(deliveries).select(
            *_VERSION_COLUMNS, "withdrawn", "content"
        )
        updates = _get_latest_versions(batch)
        version = self.table.version()
        if version >= 0:
            existing = semi_join(self.table.read(), batch.select("path"))
            latest_stored = existing.groupBy("path").agg(
                F.max(_version_sort_key()).alias("stored")
            )
            is_newer = F.col("stored").isNull() | (
                _version_sort_key() > F.col("stored")
            )
            updates = updates.join(latest_stored, "path", "left").filter(is_newer)
        self.table.append(self._extract(updates), version + 1)
        self.table.compact(self.versions)

    def merge_backlog(self, deliveries: DataFrame, n_batches: int) -> None:
        """Merge in equal `received_at` intervals, so an interruption loses at most one batch."""
        received_at = F.col("received_at")
        start, end = deliveries.agg(F.min(received_at), F.max(received_at)).first()
        if start is None:
            return
        for n in range(1, n_batches):
            cutoff = F.lit(str(start + (end - start) * n / n_batches)).cast(
                "timestamp_ntz"
            )
            self.merge(deliveries.filter(received_at < cutoff))
            deliveries = deliveries.filter(received_at >= cutoff)
        self.merge(deliveries)

    def versions(
        self, until: int | None = None, details: DataFrame | None = None
    ) -> DataFrame:
        """Return each path's current version and `status`; only kept versions have id and texts.

        `until` reads an earlier table version. `details` optionally supplies extra columns and must
        cover every `path`. The snapshot, which holds most of the text, is never shuffled: the paths
        changed since are broadcast if small enough, and otherwise joined to its `path` column only.
        """
        latest_version = self.table.version(until)
        base_version = self.table.snapshot_version(until)
        deltas = self.table.read_deltas(base_version, latest_version)
        updates = (
            _get_latest_versions(deltas)
            if details is None
            else _get_latest_versions(deltas).join(details, "path")
        )
        if base_version < 0:
            return updates

        joins = (
            [(deltas.select("path"), "left_anti")]
            if base_version < latest_version
            else []
        )
        joins += [] if details is None else [(details, "inner")]
        can_broadcast = all(fits_broadcast(right) for right, _ in joins)

        def apply_joins(df: DataFrame) -> DataFrame:
            for right, how in joins:
                df = df.join(
                    F.broadcast(right) if can_broadcast else right, "path", how
                )
            return df

        if can_broadcast:
            return apply_joins(self.table.read(base_version)).unionByName(updates)
        return self.table.pick_from_snapshot(
            base_version, "path", apply_joins
        ).unionByName(updates)

    def articles(self, until: int | None = None) -> DataFrame:
        """Return the rows of `versions` that are complete articles and not withdrawn."""
        return _select_kept_articles(self.versions(until))

    def changes(self, after: int, until: int) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) articles between two table versions."""
        deltas = self.table.read_deltas(after, until)
        replaced = semi_join(self.table.read(after), deltas.select("path"))
        return _select_kept_articles(
            _get_latest_versions(replaced)
        ), _select_kept_articles(_get_latest_versions(deltas))

    def _pin_settings(self) -> None:
        pin_settings(self.table.folder, self.settings, "vocabulary_size", "n_shards")

    def _extract(self, versions: DataFrame) -> DataFrame:
        projected = versions.select(*_VERSION_COLUMNS, "withdrawn", "content")
        extracted = extract_deliveries(projected, self.settings)
        return extracted.select(*_VERSION_COLUMNS, "status", *_ARTICLE_COLUMNS)


def _select_kept_articles(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("status") == KEPT).select(
        "path", "delivery_id", *_ARTICLE_COLUMNS
    )


def _version_sort_key() -> Column:
    """Return the sort key for a path's versions. Null struct fields sort first."""
    return F.struct("modified_at", "delivery_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per path, using partial aggregation to avoid skew from hot keys."""
    value_columns = [name for name in versions.columns if name != "path"]
    latest = F.max_by(F.struct(*value_columns), _version_sort_key()).alias("newest")
    return versions.groupBy("path").agg(latest).select("path", "newest.*")
