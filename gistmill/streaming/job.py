"""Base class for streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never evict any state. State is
therefore stored in the output tables rather than on the executors. Each table gets one segment per
micro-batch, named by batch id, which makes batch replays idempotent. Segments are compacted as
they accumulate, and intermediate tables are deleted at the end of each batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gistmill.settings import DEFAULTS, Settings
from gistmill.storage.location import Address, resolve_location
from gistmill.storage.pinning import pin_settings
from gistmill.storage.segments import SegmentedTable
from gistmill.storage.workspace import work_scope


class StreamJob(ABC):
    """A streaming job that writes to an output folder.

    The checkpoint is stored inside that folder because batch ids are only valid for a specific
    checkpoint and output pair.
    """

    # Settings that do not affect this job's output and may therefore change between runs.
    FREE_SETTINGS: tuple[str, ...] = ("vocabulary_size", "n_shards")

    def __init__(
        self, spark: SparkSession, output: Address, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.output = resolve_location(output)
        self.settings = settings

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows and id."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With no `interval` (e.g. "5 minutes"), stop once caught up."""
        checkpoint = self.output / "_checkpoint"
        if not checkpoint.exists() and self.output.visible_names():
            raise ValueError(
                f"{self.output} is not empty and has no checkpoint to resume from"
            )
        pin_settings(self.output, self.settings, *self.FREE_SETTINGS)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(work_scope()(self.process)).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", checkpoint.uri).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def table(self, name: str, schema: str) -> SegmentedTable:
        return SegmentedTable(self.spark, self.output / name, schema)
