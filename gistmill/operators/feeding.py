"""Determine the order in which dataset records are read during training.

Positions are computed from per-file record counts, which avoids sorting the texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.operators.numbering import with_offsets
from gistmill.sources.shards import Shards


def read_ordered_examples(shards: Shards) -> DataFrame:
    """Return each record with a zero-based `position`, assigned by path and then record index.

    Paths sort lexicographically, so `train-10.bin` comes before `train-2.bin`.
    """
    files = with_offsets(
        _get_non_empty_files(shards), ["path"], F.col("n_records"), "first_position"
    )
    records = shards.examples(files.select("path", "first_position"))
    position = (F.col("first_position") + F.col("record_idx")).alias("position")
    return records.select("path", "record_idx", position, "article", "abstract")


def shuffle_epochs(shards: Shards, epochs: int, seed: int) -> DataFrame:
    """Return each record once per `epoch`, with a zero-based `position` continuing across epochs.

    Each epoch has its own pseudo-random file order, determined by the seed and the paths.
    A file's records stay contiguous and in order, and it is decoded only once for all epochs.
    """
    if epochs < 1:
        raise ValueError(f"epochs must be at least 1, not {epochs}")
    file_epochs = (
        _get_non_empty_files(shards)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("draw", F.xxhash64(F.lit(seed).cast("bigint"), "epoch", "path"))
    )
    file_epochs = with_offsets(
        file_epochs, ["epoch", "draw", "path"], F.col("n_records"), "first_position"
    )
    offsets_by_file = file_epochs.groupBy("path").agg(
        F.collect_list(F.struct("epoch", "first_position")).alias("visits")
    )
    records = shards.examples(offsets_by_file).select("*", F.inline("visits"))
    position = (F.col("first_position") + F.col("record_idx")).alias("position")
    return records.select(
        "epoch", "path", "record_idx", position, "article", "abstract"
    )


def _get_non_empty_files(shards: Shards) -> DataFrame:
    return shards.audit().filter(F.col("n_records") > 0).select("path", "n_records")
