"""Write a dataset's file list, ID lists and vocabulary as UTF-8 text, one entry per line."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions.identifiers import id_line
from gistmill.functions.placement import SPLITS
from gistmill.functions.text import is_single_line
from gistmill.sinks.tables import write_folder, write_partitioned
from gistmill.sources.listings import id_list_name, read_lines
from gistmill.storage.location import Location
from gistmill.storage.publishing import scratch_folder

log = logging.getLogger(__name__)

# Output paths relative to the dataset root.
FILE_LIST, VOCABULARY = "filelist", "vocab"


def write_file_list(files: DataFrame, dataset: Location) -> None:
    """Write each single-line `path` to the `filelist` folder."""
    paths = files.select("path").filter(is_single_line(F.col("path")))
    write_folder(paths, dataset / FILE_LIST, "text")


def write_id_lists(articles: DataFrame, dataset: Location, subfolder: str = "") -> None:
    """Write a line for each row's `pmc_id` to the folder for its `split`, such as `val_ids`.

    Null and multiline IDs are skipped. To build a list incrementally, write each batch to its
    own `subfolder`.
    """
    valid_df = articles.filter(is_single_line(F.col("pmc_id")))
    lines = valid_df.select(
        id_line(F.col("pmc_id")).alias("line"), F.col("split").alias("route")
    )
    targets = {split: dataset / id_list_name(split) / subfolder for split in SPLITS}
    # IDs are a tiny fraction of each task's input, so rebalance to avoid many small files.
    write_partitioned(lines.hint("rebalance", "route"), F.col("route"), targets, "text")


def with_vocabulary_lines(vocabulary: DataFrame) -> DataFrame:
    """Add a `vocab_line` column with the token and its ID (not its count), separated by a space."""
    return vocabulary.withColumn("vocab_line", F.concat_ws(" ", "token", "token_id"))


def write_vocabulary(vocabulary: DataFrame, dataset: Location) -> int:
    """Write the `vocab` file sorted by `token_id` and return the number of entries.

    Uses a single task because trainers load one file and the vocabulary size limit keeps it small.
    """
    sorted_df = (
        with_vocabulary_lines(vocabulary).coalesce(1).sortWithinPartitions("token_id")
    )
    with scratch_folder(dataset) as scratch:
        parts_folder = scratch / "parts"
        writer = sorted_df.select("vocab_line").write.option("maxRecordsPerFile", 0)
        writer.text(parts_folder.uri, compression="none")
        [part_file] = [
            name for name in parts_folder.names() if name.startswith("part-")
        ]
        (parts_folder / part_file).move_to(dataset / VOCABULARY)
    n_entries = read_lines(vocabulary.sparkSession, dataset / VOCABULARY).count()
    log.info("The vocabulary has %d entries", n_entries)
    return n_entries
