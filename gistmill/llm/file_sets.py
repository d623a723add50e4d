"""File sets written directly by Spark tasks and committed through a manifest.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of
only one attempt per task to the `manifest` table, so orphaned files from failed or speculative
attempts are never listed, and no data file is ever renamed.
"""

import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.sources.tree import estimate_task_count
from gistmill.storage.location import Address, Location, resolve_location
from gistmill.storage.publishing import is_complete

MANIFEST = "manifest"


def create_file_set(address: Address) -> Location:
    """Create the folder for a new file set.

    Raises:
        FileExistsError: if the folder already contains a manifest.
    """
    folder = resolve_location(address)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder} has been written to before")
    folder.make_folder()
    return folder


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique within and across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def commit_files(manifest_df: DataFrame, folder: Location) -> None:
    """Write the manifest: one row per file, with at least its `path` and `n_bytes`."""
    manifest_df.write.parquet((folder / MANIFEST).uri)


def get_committed_manifest(folder: Location) -> Location:
    if not is_complete(folder / MANIFEST):
        raise FileNotFoundError(f"{folder} has no finished manifest")
    return folder / MANIFEST


def read_manifest(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the manifest and repartition it based on the total size of the listed files."""
    manifest_df = spark.read.parquet(get_committed_manifest(folder).literal_uri)
    return manifest_df.repartition(
        estimate_task_count(spark, manifest_df.agg(F.sum("n_bytes")).first()[0] or 0)
    )
