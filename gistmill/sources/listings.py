"""Read a dataset's line-based text files: manifests, ID lists and vocabularies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.functions.placement import SPLITS
from gistmill.operators.numbering import with_offsets
from gistmill.storage.location import Address, resolve_location


def id_list_name(split: str) -> str:
    """Return the name of a split's ID list within a dataset."""
    return f"{split}_ids"


def read_lines(
    spark: SparkSession, address: Address, col_name: str = "line"
) -> DataFrame:
    """Read the lines of a UTF-8 text file, or of all files in a folder, splitting only on LF."""
    uri = resolve_location(address).literal_uri
    return spark.read.text(uri, lineSep="\n", recursiveFileLookup=True).toDF(col_name)


def read_numbered_lines(
    spark: SparkSession, address: Address, col_name: str = "line"
) -> DataFrame:
    """Like `read_lines`, but add a 1-based `line_no` that continues across files in name order."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = read_lines(spark, address, col_name).withColumn("place", sort_key)
    numbered_df = with_offsets(lines_df, ["place"], F.lit(1), "n_before")
    return numbered_df.select((F.col("n_before") + 1).alias("line_no"), col_name)


def read_manifest(spark: SparkSession, address: Address, root: Address) -> DataFrame:
    """Read a manifest as `line_no` and `path`, stripping the `root` prefix where present."""
    prefix = f"{resolve_location(root).path.removesuffix('/')}/"
    path = F.col("path")
    relative = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))
    return read_numbered_lines(spark, address, "path").withColumn(
        "path", relative.otherwise(path)
    )


def read_id_lists(spark: SparkSession, folder: Address) -> DataFrame:
    """Read a dataset's three ID lists as `split` and `id_line`, one row per line.

    Each list may be a folder, such as `val_ids`, or a single file, such as `val_ids.txt`.
    """
    folder = resolve_location(folder)

    def read_split(split: str) -> DataFrame:
        location = folder / id_list_name(split)
        if not location.exists():
            location = folder / f"{id_list_name(split)}.txt"
        return read_lines(spark, location, "id_line").select(
            F.lit(split).alias("split"), "id_line"
        )

    return reduce(DataFrame.union, map(read_split, SPLITS))
