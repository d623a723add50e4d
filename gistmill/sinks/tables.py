"""Write a DataFrame to one or more folders in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from gistmill.storage.location import Location
from gistmill.storage.publishing import commit_folder, is_complete, scratch_folder


def write_folder(df: DataFrame, target: Location, file_format: str = "parquet") -> None:
    """Write `df` to the `target` folder, unless a previous attempt already committed it."""
    if not is_complete(target):
        with scratch_folder(target.parent) as scratch:
            df.write.save((scratch / "rows").uri, file_format)
            commit_folder(scratch / "rows", target)


def write_partitioned(
    df: DataFrame,
    partition_key: Column,
    targets: Mapping[str, Location],
    file_format: str = "parquet",
) -> None:
    """Write each row to the folder in `targets` for its `partition_key`, evaluating `df` once.

    Every target is created, even if its partition is empty. Targets committed by a previous
    attempt are not overwritten.
    """
    if all(map(is_complete, targets.values())):
        return
    with scratch_folder(next(iter(targets.values())).parent) as scratch:
        keyed_df = df.withColumn("route", partition_key)
        keyed_df.write.partitionBy("route").save((scratch / "rows").uri, file_format)
        for partition_value, target in targets.items():
            commit_folder(scratch / "rows" / f"route={partition_value}", target)
