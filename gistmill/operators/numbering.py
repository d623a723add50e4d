"""Compute global row offsets without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.storage.workspace import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `size` over all preceding rows in `order_by` order.

    The `order_by` columns must uniquely identify each row. Rows are range-partitioned and summed
    within each partition, so only one total per partition is collected to the driver.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_size": size.cast("bigint")}
    )
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(partitioned_df, "ranges")
    totals = sorted(
        partitioned_df.groupBy("_range").agg(F.sum("_size").alias("total")).collect()
    )
    start_offsets = [0, *accumulate(row["total"] for row in totals)][:-1]
    partition_offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_range": pa.array([row["_range"] for row in totals], pa.int32()),
                "_start": pa.array(start_offsets, pa.int64()),
            }
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum("_size").over(running_window) - F.col("_size")
    joined_df = partitioned_df.join(F.broadcast(partition_offsets), "_range")
    return joined_df.select(*df.columns, offset.alias(output_col))
