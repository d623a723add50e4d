"""Expose a learned lookup table of any size to column expressions as a map column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join

# Spark map lookups are linear scans, so only tables up to this many rows are attached in full.
MAX_SHARED_ENTRIES = 1000


def with_lookup_map(
    df: DataFrame, name: str, lookup_keys: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add a map column `name` with at least the `lookup_df` entries matching each row's keys.

    `lookup_keys` is an array column. `lookup_df` has a unique key column and a value column, and
    should be cheap to scan. A small lookup is attached in full to every row without shuffling `df`.
    Otherwise the requested keys are joined to the lookup and the matches are joined back to `df`.
    """
    lookup_df = lookup_df.toDF("key", "value")
    map_agg = F.map_from_entries(F.collect_set(F.struct("key", "value")))
    if lookup_df.count() <= MAX_SHARED_ENTRIES:
        return df.withColumn(name, lookup_df.agg(map_agg).scalar())

    hashed_df = df.withColumns(
        {"_asked": F.xxhash64(lookup_keys), "_row": F.xxhash64(*df.columns)}
    )
    keys_df = hashed_df.select(
        "_asked", F.explode(F.array_distinct(lookup_keys)).alias("key")
    )
    maps_df = (
        lookup_join(keys_df, lookup_df, "key", "_asked")
        .groupBy("_asked")
        .agg(map_agg.alias(name))
    )
    return lookup_join(hashed_df, maps_df, "_asked", "_row", "left").select(
        *df.columns, name
    )
