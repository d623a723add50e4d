"""Join helpers with size-based broadcasting and a salted fallback for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gistmill.storage.workspace import materialize

# Session configs as (key, default): the broadcast size threshold, and the target number of
# rows per salt bucket when the join falls back to a shuffle.
BROADCAST_BYTES = ("spark.gistmill.broadcastBytes", 128 << 20)
ROWS_PER_SALT = ("spark.gistmill.rowsPerSalt", 50_000)

# Only the most frequent keys are salted; each of the others holds under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4096

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose join key appears in `keys_df`.

    `keys_df` has a single column, may contain duplicates and should be cheap to scan. It is
    broadcast if small enough, which avoids shuffling `df`.
    """
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose join key is not in `keys_df`. See `semi_join`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may be skewed on `join_key`, to a lookup table with one row per key.

    The lookup is materialized once and broadcast if small enough, which avoids shuffling `df`.
    Otherwise hot keys are salted with a hash of the `spread_by` column, and only the lookup rows
    for those keys are replicated.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)

    df = materialize(df, "joined-rows")
    required_salts = F.ceil(F.col("count") / _get_int_conf(df, *ROWS_PER_SALT))
    skewed_keys = (
        df.groupBy(F.xxhash64(join_key).alias("_hash"))
        .count()
        .filter(required_salts > 1)
    )
    hot_keys = skewed_keys.orderBy(F.desc("count"), "_hash").limit(MAX_HOT_KEYS)
    salt_counts = hot_keys.select(
        "_hash", F.least(required_salts, F.lit(MAX_SALTS)).alias("_n_salts")
    )
    salt_counts = F.broadcast(materialize(salt_counts, "hot-keys"))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            salt_counts, F.xxhash64(join_key) == F.col("_hash"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "_salt"], how).drop("_salt")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    right_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()
    return df.join(right_df, keys_df.columns, how).select(df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold.

    This triggers a full scan, so `df` should be cheap to read.
    """
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    )
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return n_bytes <= _get_int_conf(df, *BROADCAST_BYTES)


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(_FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))
