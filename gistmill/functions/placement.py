"""Deterministic split and shard assignment.

Both are computed by hashing the row's own values, so they are independent of row order,
parallelism, task retries and other rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.settings import DEFAULTS

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

# Total bucket count and the first val and test buckets, giving a 90/5/5 split.
N_BUCKETS = 10_000
FIRST_VAL_BUCKET = 9_000
FIRST_TEST_BUCKET = 9_500


def assign_split_bucket(article_id: Column, seed: int = DEFAULTS.seed) -> Column:
    """Hash an id to a bucket, using MD5 so that other tools can reproduce the assignment."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), article_id))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % N_BUCKETS).cast(
        "int"
    )


def bucket_to_split(bucket: Column) -> Column:
    """Map a bucket to its split name. Null input returns null."""
    return (
        F.when(bucket < FIRST_VAL_BUCKET, TRAIN)
        .when(bucket < FIRST_TEST_BUCKET, VAL)
        .when(bucket.isNotNull(), TEST)
    )


def assign_split(article_id: Column, seed: int = DEFAULTS.seed) -> Column:
    """Assign a split by id, so duplicate articles share a split. A null id returns null."""
    return bucket_to_split(assign_split_bucket(article_id, seed))


def assign_shard(row_key: Column, n_shards: int) -> Column:
    """Assign a zero-based shard number. A unique row key avoids skew from duplicate ids."""
    return F.pmod(F.xxhash64(row_key), F.lit(n_shards)).cast("int")
