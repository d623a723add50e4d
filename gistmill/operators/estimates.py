"""Estimate dataset statistics in one pass with mergeable sketches. Only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.text import extract_tokens, word_count
from gistmill.operators.marked_text import unpivot_texts
from gistmill.operators.vocabulary import PROCESSED_TEXTS

# Pre-merge sketches in groups of this many tasks, so no reducer receives one from every task.
TASKS_PER_MERGE = 256


def approx_distinct_tokens(
    articles: DataFrame,
    group_col: str,
    precision: int = 14,
    texts: Sequence[str] = PROCESSED_TEXTS,
) -> DataFrame:
    """Compute exact `n_tokens` and approximate `n_distinct` per `group_col` and overall.

    `scope` is the grouping column's name, or `corpus` for the total. The standard error is
    1.04 / sqrt(2 ** `precision`), or 0.8 percent by default.

    Sketches are stored as one row per non-empty HyperLogLog register. Unlike sketch objects, these
    stay in a codegen hash aggregate for any number of groups, and no task processes a whole group.
    """
    n_registers = 1 << precision
    digest = F.xxhash64("token")
    rank_bits = F.shiftright(digest, precision).bitwiseOR(1 << 63 - precision)
    occurrences = articles.select(
        group_col, F.explode(extract_tokens(*texts)).alias("token")
    )
    registers = occurrences.groupBy(
        group_col, digest.bitwiseAND(n_registers - 1).alias("register")
    ).agg(
        F.count("*").alias("n_tokens"),
        F.max(F.bit_count(rank_bits.bitwiseXOR(rank_bits - 1))).alias("rank"),
    )
    by_scope = registers.groupingSets(
        [[group_col, "register"], ["register"]], group_col, "register"
    ).agg(
        F.when(F.grouping(group_col) == 1, "corpus")
        .otherwise(group_col)
        .alias("scope"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("rank").alias("rank"),
    )
    estimate = _estimate_cardinality(
        n_registers, F.count("*"), F.sum(F.pow(0.5, "rank"))
    )
    return by_scope.groupBy("scope", group_col).agg(
        F.sum("n_tokens").alias("n_tokens"), estimate.alias("n_distinct")
    )


def approx_frequent_terms(
    articles: DataFrame,
    inverse_support: int = 1000,
    texts: Sequence[str] = PROCESSED_TEXTS,
) -> DataFrame:
    """Return frequent tokens (heavy hitters) with their `est_count` and the exact `total_tokens`.

    Every token with a frequency of at least 1 / `inverse_support` is reported, and none below half
    that threshold. The sketch's error is at most a quarter of the threshold regardless of row and
    merge order, so the cutoff is set at three quarters.
    """
    # The error bound is 3.5 / (number of sketch slots), and the maximum load factor is 0.75.
    max_items_tracked = 11 * inverse_support
    occurrences = articles.select(
        _merge_group(), extract_tokens(*texts).alias("tokens")
    ).select("merge_group", F.explode("tokens").alias("token"))
    sketches = occurrences.groupBy("merge_group").agg(
        F.count("*").alias("n_tokens"),
        F.expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias("sketch"),
    )
    # Use one group, not a global aggregate: Spark fails to combine zero sketches in an empty task.
    merged = sketches.groupBy(F.col("n_tokens") > 0).agg(
        F.sum("n_tokens").alias("total_tokens"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    items = merged.select(
        F.inline(estimates).alias("token", "est_count"), "total_tokens"
    )
    return items.filter(
        F.col("est_count") >= F.col("total_tokens") * (0.75 / inverse_support)
    )


def length_quantiles(
    articles: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of the token count per text, for each `split` and `part`.

    Uses a length histogram, which is exact and is merged in parallel across reducers. It is as
    small as a quantile sketch, since N tokens allow at most sqrt(2N) distinct lengths.
    """
    lengths = unpivot_texts(articles, "split").select(
        "split", "part", word_count(F.col("text")).cast("bigint").alias("n_tokens")
    )
    running_window = Window.partitionBy("split", "part").orderBy("n_tokens")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lengths.groupBy("split", "part", "n_tokens")
        .count()
        .withColumn("n_texts", F.sum("count").over(full_window))
        .withColumn("reached", F.sum("count").over(running_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(F.col("reached") * 100 >= F.col("n_texts") * F.col("percentile"))
        .groupBy("split", "part", "percentile", "n_texts")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _estimate_cardinality(
    n_registers: int, n_used: Column, harmonic_sum: Column
) -> Column:
    """Apply the HyperLogLog estimator of Ertl (2017), which needs no small-range correction."""
    empty_ratio = 1 - n_used / n_registers
    terms = (
        F.pow(empty_ratio, 2**k) * 2 ** (k - 1)
        for k in range(1, n_registers.bit_length() + 6)
    )
    denominator = n_registers * sum(terms, empty_ratio) + harmonic_sum
    return F.round(n_registers**2 / (2 * math.log(2)) / denominator).cast("bigint")


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
