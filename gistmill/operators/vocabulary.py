"""Count tokens, build a frequency-ranked vocabulary, and apply or evaluate it.

Counts are partially aggregated before the shuffle, so even the most frequent token sends only one
row per map task to its reducer. Ties are always broken by token, in code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gistmill.functions.expressions import value_counts
from gistmill.functions.markers import BOUNDARY_MARKERS
from gistmill.functions.placement import SPLITS, TRAIN
from gistmill.functions.text import extract_tokens, words
from gistmill.operators.joins import anti_join, lookup_join
from gistmill.settings import DEFAULTS
from gistmill.storage.workspace import materialize

# The text columns of tokenized articles and of examples.
PROCESSED_TEXTS = ("processed_abstract", "processed_full_text")
EXAMPLE_TEXTS = ("abstract", "article")

# Up to this many tokens, a direct orderBy + limit is the cheapest top-k.
MAX_DIRECT_TOP_K = 1000


def article_tokens(
    articles: DataFrame, text_cols: Sequence[str] = PROCESSED_TEXTS
) -> DataFrame:
    """Explode `text_cols` into one row per `token`, with `token_idx` continuing across columns."""
    key_cols = [name for name in articles.columns if name not in text_cols]
    return articles.select(
        *key_cols, F.posexplode(extract_tokens(*text_cols)).alias("token_idx", "token")
    )


def term_counts(
    articles: DataFrame, text_cols: Sequence[str] = PROCESSED_TEXTS
) -> DataFrame:
    """Return one row per distinct `token`, with its total occurrences as `term_count`."""
    return count_tokens(articles, extract_tokens(*text_cols))


def count_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    """Compute the `term_count` of each distinct `token` in an array column."""
    occurrences = df.select(F.explode(tokens).alias("token"))
    return occurrences.groupBy("token").agg(F.count("*").alias("term_count"))


def term_and_article_counts(
    articles: DataFrame,
    text_cols: Sequence[str] = PROCESSED_TEXTS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each token's `term_count` and document frequency (`n_articles`) per group.

    Tokens are sorted within each article's row and only the last of each run counts towards
    `n_articles`, which avoids shuffling (article, token) pairs.
    """
    sorted_tokens = articles.select(
        *group_cols, F.sort_array(extract_tokens(*text_cols)).alias("token")
    )
    next_tokens = F.slice("token", 2, F.size("token")).alias("successor")
    occurrences = sorted_tokens.select(
        *group_cols, F.inline(F.arrays_zip("token", next_tokens))
    )
    return occurrences.groupBy(*group_cols, "token").agg(
        F.count("*").alias("term_count"),
        F.count_if(~F.equal_null("token", "successor")).alias("n_articles"),
    )


def top_terms(counts: DataFrame, size: int = DEFAULTS.vocabulary_size) -> DataFrame:
    """Return the top `size` rows of `counts` by `term_count`, with a zero-based `term_rank`."""
    return _top_k_by_frequency(counts, size).withColumn("term_rank", _frequency_rank())


def build_vocabulary(
    counts: DataFrame, size: int = DEFAULTS.vocabulary_size
) -> DataFrame:
    """Take the top `size` tokens, then drop boundary markers and assign a zero-based `token_id`.

    Boundary markers count towards `size`. Title markers are kept, and no padding or unknown-word
    token is added.
    """
    return without_boundary_markers(_top_k_by_frequency(counts, size)).withColumn(
        "token_id", _frequency_rank()
    )


def without_boundary_markers(df: DataFrame) -> DataFrame:
    """Drop rows whose `token` is a boundary marker, since those cannot be vocabulary entries."""
    return df.filter(~F.col("token").isin(*BOUNDARY_MARKERS))


def count_vectors(
    articles: DataFrame,
    vocabulary: DataFrame,
    key_col: str,
    text_cols: Sequence[str] = PROCESSED_TEXTS,
) -> DataFrame:
    """Return sparse in-vocabulary counts per article as `key_col`, `token_id` and `term_count`."""
    counts = articles.select(
        key_col,
        F.inline(value_counts(extract_tokens(*text_cols))).alias("token", "count"),
    )
    in_vocab_counts = lookup_join(
        counts, vocabulary.select("token", "token_id"), "token", spread_by=key_col
    )
    return in_vocab_counts.select(
        key_col, "token_id", F.col("count").cast("bigint").alias("term_count")
    )


def load_vocabulary(lines: DataFrame) -> DataFrame:
    """Parse rows of `line_no` and `vocab_line` into `token`, `token_id` and a `status`.

    A line is `malformed` unless it has a token and an ID of up to nine digits. It is
    `repeated_token` or `repeated_id` if that field duplicates an earlier well-formed line's, and
    `ok` otherwise.
    """
    fields = F.col("fields")
    is_well_formed = (F.array_size(fields) == 2) & F.get(fields, 1).rlike(
        r"\A[0-9]{1,9}\z"
    )
    parsed_df = lines.select(
        "line_no", words(F.col("vocab_line")).alias("fields")
    ).select(
        "line_no",
        F.when(is_well_formed, F.get(fields, 0)).alias("token"),
        F.when(is_well_formed, F.get(fields, 1).try_cast("int")).alias("token_id"),
    )

    def get_first_occurrences(column: str) -> DataFrame:
        # These are joined back on line number so that heavily duplicated values cannot cause skew.
        first_lines = parsed_df.groupBy(column).agg(F.min("line_no").alias("line_no"))
        return first_lines.select("line_no", F.lit(True).alias(f"first_{column}"))

    status = (
        F.when(F.col("token").isNull(), "malformed")
        .when(F.col("first_token").isNull(), "repeated_token")
        .when(F.col("first_token_id").isNull(), "repeated_id")
        .otherwise("ok")
    )
    return (
        parsed_df.join(get_first_occurrences("token"), "line_no", "left")
        .join(get_first_occurrences("token_id"), "line_no", "left")
        .select("line_no", "token", "token_id", status.alias("status"))
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return `token` and `token_id`, both unique, for the valid rows from `load_vocabulary`."""
    return entries.filter(F.col("status") == "ok").select("token", "token_id")


def compare_vocabularies(
    old_vocab: DataFrame, counts: DataFrame, size: int = DEFAULTS.vocabulary_size
) -> DataFrame:
    """Diff `old_vocab` against a new vocabulary built from `counts`.

    Returns one row per token in either, with `old_id`, `new_id`, `term_count` (even for tokens
    below the cutoff) and a `change` of `added`, `dropped`, `same` or `moved`.
    """
    old_id, new_id = F.col("old_id"), F.col("new_id")
    old_vocab = old_vocab.select("token", F.col("token_id").alias("old_id"))
    new_vocab = build_vocabulary(counts, size).withColumnRenamed("token_id", "new_id")
    combined_df = old_vocab.join(counts, "token", "left").unionByName(
        new_vocab, allowMissingColumns=True
    )
    merged_df = combined_df.groupBy("token").agg(
        F.max(old_id).alias("old_id"),
        F.max(new_id).alias("new_id"),
        F.coalesce(F.max("term_count"), F.lit(0)).alias("term_count"),
    )
    change = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "dropped")
        .when(old_id == new_id, "same")
        .otherwise("moved")
    )
    return merged_df.withColumn("change", change)


def vocabulary_coverage(
    articles: DataFrame,
    vocab_sizes: Sequence[int],
    text_cols: Sequence[str] = PROCESSED_TEXTS,
) -> DataFrame:
    """Compute out-of-vocabulary counts and rates per `split` and vocabulary size (`cut_size`).

    The text is scanned once: one row holds a token's counts for all three splits, and every
    vocabulary is a prefix of the largest one's ranking. Boundary markers are excluded.
    """
    split_no = F.array_position(F.lit(list(SPLITS)), F.col("split")).alias("split_no")
    indexed_df = articles.select(split_no, *text_cols).filter(F.col("split_no") > 0)
    counts = (
        indexed_df.select(
            "split_no", F.explode(extract_tokens(*text_cols)).alias("token")
        )
        .groupBy("token")
        .agg(
            *(
                F.count_if(F.col("split_no") == n).alias(s)
                for n, s in enumerate(SPLITS, 1)
            )
        )
    )
    counts = materialize(counts, "split-counts")
    train_counts = counts.filter(F.col(TRAIN) > 0).withColumn(
        "term_count", F.col(TRAIN)
    )
    ranked_terms = top_terms(train_counts, max(vocab_sizes))
    split_sums = [F.sum(split).alias(split) for split in SPLITS]
    cutoffs = F.explode(F.lit(sorted(set(vocab_sizes)))).alias("cut_size")

    totals = without_boundary_markers(counts).agg(*split_sums).select(cutoffs, *SPLITS)
    in_vocab_totals = (
        without_boundary_markers(ranked_terms)
        .select(cutoffs, "term_rank", *SPLITS)
        .filter(F.col("term_rank") < F.col("cut_size"))
        .groupBy("cut_size")
        .agg(F.count("*").alias("n_entries"), *split_sums)
    )
    n_unknown = F.col("n_tokens") - F.coalesce("n_known", F.lit(0))
    return (
        totals.unpivot("cut_size", list(SPLITS), "split", "n_tokens")
        .filter(F.col("n_tokens") > 0)
        .join(
            in_vocab_totals.unpivot(
                ["cut_size", "n_entries"], list(SPLITS), "split", "n_known"
            ),
            ["cut_size", "split"],
            "left",
        )
        .select(
            "cut_size",
            "split",
            F.coalesce("n_entries", F.lit(0)).cast("int").alias("n_entries"),
            "n_tokens",
            n_unknown.alias("n_unknown"),
            (n_unknown / F.col("n_tokens")).alias("unknown_share"),
        )
    )


def top_oov_terms(
    articles: DataFrame,
    vocabulary: DataFrame,
    group_col: str,
    size: int = 20,
    text_cols: Sequence[str] = PROCESSED_TEXTS,
) -> DataFrame:
    """Return the `size` most frequent out-of-vocabulary tokens per `group_col` value."""
    vocab_tokens = materialize(vocabulary.select("token"), "known-tokens")
    counts = term_and_article_counts(articles, text_cols, [group_col])
    oov_counts = anti_join(without_boundary_markers(counts), vocab_tokens)
    # Spark applies a row_number filter per task before the shuffle, so large groups cause no skew.
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*_frequency_order())
    )
    top_k_df = oov_counts.withColumn("place", rank).filter(F.col("place") <= size)
    return top_k_df.select(*counts.columns, (F.col("place") - 1).alias("term_rank"))


def _top_k_by_frequency(counts: DataFrame, size: int) -> DataFrame:
    """Return the top `size` rows of `counts` in descending frequency order.

    A direct top-k sends `size` rows from every partition to a single task. For a large `size`, the
    cutoff count is first derived from a histogram, so rarer tokens are filtered out per partition.
    """
    if size <= MAX_DIRECT_TOP_K:
        return counts.orderBy(*_frequency_order()).limit(size)
    histogram = counts.groupBy("term_count").agg(F.count("*").alias("n_tokens"))
    count_desc = F.desc("term_count")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy(count_desc))
    cutoff_count = (
        histogram.orderBy(count_desc)
        .limit(size)
        .withColumn("n_ahead", cumulative_tokens - F.col("n_tokens"))
        .filter(F.col("n_ahead") < size)
        .agg(F.min("term_count"))
    )
    candidates = counts.filter(F.col("term_count") >= cutoff_count.scalar())
    return candidates.orderBy(*_frequency_order()).limit(size)


def _frequency_order() -> list[Column]:
    return [F.desc("term_count"), F.asc("token")]


def _frequency_rank() -> Column:
    """Return the zero-based rank. This runs in a single partition, so use it on bounded input."""
    return F.row_number().over(Window.orderBy(*_frequency_order())) - 1
