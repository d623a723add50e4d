"""Reports on how extraction affects a corpus. Only small per-file metrics are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.placement import SPLITS, assign_split
from gistmill.functions.sections import prose
from gistmill.functions.text import non_whitespace_length, word_count
from gistmill.operators.articles import validate_articles
from gistmill.settings import DEFAULTS, Settings
from gistmill.sources.article_xml import text_by_tag

# Reject reasons that can still apply to a file with both an id and an abstract.
_BODY_REJECT_REASONS = ("no_body", "empty_body")


def corpus_yield(
    files: DataFrame, group_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the files that pass each stage and the valid files in each split, per `group_col`."""
    reason = F.col("reject_reason")
    is_valid = reason.isNull()
    outcomes = validate_articles(files.select(group_col, "content"), settings).select(
        group_col, reason, assign_split(F.col("pmc_id"), settings.seed).alias("split")
    )
    counts = outcomes.groupBy(group_col).agg(
        F.count("*").alias("n_files"),
        F.count_if(~reason.eqNullSafe("parse_error")).alias("n_parsed"),
        F.count("split").alias("n_with_id"),
        F.count_if(is_valid | reason.isin(*_BODY_REJECT_REASONS)).alias(
            "n_with_abstract"
        ),
        F.count_if(is_valid).alias("n_kept"),
        *(
            F.count_if(is_valid & (F.col("split") == split)).alias(f"n_{split}")
            for split in SPLITS
        ),
    )
    return counts.withColumn("kept_share", F.col("n_kept") / F.col("n_files"))


def markup_text_loss(files: DataFrame) -> DataFrame:
    """Count total characters and characters lost in extraction, per `part` and `tag`.

    Text is lost if it is in no section's fragments, e.g. italics, table cells and bare paragraphs.
    Whitespace is not counted, and downstream cleaning and length filters do not count as loss.
    """
    lengths = text_by_tag(files.select("content")).select(
        "part",
        "tag",
        F.inline(
            F.array(
                F.struct(
                    non_whitespace_length(F.col("kept_text")).alias("kept"),
                    non_whitespace_length(F.col("lost_text")).alias("lost"),
                )
            )
        ),
    )
    n_chars = F.col("kept") + F.col("lost")
    totals = lengths.groupBy("part", "tag").agg(
        F.count_if(n_chars > 0).alias("n_files"),
        F.sum(n_chars).alias("n_chars"),
        F.sum("lost").alias("n_lost_chars"),
    )
    loss_ratio = F.col("n_lost_chars") / F.col("n_chars")
    return totals.filter(F.col("n_files") > 0).withColumn("lost_share", loss_ratio)


def section_threshold_sweep(
    files: DataFrame, thresholds: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the dataset size for each `min_words` threshold on body section length.

    The corpus is scanned once. Every threshold produces a row, even if no section meets it.
    """
    reason = F.col("reject_reason")
    word_counts = F.transform(
        "body_sections", lambda section: word_count(prose(section))
    )
    # Sort sections longest first, so the first row alone determines whether an article qualifies.
    longest_first = F.posexplode(F.sort_array(word_counts, asc=False)).alias(
        "place", "n_words"
    )
    sections = (
        validate_articles(files.select("content"), settings)
        .filter(
            F.coalesce(reason, F.lit(_BODY_REJECT_REASONS[0])).isin(
                *_BODY_REJECT_REASONS
            )
        )
        .select(longest_first)
    )

    def agg_totals(min_words: int) -> Column:
        meets_threshold = F.col("n_words") >= min_words
        return F.struct(
            F.lit(min_words).alias("min_words"),
            F.count_if(meets_threshold & (F.col("place") == 0)).alias("n_articles"),
            F.count_if(meets_threshold).alias("n_sections"),
            F.coalesce(
                F.sum(F.when(meets_threshold, F.col("n_words"))), F.lit(0)
            ).alias("n_words"),
        )

    return sections.agg(F.array(*map(agg_totals, thresholds)).alias("rows")).select(
        F.inline("rows")
    )


def find_duplicate_article_ids(
    articles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ids shared by multiple complete articles and count their distinct text versions.

    `articles` must also have `path`, `journal` and `modified_at`. Texts are compared by SHA-256
    digest to avoid shuffling them. `latest_path` is the newest file; ties go to the lowest path.
    """
    # XML cannot contain NUL, so it is a safe delimiter between the two texts.
    digest = F.unhex(F.sha2(F.concat_ws("\0", "abstract", "full_text"), 256))
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("modified_at").cast(
        "timestamp_ntz"
    )
    files = articles.select(
        "pmc_id", "journal", "path", digest.alias("version"), age.alias("age")
    )
    id_stats = files.groupBy("pmc_id").agg(
        F.count("*").alias("n_files"),
        F.count_distinct("version").alias("n_versions"),
        F.count_distinct("journal").alias("n_journals"),
        F.min(F.struct("age", "path"))["path"].alias("latest_path"),
    )
    split = assign_split(F.col("pmc_id"), settings.seed).alias("split")
    return id_stats.filter(F.col("n_files") > 1).select(
        "pmc_id", split, *id_stats.columns[1:]
    )
