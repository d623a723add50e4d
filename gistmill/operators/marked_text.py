"""Parse the structure of tokenized articles from their markers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.functions.expressions import let
from gistmill.functions.markers import (
    CLOSE_SECTION,
    CLOSE_SENTENCE,
    CLOSE_TITLE,
    MARKER_NAME,
    OPEN_SECTION,
    OPEN_SENTENCE,
    OPEN_TITLE,
    wrap,
)
from gistmill.functions.text import SPACES, collapse_spaces, word_count

# Maps each part of a tokenized article to its text column.
PART_COLUMNS = {"abstract": "processed_abstract", "body": "processed_full_text"}


def unpivot_texts(articles: DataFrame, *key_cols: str) -> DataFrame:
    """Unpivot tokenized articles into `key_cols`, `part` and `text`, dropping null texts."""
    parts = (
        F.struct(F.lit(part).alias("part"), F.col(name).alias("text"))
        for part, name in PART_COLUMNS.items()
    )
    return articles.select(*key_cols, F.inline(F.array(*parts))).filter(
        F.col("text").isNotNull()
    )


def parse_marked_sections(articles: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per section, spanning `<sec>` to the next `</sec>` with no `<sec>` between.

    The columns are `key_cols`, `part`, `section_idx`, the leading `title` (null if absent),
    `section_text` without markers, `n_words` and `n_sentences`. Unclosed sections are ignored.
    """
    exploded = F.posexplode(_extract_sections(F.col("text"))).alias(
        "section_idx", "section"
    )
    sections = _with_words(
        unpivot_texts(articles, *key_cols).select(*key_cols, "part", exploded)
    )
    return sections.select(
        *key_cols,
        "part",
        "section_idx",
        _extract_title(F.col("section")).alias("title"),
        F.concat_ws(" ", "words").alias("section_text"),
        F.size("words").alias("n_words"),
        (F.size("tokens") - F.size(F.array_remove("tokens", OPEN_SENTENCE))).alias(
            "n_sentences"
        ),
    )


def section_title_counts(articles: DataFrame) -> DataFrame:
    """Compute `n_sections`, `n_articles`, `n_journals` and `mean_words` per `part` and `title`."""

    def with_title(section: Column) -> Column:
        return F.struct(
            _extract_title(section).alias("title"), section.alias("section")
        )

    def flag_first_occurrences(sorted_sections: Column) -> Column:
        return F.transform(
            sorted_sections,
            lambda section, index: section.withField(
                "first_use",
                ~section["title"].eqNullSafe(
                    F.get(sorted_sections, index - 1)["title"]
                ),
            ),
        )

    # Flag each title's first occurrence per text to count articles without shuffling their keys.
    sorted_by_title = F.sort_array(
        F.transform(_extract_sections(F.col("text")), with_title)
    )
    sections = unpivot_texts(articles, "journal").select(
        "journal", "part", F.inline(let(sorted_by_title, flag_first_occurrences))
    )
    titled_sections = _with_words(sections.filter(F.col("title").isNotNull()))
    journal_counts = titled_sections.groupBy("part", "title", "journal").agg(
        F.count("*").alias("n_sections"),
        F.count_if("first_use").alias("n_articles"),
        F.sum(F.size("words")).alias("n_words"),
    )
    return journal_counts.groupBy("part", "title").agg(
        F.sum("n_sections").alias("n_sections"),
        F.sum("n_articles").alias("n_articles"),
        F.count("journal").alias("n_journals"),
        (F.sum("n_words") / F.sum("n_sections")).alias("mean_words"),
    )


def dataset_statistics(articles: DataFrame) -> DataFrame:
    """Compute text length statistics per `split` and `part`. Word counts exclude markers."""
    text, markers = F.col("text"), F.col("markers")
    marker_pattern = f"<(?<![^{SPACES}]<)(?i:{MARKER_NAME})>(?![^{SPACES}])"

    def count_marker(marker: str) -> Column:
        return F.size(F.filter(markers, lambda token: F.lower(token) == marker))

    text_stats = (
        unpivot_texts(articles, "split")
        .withColumn("markers", F.regexp_extract_all(text, F.lit(marker_pattern), 0))
        .select(
            "split",
            "part",
            (word_count(text) - F.size(markers)).cast("bigint").alias("n_words"),
            count_marker(OPEN_SECTION).alias("n_sections"),
            count_marker(OPEN_SENTENCE).alias("n_sentences"),
        )
    )
    return text_stats.groupBy("split", "part").agg(
        F.count("*").alias("n_texts"),
        F.sum("n_words").alias("total_words"),
        F.avg("n_words").alias("mean_words"),
        F.stddev_pop("n_words").alias("stddev_words"),
        F.max("n_words").alias("max_words"),
        F.avg("n_sections").alias("mean_sections"),
        F.avg("n_sentences").alias("mean_sentences"),
    )


def _extract_sections(text: Column) -> Column:
    """Extract the closed sections as lowercase strings, with a space before each token."""
    closing_marker = f" {CLOSE_SECTION} "
    padded = wrap(" ", F.lower(collapse_spaces(text)), " ")
    segments = F.split(padded, f"{OPEN_SECTION}(?<= {OPEN_SECTION})(?= )")
    closed_segments = F.filter(
        segments, lambda segment, index: (index > 0) & segment.contains(closing_marker)
    )
    return F.transform(
        closed_segments, lambda segment: F.substring_index(segment, closing_marker, 1)
    )


def _extract_title(section: Column) -> Column:
    title_pattern = (
        rf"\A(?: {OPEN_SENTENCE})? {OPEN_TITLE}(?= )(.*?) {CLOSE_TITLE}(?![^ ])"
    )
    return F.ltrim(F.get(F.regexp_extract_all(section, F.lit(title_pattern), 1), 0))


def _with_words(sections: DataFrame) -> DataFrame:
    """Add the `tokens` and `words` (tokens excluding markers) of each section."""
    excluded_tokens = ("", OPEN_SENTENCE, CLOSE_SENTENCE, OPEN_TITLE, CLOSE_TITLE)
    tokenized_df = sections.withColumn("tokens", F.split("section", " "))
    return tokenized_df.withColumn(
        "words", reduce(F.array_remove, excluded_tokens, F.col("tokens"))
    )
