"""Shuffle-free extraction steps that return DataFrames of sections, fragments and sentences.

They use the same expressions as `gistmill.operators.articles`, so their output reflects the
intermediate results of a build.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gistmill.functions import sections as rules
from gistmill.functions.sentences import sentences
from gistmill.functions.text import (
    remove_space_before_punctuation,
    collapse_spaces,
    word_count,
)
from gistmill.settings import DEFAULTS, Settings
from gistmill.sources.article_xml import ABSTRACT, BODY, PARTS, parse_articles


def explode_sections(
    files: DataFrame, parts: Sequence[str] = PARTS, xml_col: str = "content"
) -> DataFrame:
    """Return one row per child element of each file's first abstract and body.

    Adds `part`, `section_idx` and `section`, the struct described in `parse_articles`. Subsections
    and captions are flattened into their top-level section. Text in inline elements or directly
    under the section element is dropped.
    """
    key_cols = [name for name in files.columns if name != xml_col]
    sections_by_part = F.array(
        *(
            F.struct(
                F.lit(part).alias("part"), F.col(f"{part}_sections").alias("sections")
            )
            for part in parts
        )
    )
    parts_df = parse_articles(files, xml_col, parts).select(
        *key_cols, F.inline(sections_by_part)
    )
    return parts_df.select(
        *key_cols, "part", F.posexplode("sections").alias("section_idx", "section")
    )


def describe_sections(sections: DataFrame) -> DataFrame:
    """Replace `section` with its `tag`, `n_fragments` and uncleaned `raw_text`."""
    section = F.col("section")
    columns = {
        "tag": section["tag"],
        "n_fragments": F.size(rules.extract_fragments(section)),
        "raw_text": F.array_join(section["items"]["text"], ""),
    }
    return sections.withColumns(columns).drop("section")


def strip_citation_residue(sections: DataFrame) -> DataFrame:
    """Return `fragment_idx`, `kind` and `clean_text` for each fragment retained after cleaning."""
    key_cols = [name for name in sections.columns if name != "section"]
    cleaned_fragments = F.transform(
        rules.extract_fragments(F.col("section")),
        lambda fragment, index: F.struct(
            index.alias("fragment_idx"),
            fragment["kind"].alias("kind"),
            rules.clean_fragment(fragment["text"]).alias("clean_text"),
        ),
    )
    return sections.select(*key_cols, F.inline(cleaned_fragments)).filter(
        F.col("clean_text").isNotNull()
    )


def render_sections(sections: DataFrame) -> DataFrame:
    """Replace `section` with `rendered`, its cleaned fragments concatenated with title markers."""
    # Use a generator so the optimizer does not inline the expression into every downstream filter.
    rendered = F.explode(F.array(rules.render(F.col("section"))))
    return sections.withColumn("rendered", rendered).drop("section")


def drop_short_sections(
    rendered_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop rendered sections below the minimum length, and add `n_chars` and `n_words`."""
    text = F.col("rendered")
    meets_min_length = F.when(
        F.col("part") == ABSTRACT, rules.meets_abstract_min_length(text, settings)
    ).otherwise(rules.meets_body_min_length(text, settings))
    length_cols = {"n_chars": F.length(text), "n_words": word_count(text)}
    return rendered_df.filter(meets_min_length).withColumns(length_cols)


def normalize_spacing(rendered_df: DataFrame) -> DataFrame:
    """Add `section_text` with whitespace collapsed.

    In body sections, spaces before a period or comma are also removed.
    """
    text = collapse_spaces(F.col("rendered"))
    normalized = F.when(
        F.col("part") == BODY, remove_space_before_punctuation(text)
    ).otherwise(text)
    return rendered_df.withColumn("section_text", normalized)


def split_sentences(
    normalized_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode `section_text` into one row per sentence, with `sentence_idx` and `sentence`."""
    sentence_array = sentences(F.col("section_text"), settings.abbreviations)
    key_cols = [
        name
        for name in normalized_df.columns
        if name not in ("rendered", "section_text")
    ]
    return normalized_df.select(
        *key_cols, F.posexplode(sentence_array).alias("sentence_idx", "sentence")
    )
