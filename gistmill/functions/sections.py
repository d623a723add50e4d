"""Clean, filter and render the section outlines from `gistmill.sources.article_xml`.

Sections are stored as arrays in each article's row, so assembling the text requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.expressions import let
from gistmill.functions.markers import (
    CLOSE_SECTION,
    CLOSE_SENTENCE,
    CLOSE_TITLE,
    OPEN_SECTION,
    OPEN_SENTENCE,
    OPEN_TITLE,
    wrap,
    wrap_each,
)
from gistmill.functions.sentences import sentences
from gistmill.functions.text import (
    WHITE_SPACE,
    remove_space_before_punctuation,
    collapse_spaces,
    has_min_words,
)
from gistmill.settings import DEFAULTS, Settings

MIN_FRAGMENT_CHARS = 2

# Bracket pairs that enclose citations, in the order they are stripped.
CITATION_BRACKETS = ("()", "[]")


def extract_fragments(section: Column) -> Column:
    """Return the section items with non-null text, in document order."""
    return F.filter(section["items"], lambda item: item["text"].isNotNull())


def clean_fragment(text: Column) -> Column:
    """Strip leading and trailing brackets left over from citation removal.

    Return null for fragments that are too short, such as a lone period or comma after a citation.
    """

    def strip_brackets(fragment: Column) -> Column:
        for opening, closing in CITATION_BRACKETS:
            fragment = F.ltrim(F.rtrim(fragment, F.lit(opening)), F.lit(closing))
        return fragment

    return let(
        F.rtrim(text, F.lit(WHITE_SPACE)),
        lambda trimmed: F.when(
            F.length(trimmed) >= MIN_FRAGMENT_CHARS, strip_brackets(trimmed)
        ),
    )


def prose(section: Column) -> Column:
    """Join a section's cleaned fragments and mark titles. Matches `render` except for spacing."""
    return F.array_join(F.transform(section["items"], _render_fragment), " ")


def render(section: Column) -> Column:
    """Render a section as a single string whose spacing reflects its nesting.

    Each retained fragment and each node other than a title or paragraph adds one space, and an
    extra space separates siblings. In document order, an item follows a sibling if and only if the
    previous item belongs to a different node of equal or greater depth, so the flattened outline
    is sufficient.
    """

    def clean_item(item: Column) -> Column:
        text = F.when(item["text"].isNull(), "").otherwise(_render_fragment(item))
        return item.withField("text", text)

    def join_items(items: Column) -> Column:
        def prepend_separator(item: Column, index: Column) -> Column:
            prev = F.get(items, index - 1)
            follows_sibling = (prev["node"] != item["node"]) & (
                prev["depth"] >= item["depth"]
            )
            return F.concat(F.when(follows_sibling, "  ").otherwise(" "), item["text"])

        return F.array_join(F.transform(items, prepend_separator), "")

    items = F.transform(section["items"], clean_item)
    return let(F.filter(items, lambda item: item["text"].isNotNull()), join_items)


def has_abstract_section(sections: Column, settings: Settings = DEFAULTS) -> Column:
    """Check whether any abstract section meets the minimum length. Short-circuits on a match."""
    return F.exists(
        sections, lambda section: meets_abstract_min_length(render(section), settings)
    )


def has_body_section(sections: Column, settings: Settings = DEFAULTS) -> Column:
    """Check whether any body section meets the minimum length. Short-circuits on a match."""
    return F.exists(
        sections, lambda section: meets_body_min_length(prose(section), settings)
    )


def meets_abstract_min_length(
    rendered: Column, settings: Settings = DEFAULTS
) -> Column:
    """Check whether a rendered section has at least `min_abstract_chars` characters."""
    return F.length(rendered) >= settings.min_abstract_chars


def meets_body_min_length(rendered: Column, settings: Settings = DEFAULTS) -> Column:
    """Check whether a rendered section has at least `min_body_words` words."""
    return has_min_words(rendered, settings.min_body_words)


def extract_abstract_sentences(
    sections: Column, settings: Settings = DEFAULTS
) -> Column:
    """Return an array of sentences for each abstract section that meets the minimum length."""
    rendered = F.transform(sections, render)
    valid_texts = F.filter(
        rendered, lambda text: meets_abstract_min_length(text, settings)
    )
    return F.transform(
        valid_texts,
        lambda text: sentences(collapse_spaces(text), settings.abbreviations),
    )


def extract_body_texts(sections: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the text of each body section that meets the minimum length."""
    return F.filter(
        F.transform(sections, prose), lambda text: meets_body_min_length(text, settings)
    )


def mark_abstract(sentences_by_section: Column) -> Column:
    """Format `extract_abstract_sentences` output as `<sec><s>One. </s> <s>Two. </s></sec>`.

    Return null if there are no sections.
    """

    def mark_sentences(section: Column) -> Column:
        marked = wrap_each(OPEN_SENTENCE, section, f" {CLOSE_SENTENCE}")
        return F.when(F.size(section) > 0, marked).otherwise("")

    return let(
        F.transform(sentences_by_section, mark_sentences),
        lambda sections: F.when(
            F.size(sections) > 0, wrap_each(OPEN_SECTION, sections, CLOSE_SECTION)
        ),
    )


def mark_body(texts: Column) -> Column:
    """Format `extract_body_texts` output as `<sec> One. </sec> <sec> Two. </sec>`.

    Return null if there are no sections.
    """
    prefix = f"{OPEN_SECTION} "
    suffix = f" {CLOSE_SECTION}"
    marked = let(
        texts,
        lambda sections: F.when(
            F.size(sections) > 0, wrap_each(prefix, sections, suffix)
        ),
    )
    return remove_space_before_punctuation(collapse_spaces(marked))


def _render_fragment(item: Column) -> Column:
    cleaned = clean_fragment(item["text"])
    return F.when(
        item["kind"] == "title", wrap(OPEN_TITLE, cleaned, CLOSE_TITLE)
    ).otherwise(cleaned)
