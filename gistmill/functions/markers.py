"""The six markers that encode an article's structure in plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.expressions import regexp_replace_if_contains

# Opening and closing markers for sections, sentences and titles.
OPEN_SECTION, CLOSE_SECTION = "<sec>", "</sec>"
OPEN_SENTENCE, CLOSE_SENTENCE = "<s>", "</s>"
OPEN_TITLE, CLOSE_TITLE = "<t>", "</t>"

# Training code consumes these four as delimiters, so they are excluded from the vocabulary.
BOUNDARY_MARKERS = (OPEN_SECTION, CLOSE_SECTION, OPEN_SENTENCE, CLOSE_SENTENCE)
MARKERS = (*BOUNDARY_MARKERS, OPEN_TITLE, CLOSE_TITLE)

# Regex for the tag name inside a marker's angle brackets.
MARKER_NAME = "/?(?:sec|s|t)"


def wrap(prefix: str, text: Column, suffix: str) -> Column:
    """Add a prefix and suffix to the text. Null input returns null."""
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def wrap_each(prefix: str, texts: Column, suffix: str) -> Column:
    """Wrap each string in a non-empty array and join the results with a single space."""
    return wrap(prefix, F.array_join(texts, f"{suffix} {prefix}"), suffix)


def restore_markers(tokenized: Column) -> Column:
    """Rejoin markers that were split into three tokens: `< /sec >` becomes `</sec>`."""
    return regexp_replace_if_contains(tokenized, " >", f"< ({MARKER_NAME}) >", "<$1>")
