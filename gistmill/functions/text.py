"""Whitespace and word functions. All use Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.expressions import (
    transform_if_contains,
    regexp_replace_if_contains,
)

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters, for use inside a regex character class. They are listed individually because
# Java compiles single Latin-1 characters into one table lookup but tests each range separately.
SPACES = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"

# Matches text up to the next whitespace character other than a plain space. It scans printable
# ASCII in a tight loop, which is about three times as fast as searching for whitespace.
_WHITESPACE_NORMALIZATION_PATTERN = f"([ -~]*(?:[^{SPACES}][ -~]*)*+)[{SPACES}]*"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.trim(text, F.lit(WHITE_SPACE))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    # Two literal replacements collapse runs of up to four spaces, so the slower regex rarely runs.
    partly_collapsed = _replace(
        _replace(_normalize_whitespace(text), "  ", " "), "  ", " "
    )
    return F.trim(regexp_replace_if_contains(partly_collapsed, "  ", "  +", " "))


def remove_space_before_punctuation(text: Column) -> Column:
    """Remove the space before a period or comma, such as one left by citation removal."""
    text = transform_if_contains(text, " .", lambda value: _replace(value, " .", "."))
    return transform_if_contains(text, " ,", lambda value: _replace(value, " ,", ","))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words. Null input returns null."""
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    """Count the words in the text. Null input returns null."""
    return F.array_size(words(text))


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether the text has at least `min_words` words, stopping once enough are found."""
    return text.rlike(rf"\A(?:[{SPACES}]*+[^{SPACES}]++){{{min_words}}}+")


def non_whitespace_length(text: Column) -> Column:
    """Count the non-whitespace characters."""
    return F.length(F.array_join(words(text), ""))


def extract_tokens(*texts: Column | str) -> Column:
    """Concatenate tokenized texts into one array of lowercase tokens, skipping null texts."""
    return words(F.lower(F.concat_ws(" ", *texts)))


def is_single_line(text: Column) -> Column:
    """Check that the text contains no newline or carriage return."""
    return ~(text.contains("\n") | text.contains("\r"))


def _normalize_whitespace(text: Column) -> Column:
    """Convert all whitespace to plain spaces. May add trailing spaces."""
    return F.regexp_replace(text, _WHITESPACE_NORMALIZATION_PATTERN, "$1 ")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
