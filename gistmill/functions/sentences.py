"""Rule-based sentence boundary detection.

A word ends a sentence if it ends in a period, exclamation mark or question mark, optionally
followed by closing quotes and brackets. Periods in ellipses, initials and known abbreviations are
ignored. The rule does not depend on the next word, so it also works on lowercased text.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.text import SPACES
from gistmill.settings import ABBREVIATIONS

# Regex for the quotes and brackets that may follow sentence-ending punctuation.
CLOSING_PUNCTUATION = r"""["')\]}”’]*+"""

# An abbreviation begins a word or follows an opening bracket, a quote or a marker.
_WORD_START = rf"""(?<![^{SPACES}(\[{{">])"""

# Matches any letter. Java's lookbehind steps by code point instead of UTF-16 code unit only if the
# pattern contains a character outside the Basic Multilingual Plane.
_LETTER = "[\\p{L}\N{MATHEMATICAL BOLD CAPITAL A}]"


def full_stop_guard(abbreviations: Sequence[str]) -> str:
    """Build lookbehinds asserting that the immediately preceding period can end a sentence."""
    stems = [_LETTER]
    # Java tries every lookbehind alternative at every length, so use one lookbehind per length.
    for _, length_group in groupby(sorted(abbreviations, key=len), key=len):
        stems.append("|".join(map(_case_insensitive_regex, length_group)))
    lookbehinds = "".join(rf"(?<!{_WORD_START}(?:{stem})\.)" for stem in stems)
    return rf"(?<!\.\.\.){lookbehinds}"


def ends_sentence(word: Column, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """Check whether a single word ends a sentence."""
    return word.rlike(rf"{_sentence_end_regex(abbreviations)}\z")


def sentences(text: Column, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """Split text with collapsed whitespace into sentences. Empty text returns an empty array."""
    sentence_lines = F.regexp_replace(
        text, f"({_sentence_end_regex(abbreviations)}) ", "$1\n"
    )
    return F.array_remove(F.split(sentence_lines, "\n"), "")


def final_stem(sentence: Column) -> Column:
    """Extract the lowercased candidate abbreviation before the sentence's final period.

    Return an empty string if the sentence does not end in a period.
    """
    last_word = F.substring_index(sentence, " ", -1)
    return F.lower(
        F.regexp_extract(
            last_word, rf"""{_WORD_START}([^(\[{{">]*)\.{CLOSING_PUNCTUATION}\z""", 1
        )
    )


def _sentence_end_regex(abbreviations: Sequence[str]) -> str:
    return f"[.!?]{full_stop_guard(abbreviations)}{CLOSING_PUNCTUATION}"


def _case_insensitive_regex(word: str) -> str:
    return f"(?{'i' if word.isascii() else 'iu'}:{re.escape(word)})"
