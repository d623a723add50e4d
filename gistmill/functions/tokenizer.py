"""A word tokenizer in the Penn Treebank style."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.expressions import (
    transform_if_contains,
    regexp_replace_if_contains,
)
from gistmill.functions.markers import MARKER_NAME, restore_markers
from gistmill.functions.sentences import CLOSING_PUNCTUATION, full_stop_guard
from gistmill.functions.text import SPACES, collapse_spaces
from gistmill.settings import ABBREVIATIONS

_OPENING_QUOTE = rf'"(?<![^{SPACES}(\[{{<]")'

# A clitic suffix, which is split into a separate token unless it follows an apostrophe.
_CLITIC = r"[n'](?:(?<=[^' ]n)'t|(?<=[^' ]')(?:s|m|d|ll|re|ve|))(?![^ ])"

_MARKER_SUFFIX = f"(?<=<){MARKER_NAME}>"

_CANNOT = r"cannot(?<![^ ]cannot)(?![^ ])"


def tokenize(text: Column, abbreviations: Sequence[str] = ABBREVIATIONS) -> Column:
    """Split text into lowercase word and punctuation tokens, joined by single spaces.

    Brackets, most symbols, `--` and `...` become tokens, as do commas and colons outside numbers
    and sentence-ending periods. Double quotes become two backticks or two apostrophes, and
    contractions are split: `Don't fall 3.5% (n=1,200).` gives `do n't fall 3.5 % ( n=1,200 ) .`
    Null input returns null, and blank text returns an empty string.
    """
    return _tokenize(
        text, _punctuation_regex(_rule_based_full_stop_regex(abbreviations))
    )


def tokenize_marked(
    text: Column, abbreviations: Sequence[str] = ABBREVIATIONS
) -> Column:
    """Like `tokenize`, but preserve each marker as a single token.

    Markers are not escaped, so the literal text `a < T > b` becomes `a <t> b`.
    """
    punctuation_pattern = _punctuation_regex(
        _rule_based_full_stop_regex(abbreviations), _MARKER_SUFFIX
    )
    return restore_markers(_tokenize(text, punctuation_pattern))


def tokenize_sentence_lines(text: Column) -> Column:
    """Like `tokenize_marked`, but for text with newline-terminated sentences."""
    full_stop_pattern = rf"(?<!\.\.\.)(?={CLOSING_PUNCTUATION}\n)"
    return restore_markers(
        _tokenize(text, _punctuation_regex(full_stop_pattern, _MARKER_SUFFIX))
    )


def split_tokens(*tokenized: Column | str) -> Column:
    """Split this module's lowercase, single-spaced output. Faster than `text.extract_tokens`."""
    return F.array_remove(F.split(F.concat_ws(" ", *tokenized), " "), "")


def token_count(tokenized: Column) -> Column:
    """Count the tokens in the output of `tokenize`. Null input returns null."""
    return F.when(tokenized == "", 0).otherwise(F.array_size(F.split(tokenized, " ")))


def _rule_based_full_stop_regex(abbreviations: Sequence[str]) -> str:
    return f"(?={CLOSING_PUNCTUATION}(?![^{SPACES}])){full_stop_guard(abbreviations)}"


def _punctuation_regex(full_stop_pattern: str, *priority_patterns: str) -> str:
    """Build a regex that captures a punctuation token in group 1.

    A single period is a token only if `full_stop_pattern` matches after it. The regex starts with
    one character class, then uses lookbehinds to branch on the matched character. This is over
    twice as fast as trying each alternative at each position.
    """
    continuations = [
        *priority_patterns,
        r"(?<![-.,:])",
        r"(?<=[,:])(?![0-9])",
        r"(?<=-)-",
        r"(?<=\.)\.\.",
        rf"(?<=\.){full_stop_pattern}",
    ]
    return r"""([-.,:?!;@#$%&()\[\]{}<>"]""" + f"(?:{'|'.join(continuations)})) ?"


def _tokenize(text: Column, punctuation_pattern: str) -> Column:
    text = regexp_replace_if_contains(text, '"', _OPENING_QUOTE, "`` ")
    text = F.regexp_replace(text, punctuation_pattern, " $1 ")
    text = transform_if_contains(
        text, '"', lambda value: F.array_join(F.split(value, '"'), "''")
    )
    text = F.lower(collapse_spaces(text))
    text = regexp_replace_if_contains(text, "'", _CLITIC, " $0")
    return regexp_replace_if_contains(text, "cannot", _CANNOT, "can not")
