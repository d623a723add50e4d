"""Column expressions over the words of a text."""

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.expressions import let

Combine = Callable[[Column, Column], Column]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ngram_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of `width` words. The result is empty if there are too few words."""
    return sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), width, F.xxhash64
    )


def sliding_reduce(values: Column, width: int, combine: Combine) -> Column:
    """Reduce each sliding window of `width` array elements to a single value.

    Each pass combines two windows into one of up to twice their width, so the cost is logarithmic
    in `width`. The two windows may overlap, which is safe for hashes and minima but not for sums.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = let(values, partial(_combine_at_offset, step, combine))
        current_width += step
    return values


def _combine_at_offset(step: int, combine: Combine, values: Column) -> Column:
    n_pairs = F.greatest(F.size(values) - step, F.lit(0))
    left = F.slice(values, 1, n_pairs)
    right = F.slice(values, step + 1, n_pairs)
    return F.zip_with(left, right, lambda a, b: combine(a, b))
