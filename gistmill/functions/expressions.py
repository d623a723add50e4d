"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it.

    Spark does not eliminate common subexpressions inside lambdas or across conditional branches.
    """
    return F.transform(F.array(value), body)[0]


def transform_if_contains(
    text: Column, substring: str, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` only to values that contain `substring`.

    A substring search costs about a tenth as much as a regex pass.
    """
    return let(
        text,
        lambda value: F.when(value.contains(substring), func(value)).otherwise(value),
    )


def regexp_replace_if_contains(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Apply `regexp_replace` for a pattern that can only match text containing `substring`."""
    return transform_if_contains(
        text, substring, lambda value: F.regexp_replace(value, pattern, replacement)
    )


def value_counts(values: Column) -> Column:
    """Count the elements of a null-free array, returning an array of `(value, count)` structs.

    Counting within the row avoids the shuffle required to group by row and value.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, index + 1)), index + 1)

        def build_runs(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, index: F.struct(
                    sorted_values[end - 1].alias("value"),
                    (end - F.coalesce(F.get(run_ends, index - 1), F.lit(0))).alias(
                        "count"
                    ),
                ),
            )

        return let(F.array_compact(F.transform(sorted_values, get_run_end)), build_runs)

    return let(F.sort_array(values), run_length_encode)


def size_or_zero(values: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))
