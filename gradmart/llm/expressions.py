"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def word_count(column: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    # Splitting on a single literal character avoids a regex and is faster than matching every word.
    normalized = F.regexp_replace(text_or_empty(column), r"[\x09-\x0D]", " ")
    return F.size(F.array_remove(F.split(normalized, " "), "")).cast("long")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def descending_powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    max_exponent = F.log2(F.greatest(F.size(values), F.lit(1)) + 0.5).cast("int")
    return F.slice(
        constant_array([2**bit for bit in range(30, -1, -1)], "int"),
        31 - max_exponent,
        max_exponent + 1,
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    return F.aggregate(
        descending_powers_of_two(sorted_values),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_values, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. ``merge`` must be associative and commutative."""
    return let(
        values,
        lambda initial: F.aggregate(
            descending_powers_of_two(initial),
            initial,
            lambda acc, step: F.transform(
                acc,
                lambda x, i: F.when(
                    i >= step, merge(x, F.get(acc, i - step))
                ).otherwise(x),
            ),
        ),
    )
