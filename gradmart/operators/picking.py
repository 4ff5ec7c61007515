"""Row deduplication and filtering.

Deduplication uses an aggregate rather than a ranking window, so hot keys are partially aggregated in each task before
the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, preserving its null values. Null keys are treated as equal."""
    return _select_row_per_key(df, keys, order, F.min)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, preserving its null values. Null keys are treated as equal."""
    return _select_row_per_key(df, keys, order, F.max)


def drop_nulls_without_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a computed column is null, without triggering predicate pushdown.

    Spark would push a plain filter below the projection by inlining the whole expression, duplicating every shared
    subexpression. A generator that emits no rows for nulls is not pushed down, so the column is computed once.
    """
    return df.withColumn(
        column, F.expr(f"explode(if(`{column}` IS NULL, NULL, array(`{column}`)))")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Use the remaining columns as tiebreakers so the result is deterministic.
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *tiebreak_cols)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(*df.columns)
