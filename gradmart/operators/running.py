"""Skew-tolerant window aggregates over ordered groups.

A window partitioned by key sends each group to a single task, which works well except for hot keys. Rows with hot keys
are instead range-partitioned on (keys, order) into slices of roughly equal size, so a large group spans many slices.
The window is evaluated within each slice, then combined with partial aggregates from the group's other slices. Only
the first and last group of a slice can cross its boundaries, so the table of partial aggregates has at most two rows
per slice and is broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradmart.operators.joins import null_safe_join
from gradmart.operators.skew import HotKeys, find_hot_keys
from gradmart.session import checkpoint, shuffle_partitions

# Takes a DataFrame and named measures, and returns it with one column added per measure.
AddMeasuresFn = Callable[..., DataFrame]

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed across range partitions (slices).

    ``within`` evaluates it over the given partitioned, ordered window. ``summary`` is the partial aggregate of a slice.
    ``across`` computes the other slices' contribution from the ordered partial aggregates, and ``combine`` merges that
    with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row and its ties."""
    return WindowMeasure(
        within=F.sum(value).over,
        summary=F.sum(value),
        across=lambda sum_column, window: F.sum(sum_column).over(
            _preceding_frame(window)
        ),
        combine=lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_whole(window)),
        summary=F.sum(value),
        across=lambda sum_column, window: F.sum(sum_column).over(_whole(window)),
        combine=lambda local, total: F.coalesce(total, local),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Build a measure for the maximum over the group's preceding rows.

    For a struct whose leading fields are the sort columns, this is the previous row's value.
    """
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        across=lambda max_column, window: F.max(max_column).over(
            _preceding_frame(window)
        ),
        combine=F.greatest,
    )


def next_value(column: str) -> WindowMeasure:
    """Build a measure for the next non-null value in the group. ``column`` must be non-decreasing in sort order."""
    return WindowMeasure(
        within=_next_non_null(column).over,
        summary=F.min(column),
        across=lambda min_column, window: _next_non_null(min_column).over(window),
        combine=F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each group of ``keys`` in ascending ``order``.

    Detecting hot keys costs an extra scan of ``rows``, so pass ``hot_keys`` if they can be found from a cheaper table.
    """
    return with_window_passes(
        rows,
        keys,
        order,
        lambda df, add_measures: add_measures(df, **measures),
        hot_keys,
    )


def with_window_passes(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    apply_passes: Callable[[DataFrame, AddMeasuresFn], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add measures that depend on each other, splitting off the hot keys only once. See ``with_window_measures``.

    ``apply_passes`` is called with a subset of the groups and a function that adds measures to their rows.
    """
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    window = Window.partitionBy(*keys).orderBy(*order)

    def apply_window(df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        return df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    if not hot_keys:
        return apply_passes(rows, apply_window)
    hot_key_df = apply_passes(
        rows.filter(hot_keys.include_row()),
        partial(running_in_slices, keys=keys, order=order),
    )
    return apply_passes(rows.filter(~hot_keys.include_row()), apply_window).unionByName(
        hot_key_df
    )


def running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures using range partitioning, for groups known to be large. See ``with_window_measures``."""
    num_slices = shuffle_partitions(rows.sparkSession)
    sliced = checkpoint(
        rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    local_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)

    summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(measure.summary.alias(name) for name, measure in measures.items())
    )
    cross_slice_columns = {
        name: measure.across(name, cross_slice_window)
        for name, measure in measures.items()
    }
    cross_slice_df = summaries.withColumns(
        {
            "_slices": F.count("*").over(_whole(cross_slice_window)),
            **cross_slice_columns,
        }
    )
    boundary_df = F.broadcast(cross_slice_df.filter("_slices > 1").drop("_slices"))

    combined = {
        name: measure.combine(measure.within(local_window), F.col(name))
        for name, measure in measures.items()
    }
    partitioned = sliced.repartitionById(num_slices, _SLICE_COLUMN)
    return (
        null_safe_join(partitioned, boundary_df, [*keys, _SLICE_COLUMN], "left")
        .withColumns(combined)
        .drop(_SLICE_COLUMN)
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _next_non_null(column: str) -> Column:
    return F.expr(f"lead(`{column}`) IGNORE NULLS")
