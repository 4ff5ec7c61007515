"""Exact quantiles per group.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module computes value counts
first and only uses ``percentile`` for low-cardinality groups. In larger groups, values are ranked with a distributed
cumulative count, and only the two on either side of each quantile position are used. Groups known to have few rows
skip the value counts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup
from gradmart.operators.running import group_sum, running_in_slices, running_sum
from gradmart.session import checkpoint_with_metrics

ALL_ROWS = "*"

# Maximum number of distinct values per group that a task holds in memory.
MAX_VALUES_IN_MEMORY = 200_000

_NON_NULL_ROWS = "if(_value IS NULL, 0, _rows)"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    counts: Mapping[str, str] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return one row per group with linearly interpolated quantiles. Nulls are ignored; an all-null group yields null.

    ``quantiles`` maps each output column to a source column and a fraction from 0 to 1. ``counts`` maps additional
    output columns to one of those source columns, to count its non-null values, or to ``ALL_ROWS``.

    Set ``stored`` if the input is cheap to rescan. Group sizes are then computed first, and value counts only for large
    groups. This avoids shuffling nearly every value when there are few duplicates.
    """
    source_columns = list(dict.fromkeys(source for source, _ in quantiles.values()))
    values = F.array(*(F.col(source).cast("double") for source in source_columns))
    unpivoted = rows.select(*keys, F.posexplode(values).alias("_source", "_value"))

    def aggregate_groups(
        df: DataFrame, quantile_fn: Callable[[int, float], Column]
    ) -> DataFrame:
        aggs = [
            quantile_fn(source_columns.index(source), q).alias(name)
            for name, (source, q) in quantiles.items()
        ]
        for name, source in (counts or {}).items():
            index, count_expr = (
                (0, "_rows")
                if source == ALL_ROWS
                else (source_columns.index(source), _NON_NULL_ROWS)
            )
            aggs.append(
                F.expr(f"sum(if(_source = {index}, {count_expr}, 0))").alias(name)
            )
        return df.groupBy(*keys).agg(*aggs)

    def aggregate_with_value_counts(df: DataFrame) -> DataFrame:
        by_value = df.groupBy(*keys, "_source", "_value").agg(
            F.count("*").alias("_rows")
        )
        value_counts, [distinct_count] = checkpoint_with_metrics(by_value, F.count("*"))
        if distinct_count <= MAX_VALUES_IN_MEMORY:
            return aggregate_groups(value_counts, _in_memory_quantile)
        large_keys = _large_groups(value_counts, keys)
        if large_keys.is_empty:
            return aggregate_groups(value_counts, _in_memory_quantile)

        small_groups, large_groups = (
            large_keys.attach(value_counts, ["_value"], how)
            for how in ("left_anti", "left_semi")
        )
        weight = F.expr(_NON_NULL_ROWS)
        ranked = running_in_slices(
            large_groups,
            [*keys, "_source"],
            ["_value"],
            _reached=running_sum(weight),
            _total=group_sum(weight),
        )
        return aggregate_groups(small_groups, _in_memory_quantile).unionByName(
            aggregate_groups(ranked, _rank_based_quantile)
        )

    if not stored:
        return aggregate_with_value_counts(unpivoted)
    # Adding zero normalizes -0.0 to 0.0, as groupBy does. A hash collision only overestimates a group's size.
    unaggregated = unpivoted.withColumns(
        {
            "_value": F.col("_value") + 0.0,
            "_rows": F.lit(1),
            "_group": F.xxhash64(*keys),
        }
    )
    large_group_hashes = _large_groups(unaggregated, ["_group"])
    if large_group_hashes.is_empty:
        return aggregate_groups(unaggregated, _in_memory_quantile)
    small_df, large_df = (
        large_group_hashes.attach(unaggregated, ["_value"], how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate_groups(small_df, _in_memory_quantile).unionByName(
        aggregate_with_value_counts(large_df)
    )


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute medians with ``exact_quantiles``; ``medians`` maps each output column to its source column."""
    return exact_quantiles(
        rows,
        keys,
        {name: (source, 0.5) for name, source in medians.items()},
        counts,
        stored,
    )


def _large_groups(values: DataFrame, keys: Sequence[str]) -> Lookup:
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_values"))
    return Lookup(group_sizes.filter(F.col("_values") > MAX_VALUES_IN_MEMORY), keys)


def _in_memory_quantile(source: int, fraction: float) -> Column:
    return F.expr(
        f"percentile(if(_source = {source}, _value, NULL), {fraction}D, _rows)"
    )


def _rank_based_quantile(source: int, fraction: float) -> Column:
    position = F.when(F.col("_source") == source, (F.col("_total") - 1) * fraction)
    lower = F.min(F.when(F.col("_reached") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_reached") > F.ceil(position), F.col("_value")))
    upper_weight = F.max(position) % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )
