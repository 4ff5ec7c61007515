"""Assign consecutive row numbers in sort order without shuffling all rows to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.joins import broadcast_limit, size_in_bytes
from gradmart.session import checkpoint_with_metrics

# ``monotonically_increasing_id`` stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive numbers from ``start``, sorted by ``order``, which should have no ties.

    Rows are range-partitioned, sorted and checkpointed so that their partitions and positions are stable. Only the row
    count of each partition is collected, to compute the partition offsets.
    """
    return with_row_number_and_size(df, order, output_col, start)[0]


def with_row_number_and_size(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the result of ``with_row_number`` and its size in bytes."""
    partitioned = (
        df.coalesce(1) if _is_small_input(df) else df.repartitionByRange(*order)
    )
    ordered = partitioned.sortWithinPartitions(*order).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    checkpointed, [max_partition_id, size] = checkpoint_with_metrics(
        ordered, F.max(partition_id), size_in_bytes(ordered)
    )
    if max_partition_id == 0:
        return checkpointed.withColumn(output_col, F.col(output_col) + start), size
    partition_counts = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [start, *(partition_counts.get(index, 0) for index in range(max_partition_id))]
    )
    position = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return (
        checkpointed.withColumn(output_col, F.lit(offsets)[partition_id] + position),
        size,
    )


def next_number(df: DataFrame, column: str) -> int:
    """Return the maximum value of ``column`` plus one, or 1 if it has no values."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    order: str,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign each distinct ``natural_key`` a surrogate key in ``output_col``, by first appearance in ``order``."""
    distinct_keys = df.groupBy(*natural_key).agg(F.min(order).alias(order))
    return with_row_number(distinct_keys, [order], output_col, start).drop(order)


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], output_col: str, seed: int
) -> DataFrame:
    """Number rows 1 to N in a pseudo-random order that depends only on ``seed`` and their unique ``keys``."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    return with_row_number(hashed, ["_draw", *keys], output_col).drop("_draw")


def _is_small_input(df: DataFrame) -> bool:
    """Return whether the plan's total input fits within the broadcast limit, making range partitioning unnecessary."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(sizes) <= broadcast_limit(df.sparkSession)
