"""Rollup and cube subtotals over pre-aggregated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtotals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column], cube: bool = False
) -> DataFrame:
    """Aggregate ``df`` with a rollup or cube over ``keys``, with the grouping ID in ``rolled_up``.

    A rollup duplicates each input row once per level, so callers pre-aggregate to the finest grain and pass measures
    that merge those aggregates. As in standard SQL, but unlike in Spark, empty input still yields a grand total row.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_real")
    )
    padded = df.withColumn("_real", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    grouped = padded.cube(*keys) if cube else padded.rollup(*keys)
    totals = grouped.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.bool_or("_real").alias("_real"),
        *measures
    )
    return totals.filter(
        F.col("_real") | (F.col("rolled_up") == 2 ** len(keys) - 1)
    ).drop("_real")


def rollup_by_depth(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Return ``subtotals`` with a leading ``depth`` column in place of the grouping ID.

    ``depth`` is the number of keys a row is grouped by, which distinguishes a subtotal from a null key.
    """
    totals = subtotals(df, keys, measures)
    depth = (len(keys) - F.bit_count("rolled_up")).alias("depth")
    return totals.select(
        depth, *(name for name in totals.columns if name != "rolled_up")
    )
