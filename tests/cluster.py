"""Helpers for testing cluster execution behaviour on a local Spark session."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from gradmart.analytics import estimates
from gradmart.operators import quantiles, skew
from gradmart.session import temporary_settings


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable auto-broadcast and partition coalescing, and treat frequent keys as hot.

    Also set an unusual session time zone, since results must not depend on it.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with temporary_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 1)
        patch.setattr(estimates, "SPLITS_PER_LANE", 1)
        patch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 6)
        yield


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written within the context."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: DataFrameWriter(record_plan(df)))
        )
        yield plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(executed_df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_records(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_records(executed_df._jdf.queryExecution().executedPlan())


def collect_with_shuffle_count(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int]:
    """Run a job and return its rows and shuffle count, including shuffles from checkpoints and writes."""
    context = spark.sparkContext._jsc.sc()
    first_shuffle_id = context.newShuffleId() + 1
    return job().collect(), context.newShuffleId() - first_shuffle_id


def assert_distributed(plans: Iterable[str]) -> None:
    """Assert no plan has a Cartesian or nested loop join, a row-at-a-time Python UDF, or a single-partition sort.

    A window without partition keys is a typical cause of a single-partition sort.
    """
    for plan in plans:
        match = re.search(
            r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition",
            plan,
        )
        assert not match, f"{match.group()} in\n{plan}"
