"""Helpers for reading an inbox directory as a stream and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradmart.schemas import INPUT_SCHEMAS
from gradmart.session import compute
from gradmart.sources.tables import KeyedTable

BATCH_SIZE_SETTING = "spark.gradmart.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 16 * 2**30


def inbox_options(spark: SparkSession, in_order: bool = False) -> dict[str, str]:
    """Return file source options for processing and committing a backlog in size-limited micro-batches.

    Spark splits batches by file modification time, which may not match the row order within a delivery. With
    ``in_order``, the backlog is therefore split only if the session sets a batch size explicitly.
    """
    max_bytes = spark.conf.get(BATCH_SIZE_SETTING, None) or (
        None if in_order else DEFAULT_BATCH_BYTES
    )
    return {"recursiveFileLookup": "true"} | (
        {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}
    )


def read_deliveries(
    spark: SparkSession, inbox: str, table: str, in_order: bool = False
) -> DataFrame:
    """Stream the Parquet files under ``inbox`` using the input schema for ``table``."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .options(**inbox_options(spark, in_order))
        .parquet(inbox)
    )


def catch_up(
    stream: DataFrame,
    target: str,
    apply: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``apply`` with each available micro-batch and its batch ID, then stop.

    After a failure, Spark replays the last batch with the same ID, which the tables use to skip duplicate writes. The
    checkpoint is stored inside ``target`` so that the batch IDs stay in sync with the tables that depend on them.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{target}/_progress"
    ).start().awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, target: str, keys: list[str]
) -> DataFrame:
    """Upsert the groups changed by each batch of a streaming aggregation into a table, and return its current rows."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        target,
        aggregate_df.schema.toNullable().toDDL(),
        keys,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, batch_id):
            # Evaluate the batch even though its output is already committed, or the state store will not advance.
            compute(updates_df)

    catch_up(aggregate_df, target, process_batch, "update")
    return table.read()
