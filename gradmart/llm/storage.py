"""Helpers for materializing large intermediate results without accumulating shuffle files."""

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gradmart.session import checkpoint, compute, temporary_settings

# By default, Spark sends text to Python in 64 MB batches and holds several copies of each off-heap.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and clean up the upstream shuffle files.

    Those files are never read again, but Spark would keep them on executor disks until its next garbage collection,
    so a multi-step job would need disk space for all of its shuffles at once.
    """
    with temporary_settings(rows.sparkSession, _SMALL_BATCHES):
        checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def persist_to_disk(rows: DataFrame) -> DataFrame:
    """Eagerly persist ``rows`` to executor disks until ``unpersist`` is called. Lost partitions are recomputed."""
    with temporary_settings(rows.sparkSession, _SMALL_BATCHES):
        compute(rows.persist(StorageLevel.DISK_ONLY))
    return rows


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded-size result as an Arrow table and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SMALL_BATCHES):
        table = rows.toArrow()
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return table


def compress_column(column: pa.ChunkedArray) -> bytes:
    """Serialize a column to zstd-compressed bytes. Text takes about half the space it would with Spark's default codec."""
    table = pa.table({"values": column}).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def decompress_column(value: pa.BinaryScalar) -> pa.ChunkedArray:
    """Deserialize a column written by ``compress_column``."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()[0]
