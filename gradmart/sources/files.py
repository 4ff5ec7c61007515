"""List, read and write whole text files on the executors.

Spark's file sources skip zero-byte files and its writers generate their own file names. Neither suits a raw zone,
where an empty response is still a delivered document and consumers look up documents by name. Folders can be paths or
URIs on any file system that Arrow supports.
"""

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradmart.session import checkpoint, shuffle_partitions
from gradmart.sources.folders import qualify_path

CHUNK_START_COLUMN = "piece_start"

# Takes a file's path and open stream, and returns its chunks as (start offset, content) pairs.
FileSplitter = Callable[[str, BinaryIO], Iterable[tuple[int, bytes]]]

# Matches Hadoop success markers, checksums and in-progress copies, plus this module's temporary files.
_NON_DATA_FILE_PATTERN = (
    r"(?s)(\A|/)(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_|\.[0-9a-f]{32}\.part)\z"
)
_BATCH_BYTES = 16 * 2**20
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the relative ``path``, ``size`` and UTC ``modified_at`` of a single file or all data files under a folder.

    Raises ``FileNotFoundError`` if ``source`` does not exist. The listing is checkpointed so that retried tasks do not
    partially ingest files that arrived later.
    """
    return checkpoint(walk_files(spark, source))


def walk_files(spark: SparkSession, source: str) -> DataFrame:
    """List files without checkpointing. Subfolders are distributed across tasks, which list one folder at a time."""
    uri = qualify_path(spark, source)
    filesystem, root = _open(uri)
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"There is no file or folder {source}.")

    schema = StructType.fromDDL("path string, size bigint, modified_at timestamp_ntz")
    seed_df = _without_size_estimate(
        spark.range(1, numPartitions=1).selectExpr("'' AS path").to(schema)
    )
    top_level_df = seed_df.mapInArrow(
        lambda batches: _expand_folders(batches, uri, recursive=False), schema
    )
    files_df = _repartition_by_path(top_level_df).mapInArrow(
        lambda batches: _expand_folders(batches, uri, recursive=True), schema
    )
    return files_df.filter(~F.col("path").rlike(_NON_DATA_FILE_PATTERN))


def is_file(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a single file rather than a folder."""
    filesystem, root = _open(qualify_path(spark, source))
    return filesystem.get_file_info(root).is_file


def name_matches(patterns: Sequence[str]) -> Column:
    """Return a case-insensitive predicate matching the file name in ``path`` against any glob (``*`` and ``?`` only)."""
    regexes = (
        re.escape(pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        for pattern in patterns
    )
    return F.col("path").rlike(rf"(?i)(\A|/)({'|'.join(regexes)})\z")


def read_files(files_df: DataFrame, folder: str, content_column: str) -> DataFrame:
    """Read each row's ``path``, relative to ``folder``, into ``content_column`` as complete, unmodified UTF-8 text."""
    return read_file_chunks(
        files_df, folder, content_column, lambda _, stream: [(0, stream.read())]
    ).drop(CHUNK_START_COLUMN)


def read_file_chunks(
    files_df: DataFrame, folder: str, content_column: str, splitter: FileSplitter
) -> DataFrame:
    """Like ``read_files``, but return one row per chunk from ``splitter``, with its offset in ``piece_start``."""
    uri = qualify_path(files_df.sparkSession, folder)
    output_schema = f"{files_df.schema.toDDL()}, {CHUNK_START_COLUMN} bigint, {content_column} binary"
    chunks_df = _repartition_by_path(files_df).mapInArrow(
        lambda batches: _read_batches(batches, uri, content_column, splitter),
        output_schema,
    )
    return chunks_df.withColumn(content_column, F.col(content_column).cast("string"))


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``text``, byte for byte, to its unique ``path`` under ``folder``; return the other columns.

    Each file is written immediately by the task that produces its row, so completed writes survive a job failure.
    Files are written to a hidden temporary path and then renamed, so readers and retried tasks never see partial
    files. If a file exists at a row's optional ``former_path``, that file is overwritten instead. The result includes
    the ``path`` that was used and whether a file already ``existed`` there.
    """
    uri = qualify_path(files_df.sparkSession, folder)
    filesystem, root = _open(uri)
    filesystem.create_dir(root)
    former_path = F.col("former_path" if "former_path" in files_df.columns else "path")
    contents_df = files_df.withColumns(
        {"text": F.col("text").cast("binary"), "former_path": former_path}
    )
    output_template_df = files_df.withColumns(
        {"existed": F.lit(None).cast("boolean")}
    ).drop("text", "former_path")
    return checkpoint(
        contents_df.mapInArrow(
            lambda batches: _write_batches(batches, uri), output_template_df.schema
        )
    )


def _without_size_estimate(df: DataFrame) -> DataFrame:
    # Spark would estimate the listing and file contents from the single seed row and broadcast them regardless of size.
    # An RDD, even an empty one, has no size estimate, so the union lets AQE choose the join from runtime statistics.
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def _repartition_by_path(files_df: DataFrame) -> DataFrame:
    # Use an explicit partition count, because each row's cost is file I/O rather than the few bytes that Spark sees.
    return files_df.repartition(shuffle_partitions(files_df.sparkSession), "path")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, whose path is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path.rstrip("/")
    filesystem, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, base.rstrip("/") + path.rstrip("/")


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (identified by a null size) with its contents, passing file entries through."""
    filesystem, root = _open(uri)
    root_info = filesystem.get_file_info(root)
    base = posixpath.dirname(root) if root_info.is_file else root

    def list_entries(folder: str) -> Iterator[dict]:
        selector = fs.FileSelector(f"{root}/{folder}".rstrip("/"))
        for child in (
            [root_info] if root_info.is_file else filesystem.get_file_info(selector)
        ):
            path = child.path[len(base) :].lstrip("/")
            if child.is_file or not recursive:
                yield {"path": path, "size": child.size, "modified_at": child.mtime}
            else:
                yield from list_entries(path)

    for batch in batches:
        entries = itertools.chain.from_iterable(
            list_entries(entry["path"]) if entry["size"] is None else [entry]
            for entry in batch.to_pylist()
        )
        while batch_entries := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_entries, batch.schema)


def _read_batches(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    content_column: str,
    splitter: FileSplitter,
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(uri)
    base = posixpath.dirname(root) if filesystem.get_file_info(root).is_file else root
    for batch in batches:
        chunks, buffered_bytes = [], 0
        for row_index, path in enumerate(batch["path"].to_pylist()):
            with filesystem.open_input_stream(
                f"{base}/{path}", compression=None
            ) as stream:
                for offset, content in splitter(path, stream):
                    chunks.append((row_index, offset, content))
                    buffered_bytes += len(content)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield _with_chunks(batch, chunks, content_column)
                        chunks, buffered_bytes = [], 0
        if chunks:
            yield _with_chunks(batch, chunks, content_column)


def _with_chunks(
    batch: pa.RecordBatch, chunks: list[tuple[int, int, bytes]], content_column: str
) -> pa.RecordBatch:
    row_indices, offsets, contents = map(pa.array, zip(*chunks))
    return (
        batch.take(row_indices)
        .append_column(CHUNK_START_COLUMN, offsets)
        .append_column(content_column, contents)
    )


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(uri)
    for batch in batches:
        paths, existed = [], []
        for path, former_path, content in zip(
            batch["path"].to_pylist(), batch["former_path"].to_pylist(), batch["text"]
        ):
            candidates = dict.fromkeys((former_path, path))
            existing_path = next(
                (
                    candidate
                    for candidate in candidates
                    if filesystem.get_file_info(f"{root}/{candidate}").is_file
                ),
                None,
            )
            paths.append(existing_path or path)
            existed.append(existing_path is not None)
            if content.is_valid:
                _write_file(filesystem, root, paths[-1], content.as_buffer())
        output_batch = batch.set_column(
            batch.schema.get_field_index("path"), "path", pa.array(paths, pa.string())
        )
        yield output_batch.drop_columns(["text", "former_path"]).append_column(
            "existed", pa.array(existed, pa.bool_())
        )


def _write_file(
    filesystem: fs.FileSystem, root: str, path: str, content: pa.Buffer
) -> None:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} does not name a file below the folder.")
    parent = posixpath.dirname(f"{root}/{path}")
    if parent != root:
        filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{root}/{path}")
