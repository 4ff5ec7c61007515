"""Read and write the landing zone, which stores each raw document in a file named after it.

Documents are sharded into subfolders by a hash of their name, so that listing can run in parallel.
Characters that are invalid in paths are percent-encoded, and names too long for one path segment are split across
subfolders. Reading reverses both steps, so every name round-trips. Ordinary names are stored unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.operators.numbering import with_row_number
from gradmart.sources.files import list_files, read_files, write_files

_ESCAPES = {"%": "%25", "/": "%2F", ":": "%3A", "\0": "%00"}

# This marker cannot collide with an escape. It prefixes empty or hidden names and surrounds each split in a long name.
_CONTINUATION_MARKER = "%-"
_SEGMENT_SEPARATOR = f"{_CONTINUATION_MARKER}/{_CONTINUATION_MARKER}"

_NUM_SHARDS = 1024
_SHARD_FOLDER_PATTERN = r"(\A|/)shard-[0-9a-f]{3}/"

_MAX_SEGMENT_BYTES = 255
_CHARACTERS_PER_SEGMENT = 60


def stored_path(file_name: Column) -> Column:
    """Encode a document name as a storage path relative to its shard."""
    for character, escape in _ESCAPES.items():
        file_name = F.replace(file_name, F.lit(character), F.lit(escape))
    safe_name = F.regexp_replace(file_name, r"\A(?=[._]|\z)", _CONTINUATION_MARKER)
    segmented_path = F.regexp_replace(
        safe_name,
        f"(?s)(.{{{_CHARACTERS_PER_SEGMENT}}})(?=.)",
        f"$1{_SEGMENT_SEPARATOR}",
    )
    return F.when(F.octet_length(safe_name) <= _MAX_SEGMENT_BYTES, safe_name).otherwise(
        segmented_path
    )


def document_name(path: Column) -> Column:
    """Decode the document name from a storage ``path``, dropping its parent folders."""
    name = F.replace(
        F.substring_index(F.replace(path, F.lit(_SEGMENT_SEPARATOR)), "/", -1),
        F.lit(_CONTINUATION_MARKER),
    )
    for character, escape in reversed(_ESCAPES.items()):
        name = F.replace(name, F.lit(escape), F.lit(character))
    return name


def land_documents(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``body`` unchanged under its ``file_name``, overwriting any document with that name.

    Documents in the legacy unsharded layout are overwritten in place. Returns the input rows without ``body``, plus an
    ``existed`` flag indicating whether the document was already present.
    """
    shard = F.pmod(F.xxhash64("file_name"), F.lit(_NUM_SHARDS))
    flat_path = stored_path(F.col("file_name"))
    path_columns = {
        "path": F.format_string("shard-%03x/%s", shard, flat_path),
        "former_path": flat_path,
    }
    files_df = documents_df.withColumns(path_columns).withColumnRenamed("body", "text")
    return write_files(files_df, folder).drop("path")


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``file_name`` and ``landed_at`` of every document in a landing folder."""
    file_name = document_name(F.col("path")).alias("file_name")
    return list_files(spark, folder).select(
        "path", file_name, F.col("modified_at").alias("landed_at")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``list_documents`` rows with each document's full content in ``body``."""
    return read_files(list_documents(spark, folder), folder, "body")


def read_numbered_documents(
    spark: SparkSession, folder: str, row_number_column: str, start: int = 1
) -> DataFrame:
    """Read documents with row numbers ordered by path, ignoring shard folders. Sorting happens before bodies are read."""
    listing_df = list_documents(spark, folder).withColumn(
        "order", F.regexp_replace("path", _SHARD_FOLDER_PATTERN, "$1")
    )
    return read_files(
        with_row_number(listing_df, ["order", "path"], row_number_column, start).drop(
            "order"
        ),
        folder,
        "body",
    )
