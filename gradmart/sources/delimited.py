"""Read and parse CSV files with per-file headers.

Spark's CSV source applies one header to all files by position and cannot distinguish missing fields from empty ones,
so these files are parsed with built-in string functions instead.
"""

import codecs
import gzip
import lzma
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.session import shuffle_partitions
from gradmart.sources.files import CHUNK_START_COLUMN, read_file_chunks

# Approximate number of bytes of a file to buffer in memory at a time.
CHUNK_BYTES = 2**20

DECOMPRESSORS = {"gz": gzip.open, "xz": lzma.open}
CSV_PATTERNS = ("*.csv", *(f"*.csv.{extension}" for extension in DECOMPRESSORS))

_RECORDS_PER_BATCH = 1000
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"


@dataclass(frozen=True)
class Dialect:
    """A CSV escaping style, defined by regexes for a quoted field's content and for a single escaped character."""

    quoted_text: str
    escaped_character: str


BACKSLASH_ESCAPES = Dialect(
    quoted_text=r'(?:[^"\\]++|\\.)*+', escaped_character=r'\\(["\\])'
)
DOUBLED_QUOTES = Dialect(quoted_text=r'(?:[^"]++|"")*+', escaped_character=r'"(")')


def read_csv_files(
    files_df: DataFrame, folder: str, dialect: Dialect, mark_damage: bool = False
) -> DataFrame:
    """Read each row's ``path``, relative to ``folder``, into a ``csv_text`` column for ``parse_csv_records``.

    Files can be any size: a large file yields multiple rows, each with the header and a chunk of complete records.
    Compression is inferred from the extension. A corrupt archive raises an error unless ``mark_damage`` is set, in
    which case a final row with no header is emitted so that strict readers reject the file.
    """
    return read_file_chunks(
        files_df,
        folder,
        "csv_text",
        partial(_read_csv_chunks, dialect, CHUNK_BYTES, mark_damage),
    )


def parse_csv_records(
    files_df: DataFrame,
    file_id_column: str,
    column_names: Sequence[str],
    dialect: Dialect,
) -> DataFrame:
    """Parse ``csv_text`` into one row per record, preserving the file's other columns.

    Adds ``record_no`` (1-based; the header is 0), an unquoted string column for each of ``column_names`` (null if
    missing from the header or record), ``is_ragged`` (whether the record's field count differs from the header's) and
    ``occurrences`` (how often each name appears in the header; the first occurrence is used). Lines end in LF or CRLF,
    blank lines are skipped, and quoted fields may span lines. An empty file yields one header row with no column names.

    Only record boundary detection is sequential. Records are repartitioned in batches before their fields are parsed,
    so a very large file does not cause a straggler task.
    """
    field_pattern = f'(?:"{dialect.quoted_text}")?+{_UNQUOTED_TEXT_PATTERN}'
    record_pattern = rf"(?s)\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({field_pattern}(?:,{field_pattern})*+)"
    file_columns = [
        name
        for name in files_df.columns
        if name not in ("csv_text", CHUNK_START_COLUMN)
    ]
    record_offset = (
        F.col(CHUNK_START_COLUMN)
        if CHUNK_START_COLUMN in files_df.columns
        else F.lit(0).cast("long")
    )

    split_df = files_df.select(
        *file_columns,
        record_offset.alias("skipped"),
        F.regexp_extract_all("csv_text", F.lit(record_pattern)).alias("all"),
    )
    with_header_df = split_df.withColumn(
        "header", _split_fields(F.coalesce(F.get("all", 0), F.lit("")), dialect)
    )
    requested_names = F.lit(list(column_names))
    header_metadata = {
        "width": F.size("header"),
        "places": F.transform(
            requested_names,
            lambda name: F.array_position("header", name).cast("int") - 1,
        ),
        "occurrences": F.transform(
            requested_names,
            lambda name: F.size("header") - F.size(F.array_remove("header", name)),
        ),
    }
    batch_starts = F.sequence(
        F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.lit(_RECORDS_PER_BATCH)
    )
    exploded_batches = F.posexplode(
        F.transform(
            batch_starts, lambda start: F.slice("all", start, _RECORDS_PER_BATCH)
        )
    )
    batches_df = with_header_df.withColumns(header_metadata).select(
        *file_columns,
        "skipped",
        *header_metadata,
        exploded_batches.alias("chunk", "records"),
    )

    repartitioned_df = batches_df.repartition(
        shuffle_partitions(files_df.sparkSession), file_id_column, "skipped", "chunk"
    )
    records_df = repartitioned_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    record_index_sql = f"chunk * {_RECORDS_PER_BATCH} + index"
    return records_df.withColumn(
        "fields", _split_fields(F.coalesce("record", F.lit("")), dialect)
    ).selectExpr(
        *file_columns,
        f"if({record_index_sql} > 0, skipped + {record_index_sql}, 0) AS record_no",
        *(
            f"get(fields, get(places, {index})) AS `{name}`"
            for index, name in enumerate(column_names)
        ),
        "size(fields) != width AS is_ragged",
        "occurrences",
    )


def _split_fields(record: Column, dialect: Dialect) -> Column:
    field_pattern = f'(?s),(?:"({dialect.quoted_text})")?+([^,]*+)'
    prefixed_record = F.concat(F.lit(","), record)
    unescaped_fields = F.zip_with(
        F.regexp_extract_all(prefixed_record, F.lit(field_pattern), 1),
        F.regexp_extract_all(prefixed_record, F.lit(field_pattern), 2),
        lambda quoted, unquoted: F.concat(
            F.regexp_replace(quoted, dialect.escaped_character, "$1"), unquoted
        ),
    )
    return F.when(record.contains('"'), unescaped_fields).otherwise(
        F.split(record, ",")
    )


def _read_csv_chunks(
    dialect: Dialect, size: int, mark_damage: bool, path: str, stream: BinaryIO
) -> Iterator[tuple[int, bytes]]:
    decompress = DECOMPRESSORS.get(path.rpartition(".")[2].lower())
    try:
        yield from _split_at_record_boundaries(
            decompress(stream) if decompress else stream, dialect, size
        )
    except (EOFError, gzip.BadGzipFile, lzma.LZMAError, zlib.error) as error:
        if not mark_damage:
            raise ValueError(f"{path} is not a sound archive.") from error
        yield 0, b""


def _split_at_record_boundaries(
    stream: BinaryIO, dialect: Dialect, size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(record_offset, chunk)`` pairs. Each chunk is about ``size`` bytes and starts with the header."""
    # The buffer may be incomplete, so an unclosed quote must not match: its closing quote may not have been read yet.
    field_pattern = f'(?:"{dialect.quoted_text}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
    complete_record_pattern = re.compile(
        rf"(?s)(?:\r?\n)*+{field_pattern}(?:,{field_pattern})*+\r?\n".encode()
    )
    buffer, record_offset = stream.read(size), 0
    while next_block := stream.read(max(size, len(buffer) // 2)):
        boundaries = [len(codecs.BOM_UTF8) if buffer.startswith(codecs.BOM_UTF8) else 0]
        while match := complete_record_pattern.match(buffer, boundaries[-1]):
            boundaries.append(match.end())
        if len(boundaries) > 2:
            yield record_offset, buffer[: boundaries[-1]]
            buffer = buffer[: boundaries[1]] + buffer[boundaries[-1] :]
            record_offset = record_offset + len(boundaries) - 2
        buffer += next_block
    yield record_offset, buffer
