"""Parsing and validation for the two types of cost file.

*Uploads* feed the staging table and are parsed strictly: one invalid record rejects the whole file. *Exports* feed
the warehouse build and are parsed permissively: unparseable values become null.
"""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.text import parse_decimal
from gradmart.operators.joins import Lookup
from gradmart.operators.numbering import with_row_number
from gradmart.schemas import (
    COST_AMOUNT_HEADERS,
    COST_COLUMNS,
    COST_HEADERS,
    COST_NUMBER_HEADERS,
    COST_TEXT_WIDTHS,
)
from gradmart.session import checkpoint, checkpoint_with_metrics
from gradmart.sources.delimited import (
    BACKSLASH_ESCAPES,
    CSV_PATTERNS,
    DOUBLED_QUOTES,
    parse_csv_records,
    read_csv_files,
)
from gradmart.sources.files import is_file, name_matches, walk_files

SOURCE_FILE = "source_file"

# Null markers that spreadsheets and data tools write to exports.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "#N/A N/A",
)

# Size of the row number range reserved for each file, so that only the files need sorting, not their records.
_RECORDS_PER_FILE = 2**33

_VALIDATION_COLUMNS = ("header_ok", "is_ragged", "bad_numbers", "long_cells")

_LOG = logging.getLogger(__name__)


class UploadValidationResult(NamedTuple):
    """Typed ``rows`` from the accepted files and validation summaries for the ``rejected`` files."""

    rows: DataFrame
    rejected: DataFrame


def parse_cost_exports(files: DataFrame, file_id_col: str) -> DataFrame:
    """Parse exports into ``file_id_col``, ``record_no`` and the twelve typed columns, using each file's own header.

    An amount column missing from a file defaults to 0, whereas an empty or unparseable cell becomes null.
    """
    records = parse_csv_records(
        files, file_id_col, COST_HEADERS, DOUBLED_QUOTES
    ).filter("record_no > 0")
    columns = {
        name: F.when(~F.col(name).isin(*MISSING_VALUE_TOKENS), F.col(name))
        for name in COST_TEXT_WIDTHS
    }
    columns |= {name: parse_decimal(F.col(name)) for name in COST_NUMBER_HEADERS}
    for name in COST_AMOUNT_HEADERS:
        columns[name] = F.when(
            F.get("occurrences", COST_HEADERS.index(name)) == 0, 0.0
        ).otherwise(columns[name])
    return records.withColumns(columns).select(file_id_col, "record_no", *COST_HEADERS)


def list_exports(
    spark: SparkSession, source: str, patterns: Sequence[str] = CSV_PATTERNS
) -> DataFrame:
    """List ``source`` recursively, setting ``is_export`` if a file matches a pattern or is ``source`` itself.

    Raises an error if ``source`` does not exist, and logs a warning if any files are skipped.
    """
    is_export = F.lit(True) if is_file(spark, source) else name_matches(patterns)
    skipped_path = F.when(~F.col("is_export"), F.col("path"))
    flagged = walk_files(spark, source).withColumn("is_export", is_export)
    listing, [skipped, example] = checkpoint_with_metrics(
        flagged, F.count(skipped_path), F.min(skipped_path)
    )
    if skipped:
        _LOG.warning(
            "%d files in %s, such as %s, fit none of %s and are left out.",
            skipped,
            source,
            example,
            patterns,
        )
    return listing


def read_listed_exports(listing: DataFrame, source: str) -> DataFrame:
    """Read and parse the exports in a ``list_exports`` result, recording each path in ``source_file``."""
    files = read_csv_files(listing.filter("is_export"), source, DOUBLED_QUOTES)
    return parse_cost_exports(files.withColumnRenamed("path", SOURCE_FILE), SOURCE_FILE)


def read_cost_exports(
    spark: SparkSession, source: str, patterns: Sequence[str] = CSV_PATTERNS
) -> DataFrame:
    """Read a single export, or recursively read the files in a directory whose names match any of ``patterns``."""
    return read_listed_exports(list_exports(spark, source, patterns), source)


def read_cost_rows(
    spark: SparkSession, source: str, patterns: Sequence[str] = CSV_PATTERNS
) -> DataFrame:
    """Read exports as an ``education_costs`` table, with row numbers ordered by path and then by record."""
    numbered = with_row_number(
        list_exports(spark, source, patterns).filter("is_export"), ["path"], "file_no"
    )
    records = parse_cost_exports(
        read_csv_files(numbered, source, DOUBLED_QUOTES), "file_no"
    )
    return to_cost_rows(
        records, F.col("file_no") * _RECORDS_PER_FILE + F.col("record_no")
    )


def to_cost_rows(records: DataFrame, row_no: Column | str) -> DataFrame:
    """Select and rename the parsed columns to match the ``education_costs`` schema."""
    return records.select(row_no, *COST_HEADERS).toDF("row_no", *COST_COLUMNS)


def read_uploads(files: DataFrame, base_dir: str) -> DataFrame:
    """Read the upload at each row's ``path`` under ``base_dir`` into ``source_file`` and ``csv_text``."""
    contents = read_csv_files(
        files.select("path"), base_dir, BACKSLASH_ESCAPES, mark_damage=True
    )
    return contents.withColumnRenamed("path", SOURCE_FILE)


def validate_cost_uploads(
    files: DataFrame, file_id_col: str = SOURCE_FILE
) -> DataFrame:
    """Return one validation summary per upload: record count, error counts and whether staging would accept it.

    A file is accepted if its header contains each declared column exactly once, no record is ragged and every numeric
    cell is empty or a decimal number. Text over the length limit is counted and truncated, but not rejected.
    """
    return _summarize_file_validation(
        _parse_and_validate_records(files, file_id_col), file_id_col
    )


def find_upload_errors(files: DataFrame, file_id_col: str = SOURCE_FILE) -> DataFrame:
    """Return one row per validation error (``fault``), with its record and column so that uploaders can fix it.

    A header (record 0) may have a ``missing_column`` or a ``repeated_column``, and a record may be ``ragged``. In the
    other records of a file with a valid header, a cell's ``text`` may be ``not_a_number`` or ``too_long``.
    """
    has_error = F.expr(
        "is_ragged OR if(header_ok, bad_numbers + long_cells > 0, record_no = 0)"
    )
    candidate_cells = F.posexplode(F.when(has_error, F.col("cells"))).alias(
        "place", "text"
    )
    cells = _parse_and_validate_records(files, file_id_col).select("*", candidate_cells)
    column_index = F.col("place")
    text = F.col("text")
    occurrences = F.get("occurrences", F.col("place"))
    header_error = F.when(occurrences == 0, "missing_column").when(
        occurrences > 1, "repeated_column"
    )
    is_invalid_number = (
        (column_index >= len(COST_TEXT_WIDTHS))
        & (text != "")
        & parse_decimal(text).isNull()
    )
    is_too_long = F.length(text) > F.get(
        F.lit(list(COST_TEXT_WIDTHS.values())), column_index
    )
    error_type = (
        F.when(F.col("record_no") == 0, header_error)
        .when(F.col("is_ragged"), F.when(column_index == 0, "ragged"))
        .when(
            F.col("header_ok"),
            F.when(is_invalid_number, "not_a_number").when(is_too_long, "too_long"),
        )
    )
    return cells.select(
        file_id_col,
        "record_no",
        F.when(
            ~F.col("is_ragged"), F.get(F.lit(list(COST_HEADERS)), column_index)
        ).alias("column_name"),
        error_type.alias("fault"),
        F.expr("if(record_no > 0 AND NOT is_ragged, text, NULL)").alias("text"),
    ).filter(F.col("fault").isNotNull())


def split_uploads_by_validity(
    files: DataFrame, file_id_col: str = SOURCE_FILE
) -> UploadValidationResult:
    """Parse uploads once and split by validity. Accepted rows keep their file's other columns, plus ``record_no``."""
    records = checkpoint(
        _parse_and_validate_records(files, file_id_col).drop("cells", "occurrences")
    )
    rejected = Lookup(
        _summarize_file_validation(records, file_id_col).filter("NOT accepted"),
        [file_id_col],
    )
    rows = rejected.attach(
        records.filter("record_no > 0").drop(*_VALIDATION_COLUMNS),
        ["record_no"],
        "left_anti",
    )
    return UploadValidationResult(rows, rejected.table)


def _parse_and_validate_records(files: DataFrame, file_id_col: str) -> DataFrame:
    """Return typed records with raw ``cells`` and validation columns. Headers are kept so that each file has a row."""
    raw_cols = {
        "cells": F.array(*COST_HEADERS),
        "header_ok": F.expr(
            "array_min(occurrences) = 1 AND array_max(occurrences) = 1"
        ),
        "filled": _count_true(f"{name} != ''" for name in COST_NUMBER_HEADERS),
        "long_cells": _count_true(
            f"length({name}) > {width}" for name, width in COST_TEXT_WIDTHS.items()
        ),
    }
    text_cols = {
        name: F.expr(f"if({name} = '', NULL, left({name}, {width}))")
        for name, width in COST_TEXT_WIDTHS.items()
    }
    numeric_cols = {name: parse_decimal(F.col(name)) for name in COST_NUMBER_HEADERS}
    # Use a single projection so that every expression reads the raw string columns.
    typed = parse_csv_records(
        files, file_id_col, COST_HEADERS, BACKSLASH_ESCAPES
    ).withColumns(raw_cols | text_cols | numeric_cols)

    should_validate = F.expr("record_no > 0 AND header_ok AND NOT is_ragged")
    invalid_number_count = F.col("filled") - _count_true(
        f"{name} IS NOT NULL" for name in COST_NUMBER_HEADERS
    )
    error_counts = {
        "bad_numbers": invalid_number_count,
        "long_cells": F.col("long_cells"),
    }
    validation_cols = {
        name: F.when(should_validate, count).otherwise(0)
        for name, count in error_counts.items()
    }
    return typed.withColumns(validation_cols).drop("filled")


def _summarize_file_validation(records: DataFrame, file_id_col: str) -> DataFrame:
    summary = records.groupBy(file_id_col).agg(
        F.max("record_no").alias("records"),
        F.bool_and("header_ok").alias("header_ok"),
        F.count_if("is_ragged").alias("ragged_records"),
        F.sum("bad_numbers").alias("bad_numbers"),
        F.sum("long_cells").alias("long_cells"),
    )
    return summary.withColumn(
        "accepted", F.expr("header_ok AND ragged_records = 0 AND bad_numbers = 0")
    )


def _count_true(conditions: Iterable[str]) -> Column:
    return F.expr(" + ".join(f"if({condition}, 1, 0)" for condition in conditions))
