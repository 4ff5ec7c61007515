"""Row-by-row reference implementation of cost file parsing and validation, using Python's ``csv`` module."""

import csv
import io
import math

from gradmart.ingest.cost_files import MISSING_VALUE_TOKENS
from gradmart.schemas import (
    COST_AMOUNT_HEADERS,
    COST_HEADERS,
    COST_NUMBER_HEADERS,
    COST_TEXT_WIDTHS,
)


def number(text: str | None) -> float | None:
    if not text or set(text) - set("0123456789+-.eE "):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def split(text: str, **dialect) -> tuple[list[str], list[list[str]]]:
    header, *records = [
        cells for cells in csv.reader(io.StringIO(text, newline=""), **dialect) if cells
    ] or [[]]
    return header, records


def parse_export_rows(text: str) -> list[tuple]:
    """Return ``record_no`` and the twelve column values for each record in an export."""
    header, records = split(text)

    def parse_cell(cells: list[str], name: str) -> object:
        if name not in header:
            return 0.0 if name in COST_AMOUNT_HEADERS else None
        cell = (cells + [""] * len(header))[header.index(name)]
        if cell in MISSING_VALUE_TOKENS:
            return None
        return cell if name in COST_TEXT_WIDTHS else number(cell)

    return [
        (record_no, *(parse_cell(cells, name) for name in COST_HEADERS))
        for record_no, cells in enumerate(records, 1)
    ]


def validate_upload(text: str) -> tuple[tuple, list[tuple]]:
    """Return an upload's validation result and its staged rows (``record_no`` plus the twelve column values)."""
    header, records = split(text, escapechar="\\", doublequote=False)
    header_ok = all(header.count(name) == 1 for name in COST_HEADERS)
    well_formed_rows = [
        dict(zip(header, cells)) for cells in records if len(cells) == len(header)
    ]
    rows_to_validate = well_formed_rows if header_ok else []
    non_numeric_count = sum(
        row[name] != "" and number(row[name]) is None
        for row in rows_to_validate
        for name in COST_NUMBER_HEADERS
    )
    too_long_count = sum(
        len(row[name]) > width
        for row in rows_to_validate
        for name, width in COST_TEXT_WIDTHS.items()
    )
    accepted = (
        header_ok and len(well_formed_rows) == len(records) and not non_numeric_count
    )
    staged_rows = [
        (
            record_no,
            *(row[name][:width] or None for name, width in COST_TEXT_WIDTHS.items()),
            *(number(row[name]) for name in COST_NUMBER_HEADERS),
        )
        for record_no, row in enumerate(well_formed_rows if accepted else [], 1)
    ]
    return (
        len(records),
        header_ok,
        len(records) - len(well_formed_rows),
        non_numeric_count,
        too_long_count,
        accepted,
    ), staged_rows
