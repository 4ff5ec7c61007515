"""Test cost file ingestion. The malformed files here are synthetic test data."""

import gzip
import lzma
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradmart.ingest import queries
from gradmart.ingest.cost_files import (
    split_uploads_by_validity,
    find_upload_errors,
    parse_cost_exports,
    read_cost_exports,
    read_cost_rows,
)
from gradmart.maintenance.queries import upsert_education_costs
from gradmart.schemas import COST_COLUMNS, COST_HEADERS
from gradmart.sources import delimited
from gradmart.sources.files import list_files
from gradmart.sources.inputs import read_input
from tests.plain_csv import validate_upload, parse_export_rows
from tests.support import HEADER, assert_same_rows, read_rows, table, write_texts

RECORD = "UK,London,Alpha,Law,Master,1,30000,80,1800,500,800,0.8"


def test_exports_match_reference_parser(spark, tables_dir):
    files = read_rows(tables_dir, "cost_exports")
    expected = [
        (file["export_id"], *row)
        for file in files
        for row in parse_export_rows(file["csv_text"])
    ]
    assert_same_rows(
        parse_cost_exports(read_input(spark, tables_dir, "cost_exports"), "export_id"),
        expected,
    )


def test_uploads_match_reference_parser(spark, tables_dir):
    parsed_uploads = {
        file["upload_id"]: validate_upload(file["csv_text"])
        for file in read_rows(tables_dir, "cost_uploads")
    }
    validation_results = [
        (upload_id, *result) for upload_id, (result, _) in parsed_uploads.items()
    ]
    assert {result[-1] for result in validation_results} == {True, False}
    assert_same_rows(
        queries.validate_cost_uploads(spark, tables_dir), validation_results
    )

    staged_df = split_uploads_by_validity(
        read_input(spark, tables_dir, "cost_uploads"), "upload_id"
    ).rows
    expected = [
        (upload_id, *row)
        for upload_id, (_, rows) in parsed_uploads.items()
        for row in rows
    ]
    assert_same_rows(
        staged_df.select("upload_id", "record_no", *COST_HEADERS), expected
    )


def test_upload_error_counts_match_validation_results(spark, tables_dir):
    error_counts = Counter(
        (row.upload_id, row.fault)
        for row in queries.faulty_upload_cells(spark, tables_dir).collect()
    )
    for file in read_rows(tables_dir, "cost_uploads"):
        error_types = (
            "missing_column",
            "repeated_column",
            "ragged",
            "not_a_number",
            "too_long",
        )
        missing_count, duplicate_count, *record_error_counts = (
            error_counts[file["upload_id"], error_type] for error_type in error_types
        )
        assert (
            missing_count + duplicate_count == 0,
            *record_error_counts,
        ) == validate_upload(file["csv_text"])[0][1:5]


def test_cell_error_includes_column_name_and_raw_value(spark):
    uploads_df = table(
        spark,
        "cost_uploads",
        [{"csv_text": f"{HEADER}\nUK\n{RECORD.replace('1800', 'ask')}"}],
    )
    expected = [(1, 1, None, "ragged", None), (1, 2, "Rent_USD", "not_a_number", "ask")]
    assert_same_rows(find_upload_errors(uploads_df, "upload_id"), expected)


def test_upsert_matches_row_by_row_reference(spark, tables_dir):
    def index_by_offer_key(rows):
        return {row[:6]: row for row in rows}

    costs = sorted(
        read_rows(tables_dir, "education_costs"), key=lambda row: row["row_no"]
    )
    uploads = sorted(
        read_rows(tables_dir, "cost_uploads"),
        key=lambda file: (file["uploaded_at"], file["upload_id"]),
    )
    existing = index_by_offer_key(
        tuple(row[name] for name in COST_COLUMNS) for row in costs
    )
    merged = existing | index_by_offer_key(
        row[1:] for file in uploads for row in validate_upload(file["csv_text"])[1]
    )
    expected = [
        (
            *row,
            (
                "inserted"
                if offer_key not in existing
                else "unchanged" if existing[offer_key] == row else "updated"
            ),
        )
        for offer_key, row in merged.items()
    ]
    assert_same_rows(upsert_education_costs(spark, tables_dir), expected)


def test_parses_unescaped_quotes_bom_and_large_fields(spark, tmp_path):
    large_field = '""x,\n' * 50_000
    text = f'\ufeffCity,University\n5" Town,"Old" Hall\nLone\rReturn,"{large_field}"\n"Unclosed,Last'
    rows = (
        read_cost_exports(spark, write_texts(tmp_path, {"costs.csv": text}))
        .orderBy("record_no")
        .collect()
    )
    assert [(row.City, row.University) for row in rows] == [
        ('5" Town', "Old Hall"),
        ("Lone\rReturn", large_field.replace('""', '"')),
        ('"Unclosed', "Last"),
    ]
    assert (rows[0].Tuition_USD, rows[0].Exchange_Rate) == (0.0, None)


def test_large_file_is_read_in_chunks_across_partitions(spark, tmp_path):
    records = [f'"Town\n{number}",{"x" * 80}' for number in range(1, 50_001)]
    data_dir = write_texts(
        tmp_path, {"a.csv": "\n".join(["City,Note", *records]), "b.csv": "City\nLast"}
    )
    chunks_df = delimited.read_csv_files(
        list_files(spark, data_dir), data_dir, delimited.DOUBLED_QUOTES
    )
    assert (
        chunks_df.agg(F.max(F.length("csv_text"))).first()[0]
        < 2 * delimited.CHUNK_BYTES
    )

    rows = (
        read_cost_rows(spark, data_dir)
        .select("row_no", "city", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.city for row in sorted(rows)] == [
        *(f"Town\n{number}" for number in range(1, 50_001)),
        "Last",
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_cost_exports(spark, str(tmp_path / "absent"))


@pytest.fixture
def container(tmp_path):
    """Create a directory with unusually named and compressed cost files, plus non-CSV files."""
    text = f"{HEADER}\n{RECORD}\n"
    data_dir = tmp_path / "container"
    write_texts(
        data_dir,
        dict.fromkeys(["ok.CSV", "_late.csv", "_2026/x.csv", ".dot/.y.csv"], text),
    )
    write_texts(data_dir, {"README.txt": "one\ntwo\nthree\n", "jobs/1.json": "{}"})
    (data_dir / "big.csv.gz").write_bytes(
        gzip.compress((text + f"{RECORD}\n" * 29_999).encode())
    )
    (data_dir / "small.csv.xz").write_bytes(lzma.compress(text.encode()))
    return data_dir


COST_FILES = {
    "ok.CSV": 1,
    "_late.csv": 1,
    "_2026/x.csv": 1,
    ".dot/.y.csv": 1,
    "big.csv.gz": 30_000,
    "small.csv.xz": 1,
}
