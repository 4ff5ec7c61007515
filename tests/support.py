"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gradmart.schemas import COST_HEADERS, INPUT_SCHEMAS

MONDAY = datetime(2026, 6, 1)
HEADER = ",".join(COST_HEADERS)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_REQUIRED_COLUMN_DEFAULTS = {
    "fetched_at": MONDAY,
    "landed_at": MONDAY,
    "uploaded_at": MONDAY,
    "country_name": "UK",
    "file_path": "f",
}


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(offset: float) -> datetime:
    return MONDAY + timedelta(days=offset)


def results(*postings: object) -> str:
    return json.dumps({"results": list(postings)})


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows, filling in a sequential ID, required-column defaults and nulls elsewhere."""
    fields = [field.split() for field in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [
            {**_REQUIRED_COLUMN_DEFAULTS, fields[0][0]: n, **row}
            for n, row in enumerate(rows, 1)
        ],
        schema,
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_texts(base_dir: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())
    return str(base_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(
    sql: str, data_dir: str, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the input tables in ``data_dir``, substituting any tables passed in ``overrides``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.register(
            name,
            (
                overrides[name]
                if name in overrides
                else pq.read_table(f"{data_dir}/{name}.parquet")
            ),
        )
    return connection.execute(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
