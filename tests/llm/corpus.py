"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "block",
    "content",
    "copies",
    "document",
    "key",
    "kept",
    "node",
    "size",
    "spans",
    "weight",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def numbered(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return list(enumerate(texts, start_id))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, unusual characters, and duplicate rows and IDs."""
    duplicate_row = (20, generate_text(1, 60), "en", "a")
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c", "", ""),
        (4, "One", "en", None),
        (5, "ONE\n", "EN-gb", "b"),
        (6, "É é x   y \x85 😀😀 \0 \0\0 \x1c � 漢字", "fr", "b"),
        (7, "x" * 70_000, "en", "b"),
        (8, generate_text(2, 40_000), "en", "c"),
        (9, "again " * 300, "en", "c"),
        (10, "a line\n\na line\na line \n\n<|endoftext|> it's   so", "en", "c"),
        (-(2**63), generate_text(3, 80), "en", "a"),
        (2**63 - 1, generate_text(3, 80), "en", "a"),
        (None, generate_text(4, 70), "en", "a"),
        duplicate_row,
        duplicate_row,
        (20, generate_text(5, 55), "en", "a"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    return connection.execute(statement).fetchall()
