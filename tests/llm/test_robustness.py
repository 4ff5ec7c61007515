"""Test edge cases shared by all operators: tables with only null or empty text, and task failures."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from gradmart.llm import queries
from gradmart.llm.__main__ import QUERIES
from gradmart.llm.recompression import remove_repeated_passages
from tests.llm.corpus import SCHEMA
from tests.support import assert_same_rows


def test_all_queries_preserve_rows_with_null_or_empty_text(spark, tmp_path):
    tables = {
        "documents": pa.Table.from_pylist(
            [{"doc_id": 1}, {"doc_id": 2, "text": "", "lang": "en"}], SCHEMA
        ),
        "labels": pa.table({"doc_id": [1], "quality": [1]}),
        "pages": pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        )
    assert [sorted(row.doc_id for row in rows) for rows in results] == [[1, 2]] * len(
        QUERIES
    )


def test_block_results_are_stable_under_task_retries_and_row_reordering(
    spark, sample_dir
):
    def reverse_and_fail_first_attempt(batches):
        yield from (batch[::-1] for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    documents_df = queries.read_table(spark, sample_dir)
    flaky_df = documents_df.repartition(5).mapInArrow(
        reverse_and_fail_first_attempt, documents_df.schema
    )
    assert_same_rows(
        remove_repeated_passages(flaky_df, block_bytes=50_000),
        remove_repeated_passages(documents_df).collect(),
    )
