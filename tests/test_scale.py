"""Scalability tests: column pruning, predicate pushdown, size-checked broadcasts and recovery from task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradmart.ingest import queries as ingest
from gradmart.ingest.cost_files import read_cost_exports
from gradmart.maintenance.history import posting_history
from gradmart.operators import joins
from gradmart.operators.skew import HotKeys, find_hot_keys, find_hot_keys_of_each
from gradmart.sources.files import list_files
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.warehouse import queries as warehouse
from gradmart.warehouse import sql
from gradmart.warehouse.star import Warehouse
from tests.cluster import assert_distributed, get_physical_plan, stored_plans
from tests.support import assert_matches_sql, write_texts


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_plan_check_rejects_cross_join_and_unpartitioned_window(spark):
    numbers = spark.range(10)
    for df in (
        numbers.crossJoin(numbers),
        numbers.select(F.row_number().over(Window.orderBy(-numbers.id))),
    ):
        with pytest.raises(AssertionError):
            assert_distributed([get_physical_plan(df)])


@pytest.mark.parametrize(
    "query",
    [
        warehouse.normalize_salaries,
        warehouse.fact_job_postings,
        ingest.flatten_postings,
    ],
)
def test_small_table_joins_do_not_shuffle_postings(spark, sample_dir, query):
    assert count_shuffles(query(spark, sample_dir)) == 0


def test_posting_history_shuffles_once(spark, sample_dir):
    assert (
        count_shuffles(posting_history(read_input(spark, sample_dir, "job_postings")))
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with stored_plans(spark) as plans:
        warehouse.dim_companies(spark, sample_dir)
    assert (
        "PushedFilters: [IsNotNull(company)], ReadSchema: struct<posting_no:bigint,company:string>"
        in plans[0]
    )
    assert "GreaterThanOrEqual(page,1), LessThanOrEqual(page,5)" in get_physical_plan(
        ingest.limit_pages(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [ingest.flatten_postings, ingest.limit_pages])
def test_json_body_is_parsed_once(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("parseJson") == 1


def test_directory_input_of_unknown_size_is_not_broadcast(spark, tmp_path):
    records = read_cost_exports(
        spark, write_texts(tmp_path, {"costs.csv": "City\nYork"})
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**12).toDF("record_no").join(records, "record_no")
    )


def test_file_listing_excludes_files_added_later(spark, tmp_path):
    listing = list_files(spark, write_texts(tmp_path, {"a/early.csv": ""}))
    write_texts(tmp_path, {"a/late.csv": ""})
    assert [row.path for row in listing.collect()] == ["a/early.csv"]


def test_only_keys_exceeding_average_partition_size_are_hot(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, NULL, if(id % 12 = 1, -1, id)) AS key"
    )
    assert list(find_hot_keys(df, ["key"]).tasks_filled.values()) == [
        pytest.approx(8 / 3)
    ]
    assert not find_hot_keys(df.filter("key >= 0"), ["key"])


def test_all_hot_keys_are_sharded_regardless_of_count(spark):
    keys = spark.range(151)
    hot_keys = HotKeys(
        keys.schema,
        {
            row[0]: 40.0
            for row in keys.filter("id > 0").select(F.xxhash64("id")).collect()
        },
    )
    assert dict(keys.groupBy(hot_keys.shards()).count().collect()) == {320: 150, 1: 1}


def test_finds_hot_keys_for_multiple_joins_in_one_pass(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS a", "id AS b", "id % 2 AS c"
    )
    actual = find_hot_keys_of_each(df, [["a"], ["a", "b"], ["c"]])
    assert [list(hot_keys.tasks_filled.values()) for hot_keys in actual] == [
        [pytest.approx(8 / 3)],
        [],
        [4, 4],
    ]


def test_fact_load_does_not_copy_or_measure_newly_written_dimensions(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_measured = joins.measured
    measured_columns = []
    monkeypatch.setattr(
        joins,
        "measured",
        lambda df, *args: measured_columns.append(df.columns)
        or original_measured(df, *args),
    )
    Warehouse(spark, str(tmp_path)).append(
        *read_inputs(spark, sample_dir, "education_costs", "job_postings"), "once"
    )
    assert sorted(names[0] for names in measured_columns) == ["City", "country_name"]


def test_load_is_correct_when_every_input_task_fails_once(
    spark, awkward_dir, spread_out, tmp_path
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    inputs = read_inputs(spark, awkward_dir, "education_costs", "job_postings")
    star_schema = Warehouse(spark, str(tmp_path))
    star_schema.append(
        *(df.mapInArrow(fail_at_end_of_first_attempt, df.schema) for df in inputs),
        "shaky",
    )
    assert_matches_sql(
        star_schema.read("fact_education_cost", "shaky"),
        sql.FACT_EDUCATION_COST,
        awkward_dir,
    )
    assert_matches_sql(
        star_schema.read("fact_job_postings", "shaky"),
        sql.FACT_JOB_POSTINGS,
        awkward_dir,
    )
