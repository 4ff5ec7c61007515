"""Check that every query with a SQL equivalent matches DuckDB's result and uses distributed execution plans."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from tests.cluster import (
    assert_distributed,
    large_data_paths,
    get_physical_plan,
    stored_plans,
)
from tests.support import assert_same_rows, run_sql

PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "maintenance",
    "audits",
    "analytics",
    "graphs",
)


def discover_queries_with_sql():
    for package in PACKAGES:
        queries_module, sql_module = (
            importlib.import_module(f"gradmart.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries_module, inspect.isfunction):
            if query.__module__ == queries_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield name, SimpleNamespace(
                    run=query, sql=getattr(sql_module, name.upper())
                )


QUERIES = dict(discover_queries_with_sql())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark):
    """Return the results of the selected queries, run concurrently because a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    test_items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    selected_names = {item.callspec.params["name"] for item in test_items}

    def run_query(name):
        result_df = QUERIES[name].run(spark, data_dir)
        plans.append(get_physical_plan(result_df))
        return result_df.columns, result_df.collect()

    execution_context = (
        large_data_paths(spark) if request.param == "awkward" else nullcontext()
    )
    with execution_context, stored_plans(spark) as plans, ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_names
        }
    return SimpleNamespace(data_dir=data_dir, outcomes=futures, plans=plans)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(runs, name):
    columns, rows = runs.outcomes[name].result()
    expected = run_sql(QUERIES[name].sql, runs.data_dir)
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())


def test_every_plan_is_distributed(runs):
    assert_distributed(runs.plans)
