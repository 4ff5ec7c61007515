from pathlib import Path

import pytest

from gradmart import cli
from tests.support import assert_same_rows, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads back its Parquet output."""

    def run_command(*args):
        output_path = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        cli.main([*map(str, args), "--output", str(output_path)])
        return spark.read.parquet(str(output_path))

    return run_command


def test_merge_command_updates_persisted_table(run, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        loaded_companies=[{"company_name": "A"}],
        job_postings=[{"company": "B"}],
    )
    input_paths = [
        f"{data_dir}/{name}.parquet" for name in ("loaded_companies", "job_postings")
    ]
    for is_new in (True, False):
        merged_df = run(
            "merge", "merge_company_dimension", *input_paths, tmp_path / "companies"
        )
        assert_same_rows(merged_df, [(1, "A", False), (2, "B", is_new)])


def test_query_command_runs_query_by_name(run, tmp_path):
    data_dir = write_inputs(tmp_path, job_postings=[{"company": "B"}, {"company": "A"}])
    assert_same_rows(run("query", "dim_companies", data_dir), [("B", 1), ("A", 2)])


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_queries_by_name())


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.get_queries_by_name() if f"| `{name}` |" not in readme
    ] == []
