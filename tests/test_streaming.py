"""Tests for streaming jobs across multiple runs, each failing before its checkpoint commit and then retried."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gradmart.session import temporary_settings
from gradmart.sources.tables import AppendTable, KeyedTable
from gradmart.streaming import deliveries, postings, responses, runs
from tests.cluster import stored_plans
from tests.support import make_arrow_table, assert_same_rows, day, table


@pytest.fixture
def run_twice(spark, tmp_path, monkeypatch):
    """Run a job with a failure injected between the batch write and the checkpoint commit, then rerun it."""
    catch_up = runs.catch_up

    def catch_up_and_fail(stream_df, target, process_batch, *mode):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("cut off")

        catch_up(stream_df, target, process_batch_and_fail, *mode)

    def run(job):
        paths = str(tmp_path / "inbox"), str(tmp_path / "target")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="cut off"
        ):
            for module in (runs, postings, responses, deliveries):
                patch.setattr(module, "catch_up", catch_up_and_fail)
            job(spark, *paths)
        return job(spark, *paths)

    return run


@pytest.fixture
def deliver(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return lambda name, rows: pq.write_table(
        make_arrow_table(name, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


@pytest.fixture
def stream(deliver, run_twice):
    """Run a job on each batch of rows (tuples in ``columns`` order) and return its final output table."""

    def run(job, table_name, columns, *batches):
        for batch in batches:
            deliver(table_name, [dict(zip(columns.split(), row)) for row in batch])
            result = run_twice(job)
        return result

    return run


def test_job_facts_quarantine_unmatched_postings(spark, stream, tmp_path):
    territories = [
        {"country": "UK", "living_cost_index": index, "exchange_rate": 2.0}
        for index in (1.0, None)
    ]
    job = partial(
        postings.stream_job_facts, costs=table(spark, "education_costs", territories)
    )
    batches = [(1, None, "Acme", 10.0), (2, "York", "Acme", 10.0)], [
        (3, None, None, 10.0)
    ]
    facts = stream(
        job, "job_postings", "posting_no city_name company salary_min", *batches
    )
    assert_same_rows(facts, [(1, location, None, "Acme", 5, 0) for location in (1, 2)])
    quarantine = spark.read.parquet(str(tmp_path / "target" / "quarantine"))
    assert_same_rows(
        quarantine.select("posting_no", "reason"), [(2, "location"), (3, "company")]
    )


def test_company_surrogate_keys_are_stable_across_batches(stream):
    batches = [(5, "B"), (6, None), (7, "B")], [(1, "A"), (2, "B")], [(9, None)]
    companies = stream(
        postings.stream_company_keys, "job_postings", "posting_no company", *batches
    )
    assert_same_rows(companies, [("B", 1, 2, 3), ("A", 2, 1, 1)])


def test_new_adverts_are_deduplicated_by_non_null_job_id(stream):
    batches = [(2, "a", day(0)), (1, "a", day(5)), (3, None, day(5))], [
        (4, "a", day(-400)),
        (5, None, day(5)),
    ]
    adverts = stream(
        postings.stream_new_adverts,
        "job_postings",
        "posting_no job_id fetched_at",
        *batches,
    )
    assert sorted(row.posting_no for row in adverts.collect()) == [1, 3, 5]


def test_late_rows_are_aggregated_by_event_time_week(stream):
    batches = [(day(0), 1.0), (day(700), 0.0)], [(day(6.5), None)], [(day(1), 2.0)]
    volumes = stream(
        postings.stream_weekly_volumes,
        "job_postings",
        "fetched_at salary_max",
        *batches,
    )
    expected = [
        (day(0).date(), "UK", None, 3, 2, day(6.5)),
        (day(700).date(), "UK", None, 1, 0, day(700)),
    ]
    assert_same_rows(volumes, expected)


def test_late_event_merges_two_listing_sessions(stream):
    just_after_gap = day(30) + timedelta(microseconds=1)
    batches = [("a", day(0)), ("a", day(20)), ("a", just_after_gap)], [
        ("a", day(10)),
        ("a", day(10)),
        (None, day(1)),
    ]
    sessions = stream(
        postings.stream_listing_spells, "job_postings", "job_id fetched_at", *batches
    )
    assert_same_rows(
        sessions, [("a", day(0), day(20), 4), ("a", just_after_gap, just_after_gap, 1)]
    )


def test_stale_rows_do_not_emit_salary_changes(stream, spread_out):
    batches = [(1, "a", day(7), 10.0), (2, "a", day(0), 99.0)], [
        (3, "a", day(1), 98.0),
        (4, "a", day(7), None),
    ]
    events = stream(
        postings.stream_salary_changes,
        "job_postings",
        "posting_no job_id fetched_at salary_min",
        *batches,
    )
    assert_same_rows(events, [(4, "a", day(7), 10.0, None, None, None)])


def test_salary_changes_recover_from_failure_between_writes(
    spark, deliver, tmp_path, monkeypatch
):
    def fail(*_):
        raise ConnectionError

    paths = str(tmp_path / "inbox"), str(tmp_path / "target")
    deliver(
        "job_postings",
        [{"job_id": "a", "salary_min": 1.0}, {"job_id": "a", "salary_min": 2.0}],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail)
        postings.stream_salary_changes(spark, *paths)
    deliver("job_postings", [{"posting_no": 3, "job_id": "a", "salary_min": 3.0}])
    events = postings.stream_salary_changes(spark, *paths)
    assert_same_rows(events.select("old_min", "new_min"), [(1.0, 2.0), (2.0, 3.0)])


def test_fetch_health_counts_each_response_in_three_sliding_windows(stream, spread_out):
    batches = [(day(0), 429, "{}"), (day(0), 200, "[]")], [
        (day(0), None, None),
        (day(0), 200, "{}"),
    ]
    health = stream(
        responses.stream_fetch_health,
        "search_pages",
        "fetched_at status body",
        *batches,
    )
    assert_same_rows(
        health,
        [
            (day(0) - timedelta(minutes=offset), 4, 2, 1, 1, 0.75)
            for offset in (0, 10, 20)
        ],
    )


def test_fetch_recoveries_handle_out_of_order_responses(stream):
    def make_row(response_id, hour, status):
        return response_id, "gb", "York", 1, day(0) + timedelta(hours=hour), status

    batches = (
        [
            make_row(1, 2, 200),
            make_row(2, 0, 500),
            make_row(3, 0, 200),
            make_row(4, 2.5, None),
            make_row(5, 4.5, 200),
        ],
        [make_row(6, 1, 200), make_row(7, -3, 500)],
    )
    columns = "response_id country_code city_name page fetched_at status"
    failures = stream(
        responses.stream_fetch_recoveries, "search_pages", columns, *batches
    )
    assert_same_rows(
        failures.select("response_id", "recovered_by"), [(2, 6), (4, 5), (7, None)]
    )


def test_older_document_does_not_overwrite_newer_version(stream):
    batches = [(1, "a", day(7), "new"), (2, "b", day(0), "old")], [
        (3, "a", day(0), "late"),
        (4, "b", day(0), ""),
    ]
    columns = "document_id file_name landed_at body"
    latest = stream(
        deliveries.stream_latest_documents, "landed_documents", columns, *batches
    )
    assert_same_rows(latest, [("a", 1, day(7), "new"), ("b", 4, day(0), "")])


def test_documents_are_staged_exactly_once_across_runs(spark, stream, tmp_path):
    first = (9, "n" * 300, "{}\n")
    late = (2, "n", "{}\n")
    job = deliveries.ingest_weekly_incremental
    batches = ([first, first], [first, late], [late])
    staged = stream(
        job, "landed_documents", "document_id file_name body", *batches
    ).collect()
    assert_same_rows(
        [row[:4] for row in staged], [(9, 1, "{}\n", "n" * 255), (2, 2, "{}\n", "n")]
    )
    assert len({row.LoadDate for row in staged} - {None}) == 2

    assert_same_rows(
        job(spark, str(tmp_path / "inbox"), str(tmp_path / "target")), staged
    )
    assert len(AppendTable(spark, tmp_path / "target", "StagingId bigint").loads()) == 3


@pytest.mark.parametrize(
    ("job", "name", "columns", "pushed"),
    [
        (
            deliveries.ingest_weekly_incremental,
            "landed_documents",
            "document_id landed_at",
            "(document_id,2)",
        ),
        (
            responses.stream_fetch_recoveries,
            "search_pages",
            "response_id fetched_at",
            "(fetched_at,2026-06-02T22:00)",
        ),
    ],
)
def test_batch_range_filter_is_pushed_down_to_history_scan(
    spark, deliver, tmp_path, job, name, columns, pushed
):
    for i in (1, 2):
        deliver(name, [dict(zip(columns.split(), (i, day(i))))])
        with temporary_settings(
            spark, {"spark.sql.maxMetadataStringLength": 999}
        ), stored_plans(spark) as plans:
            job(spark, str(tmp_path / "inbox"), str(tmp_path / "target"))
    assert any(f"GreaterThanOrEqual{pushed}" in plan for plan in plans)


def test_backlog_is_committed_in_bounded_batches(spark, deliver, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "DEFAULT_BATCH_BYTES", 1)
    for document_id in (1, 2):
        deliver("landed_documents", [{"document_id": document_id}])
    staged = deliveries.ingest_weekly_incremental(
        spark, str(tmp_path / "inbox"), str(tmp_path / "target")
    )
    assert (
        staged.count()
        == len(AppendTable(spark, tmp_path / "target", "StagingId bigint").loads())
        == 2
    )
