"""Tests for rerunning maintenance jobs against the same table."""

import pytest

from gradmart.maintenance.companies import merge_company_dimension
from gradmart.maintenance.company_repair import CompanyTables, repair_company_keys
from gradmart.maintenance.current import CurrentPostings
from gradmart.maintenance.merges import (
    merge_into,
    merge_landed_postings,
    upsert_education_costs,
)
from gradmart.maintenance.replay import JobMart, replay_rejected_postings
from gradmart.maintenance.restatement import restate_salaries, salary_table
from gradmart.session import temporary_settings
from gradmart.sources.tables import KeyedTable, SnapshotTable
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup
from tests.cluster import collect_with_shuffle_count
from tests.support import HEADER, assert_same_rows, day, results, table


def test_company_dimension_merge_is_idempotent(spark, tmp_path):
    existing = table(
        spark,
        "loaded_companies",
        [{"company_name": "Acme"}, {"companies_id": 9, "company_name": "Acme"}],
    )
    postings = table(
        spark,
        "job_postings",
        [{"company": name} for name in ("Zeta", "Acme", None, "ACME", "Zeta")],
    )
    members = [(1, "Acme"), (9, "Acme"), (10, "Zeta"), (11, "ACME")]
    for new_keys in ({10, 11}, set()):
        merged = merge_company_dimension(existing, postings, str(tmp_path))
        assert_same_rows(
            merged, [(key, name, key in new_keys) for key, name in members]
        )


def test_current_postings_handle_replayed_batches_and_late_rows(spark, tmp_path):
    observations = [
        ("a", 8, None),
        ("b", 1, "only"),
        ("a", 0, "older"),
        (None, 9, "no id"),
    ]
    records = [
        {"job_id": job_id, "fetched_at": day(offset), "title": title}
        for job_id, offset, title in observations
    ]
    postings = table(spark, "job_postings", records)
    current = CurrentPostings(spark, str(tmp_path))
    for batch_id, predicate in [
        (0, "posting_no <= 2"),
        (1, "posting_no > 2"),
        (1, "posting_no > 2"),
        (0, "posting_no <= 2"),
    ]:
        current.apply(postings.filter(predicate), batch_id)
    actual = current.read().select(
        "job_id", "title", "first_seen", "last_seen", "sightings", "is_active"
    )
    assert_same_rows(
        actual, [("a", None, day(0), day(8), 2, 1), ("b", "only", day(1), day(1), 1, 0)]
    )


def test_landed_postings_update_only_when_newer(spark, tmp_path):
    postings = table(
        spark,
        "job_postings",
        [{"job_id": i, "title": "old", "company": "Unknown"} for i in "ab"],
    )

    def merge(day_offset, **titles):
        body = results(
            *({"id": job_id, "title": title} for job_id, title in titles.items())
        )
        documents = table(
            spark,
            "landed_documents",
            [{"file_name": "any", "landed_at": day(day_offset), "body": body}],
        )
        return merge_landed_postings(postings, documents, str(tmp_path)).select(
            "job_id", "title", "action"
        )

    unchanged_rows = [
        ("a", "new", "unchanged"),
        ("b", "old", "unchanged"),
        ("c", None, "unchanged"),
    ]
    assert_same_rows(
        merge(7, a="new", b="old", c=None),
        [("a", "new", "updated"), unchanged_rows[1], ("c", None, "inserted")],
    )
    assert_same_rows(merge(7, a="new", b="old", c=None), unchanged_rows)
    assert_same_rows(merge(3, b="superseded before it arrived"), unchanged_rows)


def test_education_cost_upsert_is_idempotent(spark, tmp_path):
    costs = table(
        spark,
        "education_costs",
        [{"city": "York", "tuition_usd": tuition} for tuition in (1.0, 2.0)],
    )
    uploads = table(
        spark,
        "cost_uploads",
        [{"csv_text": f"{HEADER}\n,York,,,,,,,,,,\n,Bath,,,,,5,,,,,"}],
    )
    for actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        merged = upsert_education_costs(costs, uploads, str(tmp_path)).select(
            "City", "Tuition_USD", "action"
        )
        assert_same_rows(
            merged, [("York", None, actions[0]), ("Bath", 5.0, actions[1])]
        )


def test_merge_shuffles_source_once_without_shuffling_target(
    spark, spread_out, tmp_path
):
    def build_prices(start, end, price):
        return spark.range(start, end).selectExpr(
            "string(id) AS name", "3D AS years", f"{price} AS price"
        )

    target = KeyedTable(
        spark, tmp_path, "name string, years double, price int", ["name", "years"]
    )
    target.upsert(build_prices(0, 60, 1), 0)
    target.upsert(build_prices(20, 40, 2), 1)
    merged, shuffle_count = collect_with_shuffle_count(
        spark, lambda: merge_into(target, build_prices(30, 70, 2))
    )
    expected_states = (
        [(1, "unchanged")] * 20
        + [(2, "unchanged")] * 20
        + [(2, "updated")] * 20
        + [(2, "inserted")] * 10
    )
    assert_same_rows(
        merged,
        [(str(index), 3.0, *state) for index, state in enumerate(expected_states)],
    )
    assert shuffle_count == 1


@pytest.mark.parametrize("broadcast_limit, buckets", [("10m", 8), ("-1", 8), ("-1", 3)])
def test_merge_handles_hash_collisions_and_edge_case_keys(
    spark, tmp_path, broadcast_limit, buckets
):
    schema = "country string, city string, years double, price int"
    target = KeyedTable(
        spark, tmp_path, schema, ["country", "city", "years"], compact_after=2
    )

    def merge(*rows):
        merged = merge_into(target, spark.createDataFrame(list(rows), schema))
        return merged.selectExpr("country", "city", "string(years)", "price", "action")

    # Hashing skips nulls, so ("X", None) and (None, "X") have the same hash.
    merge(("X", None, 0.0, 1), (None, None, None, 1), ("", "", float("nan"), 1))
    source_rows = [
        (None, "X", 0.0, 2),
        ("X", None, -0.0, 1),
        (None, None, None, None),
        ("", "", float("nan"), 3),
    ]
    expected_rows = [
        (None, "X", "0.0", 2),
        ("X", None, "0.0", 1),
        (None, None, None, None),
        ("", "", "NaN", 3),
    ]
    actions = ["inserted", "unchanged", "updated", "updated"]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.shuffle.partitions": buckets,
    }
    with temporary_settings(spark, settings):
        assert_same_rows(
            merge(*source_rows),
            [(*row, action) for row, action in zip(expected_rows, actions)],
        )
        for batch in (source_rows, []):
            assert_same_rows(
                merge(*batch), [(*row, "unchanged") for row in expected_rows]
            )


def test_restatement_rewrites_only_countries_with_changed_rate(spark, tmp_path):
    rates = [("UK", 2.0), ("UK", 4.0), ("UK", 0.0), ("USA", 1.0)]
    costs = table(
        spark,
        "education_costs",
        [{"country": country, "exchange_rate": rate} for country, rate in rates],
    )
    postings = table(
        spark,
        "job_postings",
        [{"country_name": name, "salary_min": 100.0} for name in ("UK", "USA")],
    )
    salaries = salary_table(spark, str(tmp_path))
    salaries.replace(normalize_salaries(postings, rate_lookup(costs)))
    files_before = set(salaries.read().inputFiles())

    unchanged_row = ("USA", 1.0, 1.0, 1, 0, 100.0, 100.0)
    assert_same_rows(
        restate_salaries(salaries, costs),
        [("UK", 2.0, 4.0, 1, 1, 50.0, 25.0), unchanged_row],
    )
    files_after = set(salaries.read().inputFiles())
    assert (
        files_before & files_after
        == {path for path in files_before if "USA" in path}
        != set()
    )
    assert_same_rows(
        restate_salaries(salaries, costs),
        [("UK", 4.0, 4.0, 1, 0, 25.0, 25.0), unchanged_row],
    )
    assert set(salaries.read().inputFiles()) == files_after


def interrupt_before_table_replace(path_suffix, job):
    """Run a job, injecting a failure just before it replaces the table whose path ends with `path_suffix`."""
    original_replace = SnapshotTable.replace

    def replace_or_fail(snapshot_table, df):
        if snapshot_table.versions.path.endswith(path_suffix):
            raise ConnectionError
        original_replace(snapshot_table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotTable, "replace", replace_or_fail)
        job()


def test_interrupted_company_repair_leaves_no_orphans_and_resumes_idempotently(
    spark, tmp_path
):
    paths = str(tmp_path / "dimension"), str(tmp_path / "fact")
    tables = CompanyTables(spark, *paths)
    members = [
        (" ACME  Co", 2),
        ("acme co", 7),
        ("Élan", 3),
        ("élan", 4),
        ("", 5),
        (" ", 6),
    ]
    tables.dimension.replace(
        spark.createDataFrame(members, tables.dimension.versions.schema)
    )
    tables.fact.replace(
        spark.createDataFrame([(7,), (7,), (2,), (4,)], ["company"]).to(
            tables.fact.versions.schema
        )
    )

    interrupt_before_table_replace(
        "dimension", lambda: repair_company_keys(spark, *paths)
    )
    assert_same_rows(tables.dimension.read(), members)
    repair_company_keys(spark, *paths)
    assert_same_rows(tables.replaced.read(), [(7, 2), (6, 5)])

    version = tables.fact.version()
    expected = [
        (2, " ACME  Co", 2, 3, 3),
        (3, "Élan", 3, 0, 0),
        (4, "élan", 4, 1, 1),
        (5, "", 5, 0, 0),
    ]
    assert_same_rows(repair_company_keys(spark, *paths), expected)
    assert tables.fact.version() == version


def test_interrupted_replay_recovers_each_posting_exactly_once(spark, tmp_path):
    costs = table(
        spark,
        "education_costs",
        [{"country": "UK", "city": "York", "exchange_rate": 2.0}],
    )
    city_company_pairs = [
        ("York", "A"),
        ("Bath", "B"),
        ("Bath", None),
        ("Hull", "A"),
        (None, "A"),
    ]
    postings = [
        {"city_name": city, "company": company, "salary_min": 10.0}
        for city, company in city_company_pairs
    ]
    mart = JobMart(spark, str(tmp_path))
    mart.build(costs, table(spark, "job_postings", postings))
    locations = [("York", ""), ("Bath", 1), ("York", 5), ("", 1), ("Bath", 2)]
    csv_texts = [
        HEADER
        + "".join(
            f"\nUK,{city},U,P,L,1,1,{index},1,1,1,5" for city, index in locations
        ),
        f"{HEADER}\nUK,Hull",
    ]
    uploads = table(spark, "cost_uploads", [{"csv_text": text} for text in csv_texts])

    interrupt_before_table_replace(
        "quarantine", lambda: replay_rejected_postings(uploads, str(tmp_path))
    )
    recovered = [
        (2, "recovered", 2, 2, 1, 5),
        (2, "recovered", 5, 2, 1, 5),
        (5, "recovered", 4, 1, 1, 5),
    ]
    pending = [(posting_no, "waiting", None, None, None, None) for posting_no in (3, 4)]
    assert_same_rows(
        replay_rejected_postings(uploads, str(tmp_path)), recovered + pending
    )
    assert sorted(row.location for row in mart.fact.read().collect()) == [1, 2, 4, 5]
