"""Test edge cases and shuffle behaviour of the demand reports."""

import re
from contextlib import nullcontext

import pytest

from gradmart.analytics.demand import jobs_near_study_cities, program_job_demand
from gradmart.session import temporary_settings
from tests.cluster import large_data_paths, stored_plans
from tests.support import assert_same_rows, day, table

parametrize_size_paths = pytest.mark.parametrize(
    "paths", [nullcontext, large_data_paths]
)


def make_city_costs(spark, *cities):
    return table(
        spark,
        "education_costs",
        [{"country": "UK", "city": city, "program": "Biology"} for city in cities],
    )


def make_posting_row(job_id, city, company, **overrides):
    return {
        "job_id": job_id,
        "city_name": city,
        "company": company,
        "latitude": -0.0,
        "longitude": 5.0,
        **overrides,
    }


def test_nearby_jobs_avoids_shuffle_for_counting_duplicate_coordinates(spark):
    postings_df = table(
        spark,
        "job_postings",
        [make_posting_row(str(n), "York", "Acme", latitude=n / 100) for n in range(9)],
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stored_plans(spark) as plans:
        result_df = jobs_near_study_cities(
            make_city_costs(spark, "York"), postings_df
        ).checkpoint()
    assert_same_rows(result_df, [("UK", "York", 0.04, 5.0, 9, 1)])
    shuffles = [
        line
        for line in "".join(plans).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not [
        line for line in shuffles if "(latitude#" in line or " _value#" in line
    ]


@parametrize_size_paths
def test_nearby_jobs_counts_distinct_job_ids_at_same_coordinates(spark, paths):
    same_location_rows = [
        make_posting_row(job_id, "York", "Acme")
        for job_id in ("a", "a", "b", "c", None)
    ]
    missing_company_rows = [
        make_posting_row("d", "York", "Unknown"),
        make_posting_row("", "Bath", None),
        make_posting_row("e", None, ""),
    ]
    nulled_latitude_rows = [
        make_posting_row("f", "Hull", "Beta", fetched_at=day(1), latitude=None),
        make_posting_row("f", "Hull", "Beta"),
    ]
    postings_df = table(
        spark,
        "job_postings",
        same_location_rows + missing_company_rows + nulled_latitude_rows,
    )
    costs_df = make_city_costs(spark, "York", "York", "Bath", "Hull", None)
    with paths(spark):
        actual = jobs_near_study_cities(
            costs_df, postings_df.union(postings_df)
        ).collect()
        assert not jobs_near_study_cities(
            costs_df, postings_df.filter("job_id IS NULL")
        ).collect()
    assert_same_rows(
        actual, [("UK", city, 0.0, 5.0, 6, 2) for city in ("York", "Bath")]
    )
    assert {str(row.latitude) for row in actual} == {"0.0"}


def test_postings_are_shuffled_by_job_id_only(spark):
    postings_df = table(
        spark,
        "job_postings",
        [make_posting_row(job_id, "York", "Acme", title="Biology") for job_id in "aab"],
    )
    with stored_plans(spark) as plans:
        result_df = program_job_demand(make_city_costs(spark, "York"), postings_df)
    assert_same_rows(result_df, [("UK", "York", "Biology", 2, 2, 1)])
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", "".join(plans))
    )
    assert [keys for keys in shuffle_keys if "job_id" in keys] == ["job_id"]


@parametrize_size_paths
def test_demand_uses_latest_record_even_with_null_fields(spark, paths):
    company_by_job_id = {
        "a": "Acme",
        "A": "Acme",
        "": "Unknown",
        "b": None,
        None: "Beta",
        "untitled": "Beta",
        "moved": "Beta",
    }
    initial_rows = [
        make_posting_row(job_id, "York", company, title="Biology tutor")
        for job_id, company in company_by_job_id.items()
    ]
    updated_rows = [
        make_posting_row("untitled", "York", "Beta", fetched_at=day(1)),
        make_posting_row(
            "moved", None, "Beta", fetched_at=day(1), title="Biology tutor"
        ),
    ]
    postings_df = table(spark, "job_postings", updated_rows + initial_rows)
    costs_df = make_city_costs(spark, "York", "York", None)
    with paths(spark):
        assert_same_rows(
            program_job_demand(costs_df, postings_df.union(postings_df)),
            [("UK", "York", "Biology", 5, 4, 1)],
        )
        null_id_df = postings_df.filter("job_id IS NULL")
        assert_same_rows(
            program_job_demand(costs_df, null_id_df),
            [("UK", "York", "Biology", 0, 0, 0)],
        )
