"""Test audits and reports on small inputs with hand-computed expected results."""

import json

from gradmart.analytics.study_costs import tuition_price_changes
from gradmart.audits import ingestion, money
from gradmart.ingest.pagination import crawl_study_cities
from gradmart.sources.countries import country_lookup
from gradmart.sources.search import RecordedTransport
from tests.support import assert_same_rows, day, results, table


def cities(spark, *names):
    return table(
        spark, "education_costs", [{"country": "UK", "city": name} for name in names]
    )


def test_foreign_salaries_use_median_exchange_rate_per_currency(spark):
    rates = [
        ("UK", 0.5),
        ("France", 0.75),
        ("Spain", 0.8),
        ("Spain", 90.0),
        ("Spain", 0.0),
        ("USA", 7.0),
    ]
    costs_df = table(
        spark,
        "education_costs",
        [{"country": country, "exchange_rate": rate} for country, rate in rates],
    )
    salary_rows = [
        {"salary_min": 800.0, "salary_currency": code}
        for code in ("GBP", "EUR", "USD", "JPY", None)
    ]
    postings_df = table(
        spark, "job_postings", [*salary_rows, {"salary_currency": "EUR"}]
    )
    expected = [
        (2, "UK", "EUR", 0.8, 1600, 1000),
        (3, "UK", "USD", 1.0, 1600, 800),
        (4, "UK", "JPY", None, 1600, None),
    ]
    assert_same_rows(
        money.own_currency_salaries(costs_df, postings_df, country_lookup(spark)),
        expected,
    )


def test_cost_outliers_require_minimum_group_size(spark):
    rents = [("UK", rent) for rent in [500.0] * 8 + [5000.0, 50_000.0, 5.0, 0.0]] + [
        ("Peru", 1.0),
        ("Peru", 900.0),
    ]
    costs_df = table(
        spark,
        "education_costs",
        [{"country": country, "rent_usd": rent} for country, rent in rents],
    )
    expected = [
        (10, "UK", "rent_usd", 50_000.0, 500.0, "high"),
        (11, "UK", "rent_usd", 5.0, 500.0, "low"),
    ]
    assert_same_rows(money.cost_outliers(costs_df), expected)


def test_crawl_completeness_counts_results_missed_after_page_limit_or_failure(
    spark, tmp_path
):
    def make_response(city, page, total_count, page_size, status=200):
        body = json.dumps({"count": total_count, "results": [{}] * page_size})
        return {
            "country_code": "gb",
            "city_name": city,
            "page": page,
            "status": status,
            "body": body,
        }

    recorded_responses = [
        make_response("London", page, 900, 50) for page in range(1, 7)
    ]
    recorded_responses += [
        make_response("York", 1, 70, 50),
        make_response("York", 2, 70, 20, 429),
        make_response("Bath", 1, 2, 3),
    ]
    transport = RecordedTransport(
        table(
            spark, "search_pages", [*recorded_responses, make_response("Bath", 2, 2, 0)]
        )
    )
    costs_df = cities(spark, "London", "York", "Bath", "Hull")
    expected = [
        ("gb", "London", 5, "page_limit", 250, 900, 650),
        ("gb", "York", 1, "http_error", 50, 70, 20),
        ("gb", "Bath", 1, "empty", 3, 2, 0),
        ("gb", "Hull", 0, "failed", 0, None, None),
    ]
    responses_df = crawl_study_cities(
        costs_df, country_lookup(spark), transport, str(tmp_path)
    )
    assert_same_rows(ingestion.crawl_completeness(responses_df), expected)


def test_invalid_documents_do_not_count_toward_freshness(spark):
    landings = [
        ("York", 14, results()),
        ("Bath", 6, results()),
        ("Bath", 20, "<html>"),
        ("Hull", 20, "{}"),
    ]
    rows = [
        {"file_name": f"gb_{city}_raw.json", "landed_at": day(offset), "body": body}
        for city, offset, body in landings
    ]
    costs_df = cities(spark, "York", "Bath", "Hull", "Ely")
    documents_df = table(spark, "landed_documents", rows)
    result_df = ingestion.landing_freshness(
        costs_df, country_lookup(spark), documents_df
    ).select("city", "weeks_behind", "state")
    expected = [
        ("York", 0, "current"),
        ("Bath", 2, "stale"),
        ("Hull", None, "unusable"),
        ("Ely", None, "never_landed"),
    ]
    assert_same_rows(result_df, expected)


def test_tuition_changes_use_previous_valid_price_per_offer(spark):
    prices = [
        ("Law", 0.0),
        ("Art", 70.0),
        ("Law", 100.0),
        ("Law", None),
        ("Law", 100.0),
        ("Law", 150.0),
    ]
    costs_df = table(
        spark,
        "education_costs",
        [{"program": program, "tuition_usd": price} for program, price in prices],
    )
    changes_df = tuition_price_changes(costs_df).select(
        "row_no", "previous_row_no", "change_ratio"
    )
    assert_same_rows(changes_df, [(3, 1, None), (6, 5, 1.5)])
