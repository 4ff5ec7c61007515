"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from gradmart.analytics import estimates, queries
from gradmart.warehouse.sql import CONVERTED_POSTINGS
from tests.support import assert_same_rows, read_rows, run_sql, table


def is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def many_postings(spark):
    """Generate 100,000 job IDs, each appearing in two of ten weeks, to exceed a sketch's exact-mode capacity."""
    return spark.range(200_000).selectExpr(
        "string(id % 100000) AS job_id",
        "'UK' AS country_name",
        "string(id % 2) AS category",
        "if(id % 3 = 0, 'Big', if(id % 400 = 1, 'Medium', string(id))) AS company",
        "TIMESTAMP_NTZ '2026-06-01 00:00:00' + make_dt_interval(int(id div 20000) * 7) AS fetched_at",
    )


def test_distinct_counts(spark, tables_dir):
    expected = run_sql(
        """SELECT 2 - grouping(country_name) - grouping(category), country_name, category,
                  count(*), count(DISTINCT job_id), count(DISTINCT company)
           FROM job_postings GROUP BY ROLLUP (country_name, category)""",
        tables_dir,
    )
    assert_same_rows(
        queries.approx_distinct_postings(spark, tables_dir), expected.fetchall()
    )


def test_distinct_counts_above_sketch_capacity_ignore_duplicates_and_partitioning(
    spark, spread_out
):
    postings_df = many_postings(spark)
    baseline = (
        estimates.approx_distinct_postings(postings_df.coalesce(1))
        .drop("posting_rows")
        .collect()
    )
    assert all(
        is_within_tolerance(row.adverts, 50_000 if row.depth == 2 else 100_000)
        for row in baseline
    )
    duplicated_df = postings_df.union(postings_df).repartition(5)
    assert_same_rows(
        estimates.approx_distinct_postings(duplicated_df).drop("posting_rows"), baseline
    )


def test_quantiles_are_within_rank_error_bound(spark, tables_dir):
    statement = f"""SELECT country_name, category, list(salary_mean_usd ORDER BY salary_mean_usd)
                    FROM ({CONVERTED_POSTINGS}) WHERE salary_mean_usd > 0 GROUP BY ALL"""
    salaries = {
        (country, category): values
        for country, category, values in run_sql(statement, tables_dir).fetchall()
    }
    rows = queries.approx_salary_quantiles(spark, tables_dir).collect()
    assert {row[:2]: row.paid_rows for row in rows} == {
        group: len(values) for group, values in salaries.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:]):
            ranks = range(
                bisect_left(salaries[row[:2]], estimate) + 1,
                bisect_right(salaries[row[:2]], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.paid_rows) <= 0.01 * row.paid_rows + 1
                for rank in ranks
            )


def test_quantile_sketches_merge_across_partitions(spark, spread_out):
    columns = (
        "id AS posting_no",
        "'UK' AS country_name",
        "'IT' AS category",
        "double(id) AS salary_min",
    )
    postings_df = spark.range(1, 200_001, numPartitions=16).selectExpr(
        *columns, "double(NULL) AS salary_max"
    )
    (row,) = estimates.approx_salary_quantiles(
        table(spark, "education_costs", []), postings_df
    ).collect()
    assert row.paid_rows == 200_000
    assert all(
        abs(estimate - quantile * 200_000) <= 2000
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:])
    )


def assert_frequent_employers(rows, exact_counts):
    total = exact_counts.total()
    reported_companies = {row.company for row in rows}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= reported_companies
    assert all(exact_counts[name] >= 0.001 * total for name in reported_companies)
    for row in rows:
        assert (
            row.total_rows == total
            and abs(row.estimated_rows - exact_counts[row.company]) <= 0.001 * total
        )


def test_frequent_employers(spark, tables_dir):
    counts = Counter(
        row["company"]
        for row in read_rows(tables_dir, "job_postings")
        if row["company"] is not None
    )
    assert_frequent_employers(
        queries.approx_frequent_employers(spark, tables_dir).collect(), counts
    )


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark, spread_out):
    postings_df = many_postings(spark)
    counts = Counter(dict(postings_df.groupBy("company").count().collect()))
    assert_frequent_employers(
        estimates.approx_frequent_employers(postings_df).collect(), counts
    )


def test_rolling_adverts(spark, tables_dir):
    weekly_job_ids = defaultdict(list)
    for row in read_rows(tables_dir, "job_postings"):
        if row["job_id"] is not None:
            week_start = row["fetched_at"].date() - timedelta(
                days=row["fetched_at"].weekday()
            )
            weekly_job_ids[row["country_name"], week_start].append(row["job_id"])

    def count_distinct_jobs(row, window_days):
        ids_in_window = (
            ids
            for (country, week), ids in weekly_job_ids.items()
            if country == row[0] and 0 <= (row[1] - week).days < window_days
        )
        return len(set().union(*ids_in_window))

    rows = queries.approx_rolling_adverts(spark, tables_dir).collect()
    assert {row[:2]: row.posting_rows for row in rows} == {
        key: len(ids) for key, ids in weekly_job_ids.items()
    }
    for row in rows:
        assert is_within_tolerance(
            row.adverts_4_weeks, count_distinct_jobs(row, 28)
        ) and is_within_tolerance(row.adverts_to_date, count_distinct_jobs(row, 999))


def test_weekly_sketches_merge_across_batches_with_bounded_size(spark, tmp_path):
    store = estimates.WeeklySketchStore(spark, str(tmp_path))
    postings_df = many_postings(spark)
    for batch_id in ("0", "1", "1"):
        store.add(postings_df.filter(F.col("category") == batch_id), f"part-{batch_id}")
    latest_week = store.rolling_adverts().orderBy(F.desc("week_start")).first()
    assert (
        latest_week.posting_rows == 20_000
        and is_within_tolerance(latest_week.adverts_4_weeks, 80_000)
        and is_within_tolerance(latest_week.adverts_to_date, 100_000)
    )
    assert store.table.read().agg(F.max(F.length("ids"))).first()[0] < 20_000
