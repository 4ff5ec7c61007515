"""Tests for the models on held-out rows and with little or no training data."""

import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradmart.models import (
    amounts,
    careers,
    categories,
    forecast,
    occupations,
    queries,
    segments,
)
from gradmart.operators.ridge import fit_term_effects
from gradmart.sources.inputs import read_input, read_inputs
from tests.cluster import stored_plans
from tests.support import (
    assert_same_rows,
    day,
    read_rows,
    run_sql,
    get_sample_dir,
    table,
)


def median_abs_log_error(pairs):
    return median(abs(math.log(predicted / actual)) for predicted, actual in pairs)


def test_salary_model_beats_national_median_without_label_leakage(spark, sample_dir):
    costs, postings = read_inputs(spark, sample_dir, "education_costs", "job_postings")
    predictions = amounts.impute_missing_salaries(costs, postings)
    rows = predictions.rows.collect()
    report = predictions.report.first()
    error = median_abs_log_error(
        (row.predicted_pay, row.pay) for row in rows if row.split == "test"
    )
    assert (
        error == pytest.approx(report.model_score, rel=0.02)
        and error < 0.6 * report.baseline_score
    )

    perturbed_salary = F.col("salary_max") * F.when(
        F.col("job_id").rlike("[01]$"), 2
    ).otherwise(1)
    rerun_df = amounts.impute_missing_salaries(
        costs, postings.withColumn("salary_max", perturbed_salary).repartition(3)
    ).rows
    assert dict(rerun_df.select("job_id", "predicted_pay").collect()) == {
        row.job_id: row.predicted_pay for row in rows
    }


def test_tuition_model_beats_national_median(spark, sample_dir):
    country_by_row = {
        row["row_no"]: row["country"]
        for row in read_rows(sample_dir, "education_costs")
    }
    rows = queries.estimate_missing_tuition(spark, sample_dir).collect()
    train_tuitions = defaultdict(list)
    for row in rows:
        if row.split == "train":
            train_tuitions[country_by_row[row.row_no]].append(row.tuition_usd)
    test_rows = [
        row
        for row in rows
        if row.split == "test" and country_by_row[row.row_no] in train_tuitions
    ]
    baseline_error = median_abs_log_error(
        (median(train_tuitions[country_by_row[row.row_no]]), row.tuition_usd)
        for row in test_rows
    )
    assert (
        median_abs_log_error(
            (row.predicted_tuition, row.tuition_usd) for row in test_rows
        )
        < 0.6 * baseline_error
    )
    assert len(rows) == len(country_by_row) and all(
        row.row_no % 5 == 0 for row in test_rows
    )


@pytest.mark.parametrize(
    "query", [queries.impute_missing_salaries, queries.estimate_missing_tuition]
)
def test_predicted_amounts_are_positive_and_finite_on_edge_cases(
    spark, awkward_dir, spread_out, query
):
    assert all(0 < row[-1] < math.inf for row in query(spark, awkward_dir).collect())


@pytest.mark.parametrize(
    ("tuitions", "expected"), [([None, 0.0, -1.0], 1.0), ([700.0, None], 700.0)]
)
def test_tuition_model_handles_little_or_no_training_data(spark, tuitions, expected):
    costs = table(
        spark, "education_costs", [{"tuition_usd": tuition} for tuition in tuitions]
    )
    assert {
        row.predicted_tuition
        for row in amounts.estimate_missing_tuition(costs).rows.collect()
    } == {expected}


def build_unique_word_sql(number_expr):
    """Return a SQL expression that maps each number to a unique synthetic word."""
    return f"translate(string({number_expr}), '0123456789', 'abcdefghij')"


def test_tuition_model_fits_high_cardinality_programs(spark):
    tuition_expr = "1000 * exp(pmod(hash(id div 5), 200) / 100) * if(id = 1, 100, 1) AS tuition_usd"
    df = spark.range(100_000).selectExpr(
        "id AS row_no", f"{build_unique_word_sql('id div 5')} AS program", tuition_expr
    )
    report = amounts.estimate_missing_tuition(
        df.to(table(spark, "education_costs", []).schema)
    ).report.first()
    assert (
        report.model_score < 0.3 * report.baseline_score
        and report.implausible_rows == 1
    )


def test_salary_and_category_models_fit_large_title_vocabulary(spark):
    df = spark.range(200_000).selectExpr(
        "id AS posting_no",
        "string(id) AS job_id",
        f"'senior ' || {build_unique_word_sql('id div 10')} AS title",
        "1000 * exp(pmod(hash(id div 10), 200) / 100) AS salary_min",
        "string(pmod(hash(id div 10), 12)) AS category",
    )
    postings = df.filter("id % 10 IN (1, 2, 3, 4)").to(
        table(spark, "job_postings", []).schema
    )
    report = amounts.impute_missing_salaries(
        table(spark, "education_costs", []), postings
    ).report.first()
    assert report.model_score < 0.4 * report.baseline_score
    assert categories.classify_job_category(postings).report.first().model_score == 1


def test_term_effects_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(0)
    design = rng.random((60, 8)) < 0.4
    weights = rng.integers(1, 5, 60)
    targets = rng.normal(size=60)
    entries = [
        (int(row), int(term), int(weights[row]), float(targets[row]))
        for row, term in np.argwhere(design)
    ]
    effects = fit_term_effects(
        spark.createDataFrame(entries, ["example", "term", "weight", "target"]),
        2.0,
        1e-4,
    )
    expected = np.linalg.solve(
        design.T * weights @ design + 2 * np.eye(8), design.T * weights @ targets
    )
    assert [row.effect for row in sorted(effects.collect())] == pytest.approx(
        expected, abs=1e-3
    )


def test_gradient_step_shuffles_only_per_term_sums(spark):
    entries = spark.range(60).selectExpr(
        "id DIV 3 AS example", "id % 7 AS term", "1 AS weight", "id DIV 3 AS target"
    )
    with stored_plans(spark) as plans:
        fit_term_effects(entries, 1.0, max_steps=2)
    assert (
        plans[-1].count("Exchange hashpartitioning")
        == plans[-1].count("Exchange hashpartitioning(term")
        == 1
    )


def test_model_query_writes_evaluation_report(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(queries.REPORTS_SETTING, str(tmp_path))
    queries.classify_job_category(session, awkward_dir)
    assert spark.read.parquet(str(tmp_path / "category")).first().metric == "accuracy"


def test_category_classifier_exceeds_accuracy_threshold(spark, sample_dir):
    predictions = categories.classify_job_category(
        read_input(spark, sample_dir, "job_postings")
    )
    is_correct = [
        row.category == row.predicted_category
        for row in predictions.rows.collect()
        if row.split == "test"
    ]
    assert (
        0.8
        < sum(is_correct) / len(is_correct)
        == pytest.approx(predictions.report.first().model_score)
    )


def test_category_classifier_predicts_only_training_labels(spark):
    cases = [
        ("2", "Data Engineer", "IT", "IT"),
        ("3", "Software Engineer", "IT", "IT"),
        ("4", "Ward Nurse", "Care", "Care"),
        ("10", "WARD   nurse", "Only in test", "Care"),
        ("5", None, None, "IT"),
        ("6", "nurse", "unknown", "Care"),
    ]
    postings = table(
        spark,
        "job_postings",
        [dict(zip(("job_id", "title", "category"), row)) for row in cases],
    )
    actual = categories.classify_job_category(postings).rows.select(
        "job_id", "predicted_category"
    )
    assert_same_rows(actual, [(row[0], row[3]) for row in cases])


def test_segments_are_compact_ordered_and_deterministic(spark, sample_dir):
    costs = read_input(spark, sample_dir, "education_costs")
    cities = segments.segment_study_cities(costs).collect()
    features = np.array([row[2:5] for row in cities])
    labels = np.array([row.segment - 1 for row in cities])
    points = (np.log(features) - np.log(features).mean(axis=0)) / np.log(features).std(
        axis=0
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert (
        np.diff([features[labels == label, 0].mean() for label in range(5)]) > 0
    ).all()
    assert_same_rows(segments.segment_study_cities(costs.repartition(3)), cities)


@pytest.mark.parametrize(
    "tuitions", [[1.0], [1.0, 2.0], [1.0] * 60 + [1.001, 1.002, 1.003, 9000.0]]
)
def test_one_segment_per_distinct_point_when_fewer_than_k(spark, tuitions):
    shared_fields = {"country": "UK", "rent_usd": 0.1, "living_cost_index": 0.3}
    cities = [
        {**shared_fields, "city": str(index), "tuition_usd": tuition}
        for index, tuition in enumerate(tuitions)
    ]
    costs = table(spark, "education_costs", cities)
    actual = (
        segments.segment_study_cities(costs)
        .select("median_tuition", "segment")
        .distinct()
    )
    assert_same_rows(
        actual,
        [
            (tuition, segment)
            for segment, tuition in enumerate(sorted(set(tuitions)), 1)
        ],
    )


def test_forecast_beats_training_mean(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = queries.forecast_weekly_adverts(spark, data_dir).collect()
    statement = f"""
        WITH past AS (SELECT *, date_trunc('week', fetched_at) AS monday FROM job_postings
                      WHERE fetched_at < DATE '{min(row.week_start for row in rows)}' AND job_id IS NOT NULL)
        SELECT country_name, count(DISTINCT (monday, job_id)) / (SELECT count(DISTINCT monday) FROM past)
        FROM past GROUP BY 1"""
    train_means = dict(run_sql(statement, data_dir).fetchall())
    baseline_error = sum(
        abs(row.actual - train_means.get(row.country_name, 0)) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.7 * baseline_error


def test_forecast_extrapolates_linear_trend_regardless_of_holdout_data(spark):
    train_rows = [
        {"job_id": str(n), "fetched_at": day(7 * week)}
        for week in range(4)
        for n in range(week + 1)
    ]
    holdout_rows = [
        {"job_id": "x", "fetched_at": day(28)},
        {"country_name": "Peru", "fetched_at": day(49)},
    ]
    expected = [
        ("UK", day(7 * week).date(), int(week == 4), week + 1.0) for week in range(4, 8)
    ]
    expected += [("Peru", day(7 * week).date(), 0, 0.0) for week in range(4, 8)]
    assert_same_rows(
        forecast.forecast_weekly_adverts(
            table(spark, "job_postings", train_rows + holdout_rows)
        ),
        expected,
    )


def adverts(spark, *groups):
    """Build a job postings DataFrame from (count, title, salary) tuples."""
    rows = [
        {"title": title, "salary_min": salary}
        for count, title, salary in groups
        for _ in range(count)
    ]
    return table(
        spark,
        "job_postings",
        [{**row, "job_id": str(index)} for index, row in enumerate(rows)],
    )


def test_title_variants_map_to_same_occupation(spark):
    variants = {
        "(Remote) SENIOR  Data Analyst, Finance": ("data analyst", "senior"),
        "Data Analist": ("data analyst", None),
        "Data Analyst データ ★": ("data analyst", None),
        "Lead Data Engineer - 12 month contract": ("data engineer", "lead"),
        "Data Analyst and Data Engineer": ("data engineer", None),
        "Team Lead": ("team lead", None),
        "Unknown": (None, None),
        "***": (None, None),
    }
    common_titles = {
        "Data Analyst": ("data analyst", None),
        "Data Engineer": ("data engineer", None),
    }
    postings = adverts(
        spark,
        *(
            (10 if title in common_titles else 1, title, 1.0)
            for title in [*common_titles, *variants, None]
        ),
    )
    assert {
        row.title: row[1:3] for row in occupations.title_occupations(postings).collect()
    } == variants | common_titles


def test_occupation_is_extracted_from_any_position_in_title(spark):
    titles = {
        "Remote - Nurse": ("nurse", None),
        "Remote - Data Analyst": ("data analyst", None),
        "URGENT: Welder": ("welder", None),
        "Senior, Data Analyst": ("data analyst", "senior"),
        "Leeds | Nurse (Junior)": ("nurse", "junior"),
        "Baker, Leeds": ("baker", None),
        "Part Time / Remote": (None, None),
    }
    engineer_counts = {
        "Engineer": 50,
        "Civil Engineer": 2,
        "Sound Engineer": 3,
        "Data Engineer": 10,
    }
    postings = adverts(
        spark,
        *(
            (engineer_counts.get(title, 1), title, 1.0)
            for title in [*titles, *engineer_counts]
        ),
    )
    expected = titles | {title: (title.lower(), None) for title in engineer_counts}
    assert {
        row.title: row[1:3] for row in occupations.title_occupations(postings).collect()
    } == expected


def test_sample_has_thirty_occupations_and_no_program_associations(spark):
    data_dir = get_sample_dir("sf0.1")
    assert (
        queries.group_titles_by_occupation(spark, data_dir)
        .select("occupation")
        .dropna()
        .distinct()
        .count()
        == 30
    )
    paths = queries.program_career_paths(spark, data_dir).collect()
    assert len(paths) >= 30 and not any(path.occupation for path in paths)


def test_career_matching_prefers_association_over_volume_and_ignores_chance(spark):
    nurses = [(20, "Nurse, Nursing"), (10, "Nurse, Law"), (20, "Nurse")]
    analysts = [(30, "Analyst, Nursing"), (105, "Analyst, Law"), (365, "Analyst")]
    postings = adverts(
        spark, *((count, title, 1.0) for count, title in nurses + analysts)
    )
    cost_fields = dict.fromkeys(
        ("duration_years", "tuition_usd", "rent_usd", "visa_fee_usd", "insurance_usd"),
        1.0,
    )
    costs = table(
        spark,
        "education_costs",
        [{**cost_fields, "program": name} for name in ("Nursing", "Law")],
    )
    matched = careers.match_programs_to_careers(costs, postings).select(
        "program", "main_career", "careers"
    )
    assert_same_rows(matched, [("Nursing", "nurse", 1), ("Law", None, 0)])


def test_expected_pay_includes_postings_that_do_not_mention_program(spark):
    postings = adverts(
        spark,
        (5, "Actuary, Statistics", None),
        (4, "Actuary", 300.0),
        (11, "Clerk", 100.0),
    )
    cost_fields = {
        "duration_years": 1.0,
        "tuition_usd": 400.0,
        "rent_usd": 0.0,
        "visa_fee_usd": 0.0,
        "insurance_usd": 0.0,
    }
    programs = [("UK", "STATISTICS"), ("UK", "Drama"), ("Peru", "Statistics")]
    costs = table(
        spark,
        "education_costs",
        [
            {**cost_fields, "country": country, "program": name}
            for country, name in programs
        ],
    )

    matched = careers.match_programs_to_careers(costs, postings)
    expected = [
        ("STATISTICS", "actuary", 9, 200.0, 2.0),
        ("Drama", None, 0, 100.0, 4.0),
        ("Statistics", "actuary", 9, None, None),
    ]
    columns = (
        "program",
        "main_career",
        "career_adverts",
        "expected_pay",
        "payback_years",
    )
    assert_same_rows(matched.select(*columns), expected)
    assert_same_rows(
        careers.program_career_paths(costs, postings),
        [("statistics", "actuary", 5, 9, 1.0, 20 / 9, 5)],
    )
    expected_pay = [("actuary", "UK", 300.0, 3.0, 4), ("clerk", "UK", 100.0, 1.0, 11)]
    assert_same_rows(
        occupations.occupation_pay_by_country(costs, postings), expected_pay
    )
