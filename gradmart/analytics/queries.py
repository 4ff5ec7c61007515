"""Query entry points that run each report against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.analytics import (
    demand,
    employers,
    estimates,
    marts,
    pay,
    payback,
    study_costs,
    trends,
)
from gradmart.session import scratch_folder
from gradmart.sources.inputs import read_input, read_inputs


def study_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study offer's payback period: its total cost in years of the city's median pay."""
    offers = payback.study_payback(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )
    return offers.select(
        "row_no", "total_cost", "paid_adverts", "median_pay", "payback_years"
    )


def best_payback_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five universities with the shortest payback period per program and degree level."""
    return payback.best_payback_programs(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def cost_pay_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities on the Pareto frontier of study cost and local pay per degree level."""
    return payback.cost_pay_frontier(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def city_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by pay adjusted for living costs, with rent as a share of pay."""
    return payback.city_affordability(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def living_cost_pay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between city pay and cost of living per country."""
    return payback.living_cost_pay_correlation(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def study_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total study cost by university, city, country and overall."""
    return study_costs.study_cost_rollup(read_input(spark, data_dir, "education_costs"))


def tuition_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median bachelor's, master's and doctoral tuition per country and program."""
    return study_costs.tuition_by_level(read_input(spark, data_dir, "education_costs"))


def tuition_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in an offer's tuition between consecutive loads."""
    return study_costs.tuition_price_changes(
        read_input(spark, data_dir, "education_costs")
    )


def program_job_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the local adverts whose title mentions each program taught in a city."""
    return demand.program_job_demand(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def jobs_near_study_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts and employers within commuting distance of each study city."""
    return demand.jobs_near_study_cities(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study cost and salary metrics for each territory."""
    return marts.territory_scorecard(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the job fact table over every combination of country, category and contract time."""
    return marts.salary_cube(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def city_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact USD pay percentiles per city over deduplicated adverts."""
    return pay.city_salary_percentiles(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def monthly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median USD pay by month for each country and job category."""
    return pay.monthly_salary_trend(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def title_word_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay premium of each job title word relative to the national median."""
    return pay.title_word_pay_premium(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten employers by advert count, with city count and mean pay."""
    return employers.top_employers(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure employer concentration in each city's job market."""
    return employers.employer_concentration(read_input(spark, data_dir, "job_postings"))


def daily_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new adverts per country and day, with a rolling 7-day total and week-over-week growth."""
    return trends.daily_posting_trend(read_input(spark, data_dir, "job_postings"))


def advert_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advert retention for cohorts defined by first fetch week."""
    return trends.advert_retention(read_input(spark, data_dir, "job_postings"))


def weekly_posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts opened, closed and relisted week over week, per country."""
    return trends.weekly_posting_changes(read_input(spark, data_dir, "job_postings"))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct adverts and employers per country and category, with totals."""
    return estimates.approx_distinct_postings(
        read_input(spark, data_dir, "job_postings")
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of USD pay per country and category."""
    return estimates.approx_salary_quantiles(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent employers by share of postings, with estimated counts."""
    return estimates.approx_frequent_employers(
        read_input(spark, data_dir, "job_postings")
    )


def approx_rolling_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling four-week and cumulative distinct adverts per country from stored weekly sketches."""
    sketch_store = estimates.WeeklySketchStore(
        spark, scratch_folder(spark, "weekly-summaries")
    )
    sketch_store.add(read_input(spark, data_dir, "job_postings"))
    return sketch_store.rolling_adverts()
