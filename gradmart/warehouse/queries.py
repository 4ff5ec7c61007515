"""Query entry points that build and load warehouse tables from a directory of input tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.session import run_concurrently, scratch_folder
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.tables import AppendTable, new_load_name
from gradmart.warehouse import daily_rates, dimensions, facts, integrity, salaries
from gradmart.warehouse.star import Warehouse, build_star


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's salary bounds and midpoint in whole US dollars, using its country's first exchange rate."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    normalized_postings = salaries.normalize_salaries(
        postings, salaries.rate_lookup(costs)
    )
    return normalized_postings.select(
        "posting_no",
        "exchange_rate",
        "salary_min_usd",
        "salary_max_usd",
        "salary_mean_usd",
    )


def salaries_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary midpoint in USD, using the rate for the posting's currency as of the posting date."""
    return daily_rates.convert_salaries_at_daily_rates(
        *read_inputs(spark, data_dir, "job_postings", "exchange_rates")
    )


def dim_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the territory dimension: one row per location and living-cost index, with mean posting coordinates."""
    return dimensions.dim_territory(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def dim_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study-program dimension."""
    return dimensions.dim_major(read_input(spark, data_dir, "education_costs"))


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension."""
    return dimensions.dim_companies(read_input(spark, data_dir, "job_postings"))


def dim_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of contract times and job categories."""
    return dimensions.dim_attributes(read_input(spark, data_dir, "job_postings"))


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension: one row per distinct exchange rate, with a currency code."""
    return dimensions.dim_currency(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the posting date dimension."""
    return dimensions.dim_date(read_input(spark, data_dir, "job_postings"))


def fact_education_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the education cost fact table, with foreign keys to program, territory and currency."""
    costs = read_input(spark, data_dir, "education_costs")
    return facts.fact_education_cost(
        costs, *run_concurrently(spark, *_get_cost_dimension_builders(costs))
    )


def fact_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job posting fact table, with USD salaries and foreign keys to territory, company, attributes and date."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    rates, *dimension_dfs = run_concurrently(
        spark,
        partial(salaries.rate_lookup, costs),
        *_get_posting_dimension_builders(costs, postings)
    )
    return facts.fact_job_postings(
        salaries.normalize_salaries(postings, rates), *dimension_dfs
    )


def trace_cost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys for each cost row, to trace fact rows back to their source."""
    costs = read_input(spark, data_dir, "education_costs")
    costs_with_keys = facts.with_cost_keys(
        costs, *run_concurrently(spark, *_get_cost_dimension_builders(costs))
    )
    return costs_with_keys.selectExpr(
        "row_no", "location AS TeritoryID", "UniversitiesID", "CurrencyID"
    )


def trace_posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys for each posting (null if unmatched), to trace fact rows back to their source."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    postings_with_keys = facts.with_posting_keys(
        postings,
        *run_concurrently(spark, *_get_posting_dimension_builders(costs, postings))
    )
    return postings_with_keys.selectExpr(
        "posting_no", "location AS TeritoryID", "CompaniesID", "ContractTypeID"
    )


def rejected_job_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the postings excluded from the job fact and return them with the rejection reason."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    quarantine = AppendTable(
        spark, scratch_folder(spark, "rejected-postings"), facts.REJECTED_POSTING_FIELDS
    )
    quarantine.append(
        facts.get_rejected_job_facts(postings, facts.build_location_lookup(costs))
    )
    return quarantine.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, verify its keys, and reconcile the job fact with its source per country."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    star_tables = build_star(costs, postings)
    integrity.verify_keys(star_tables)
    return integrity.reconcile_job_fact(star_tables, costs, postings)


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a warehouse load after four tables, resume it, and report which run wrote each table."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    load = new_load_name()
    written_by_run = F.lit(None).cast("int")
    for run_number, max_tables in enumerate((4, None, None), 1):
        written_tables = warehouse.append(costs, postings, load, max_tables)
        written_by_run = F.when(
            F.col("table_name").isin(written_tables), run_number
        ).otherwise(written_by_run)
    return warehouse.summary(load).select(
        "table_name", "load_order", written_by_run.alias("written_by_run"), "row_count"
    )


def _get_cost_dimension_builders(costs: DataFrame) -> list[Callable[[], DataFrame]]:
    builders = (
        dimensions.territory_keys,
        dimensions.dim_major,
        dimensions.currency_keys,
    )
    return [partial(builder, costs) for builder in builders]


def _get_posting_dimension_builders(
    costs: DataFrame, postings: DataFrame
) -> list[Callable[[], DataFrame]]:
    return [
        partial(dimensions.territory_keys, costs),
        partial(dimensions.dim_companies, postings),
        partial(dimensions.dim_attributes, postings),
    ]
