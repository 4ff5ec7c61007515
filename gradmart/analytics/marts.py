"""Aggregate reports over the education cost and job posting fact tables.

The fact tables repeat a location's rows once per matching territory. These reports aggregate by location first and then
apply that fan-out to the totals, which gives the same results as the fact tables without expanding the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.money import positive_or_null
from gradmart.operators.joins import Lookup, null_safe_join
from gradmart.operators.totals import subtotals
from gradmart.schemas import POSTING_TO_COST_LOCATION, COST_LOCATION_KEY
from gradmart.session import run_concurrently
from gradmart.warehouse.dimensions import count_territories_per_location, territory_keys
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup


def territory_scorecard(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return fact row counts, mean tuition and rent, employer count and mean salary per territory."""

    def build_metrics_lookup() -> Lookup:
        cost_metrics = costs.groupBy(*COST_LOCATION_KEY).agg(
            F.count("*").alias("cost_facts"),
            F.avg("tuition_usd").alias("mean_tuition"),
            F.avg("rent_usd").alias("mean_rent"),
        )
        by_location = _prepare_fact_postings(costs, postings).groupBy(
            *COST_LOCATION_KEY
        )
        job_metrics = by_location.agg(
            F.count("*").alias("job_facts"),
            F.count_distinct("company").alias("employers"),
            F.avg("pay").alias("mean_salary"),
        )
        joined = null_safe_join(cost_metrics, job_metrics, COST_LOCATION_KEY, "left")
        return Lookup(joined.fillna(0, ["job_facts", "employers"]), COST_LOCATION_KEY)

    territories, metrics_lookup = run_concurrently(
        costs.sparkSession, lambda: territory_keys(costs), build_metrics_lookup
    )
    locations = territories.select("TeritoryID", "Country", "City").toDF(
        "TeritoryID", *COST_LOCATION_KEY
    )
    return metrics_lookup.attach(locations, ["TeritoryID"]).withColumnsRenamed(
        {"country": "Country", "city": "City"}
    )


def salary_cube(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Aggregate job fact row counts and pay over every combination of country, category and contract time.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for country, 2 for category and 1 for contract time.
    """
    jobs, territory_counts = run_concurrently(
        costs.sparkSession,
        lambda: _prepare_fact_postings(costs, postings),
        lambda: Lookup(count_territories_per_location(costs), COST_LOCATION_KEY),
    )
    dimensions = {
        "country": "Country",
        "category": "JobCategory",
        "contract_time": "ContractTime",
    }
    by_dimensions = territory_counts.attach(jobs, ["posting_no"], "inner").groupBy(
        *dimensions
    )
    base_aggregates = by_dimensions.agg(
        F.sum("territories").alias("facts"),
        F.expr("sum(territories) FILTER (WHERE pay IS NOT NULL)").alias("paid"),
        F.expr("sum(double(pay) * territories)").alias("summed_pay"),
        F.max("pay").alias("top_pay"),
    )
    measures = [
        F.coalesce(F.sum("facts"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid_rows"),
        (F.sum("summed_pay") / F.sum("paid")).alias("mean_salary"),
        F.max("top_pay").alias("max_salary"),
    ]
    cube = subtotals(
        base_aggregates, list(dimensions), measures, cube=True
    ).withColumnsRenamed(dimensions)
    return cube.select(
        "rolled_up",
        *dimensions.values(),
        "fact_rows",
        "paid_rows",
        "mean_salary",
        "max_salary"
    )


def _prepare_fact_postings(costs: DataFrame, postings: DataFrame) -> DataFrame:
    converted = normalize_salaries(
        postings.filter(F.col("company").isNotNull()), rate_lookup(costs)
    )
    return converted.withColumn(
        "pay", positive_or_null("salary_mean_usd")
    ).withColumnsRenamed(POSTING_TO_COST_LOCATION)
