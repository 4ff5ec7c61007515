"""Query entry points that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.audits import ingestion, money, profiles, repeats
from gradmart.ingest.pagination import crawl_study_cities
from gradmart.session import scratch_folder
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.search import RecordedTransport


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's code, currency and applied exchange rate, with a summary of its quoted rates."""
    return money.country_rates(
        *read_inputs(spark, data_dir, "education_costs", "country_mapping")
    )


def currency_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings whose currency differs from their country's."""
    return money.currency_mismatch_audit(
        *read_inputs(spark, data_dir, "job_postings", "country_mapping")
    )


def own_currency_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored and corrected USD salaries of foreign-currency postings."""
    inputs = read_inputs(
        spark, data_dir, "education_costs", "job_postings", "country_mapping"
    )
    return money.own_currency_salaries(*inputs)


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tuition, rent, visa and insurance costs that are outliers for their country."""
    return money.cost_outliers(read_input(spark, data_dir, "education_costs"))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts whose pay is an outlier for their country and category."""
    return money.salary_outliers(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the recorded responses and report each city's missed posting count and stop reason."""
    costs, mapping, pages = read_inputs(
        spark, data_dir, "education_costs", "country_mapping", "search_pages"
    )
    responses = crawl_study_cities(
        costs, mapping, RecordedTransport(pages), scratch_folder(spark, "crawl")
    )
    return ingestion.crawl_completeness(responses)


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of weekly runs since a usable document last landed for each staged city."""
    inputs = read_inputs(
        spark, data_dir, "education_costs", "country_mapping", "landed_documents"
    )
    return ingestion.landing_freshness(*inputs)


def cost_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column for nulls, distinct values, padding and invalid amounts."""
    return profiles.cost_column_profile(read_input(spark, data_dir, "education_costs"))


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types returned by the search service each week."""
    return profiles.json_field_drift(read_input(spark, data_dir, "landed_documents"))


def repeated_postings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate job IDs inflate the job fact table, by duplicate type."""
    return repeats.repeated_postings_audit(read_input(spark, data_dir, "job_postings"))


def company_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names that likely refer to the same employer."""
    return repeats.company_name_matches(read_input(spark, data_dir, "job_postings"))
