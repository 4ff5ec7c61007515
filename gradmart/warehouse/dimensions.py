"""The six dimensions. Surrogate keys are consecutive from 1 in first-occurrence order; strings are compared exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import date_key, format_iso_date, posting_date
from gradmart.functions.money import coerce_rate, currency_or_usd
from gradmart.operators.joins import Lookup
from gradmart.operators.numbering import surrogate_keys
from gradmart.operators.picking import first_row_per_key
from gradmart.schemas import COST_LOCATION_KEY
from gradmart.session import run_concurrently
from gradmart.warehouse.salaries import get_first_exchange_rates

# The only contract type in the warehouse; Polish for "fetched from the API".
CONTRACT_TYPE_NAME = "Pobrane z API"

# Natural key columns of each dimension, mapped from source name to dimension column name.
TERRITORY_COLUMNS = {
    "country": "Country",
    "city": "City",
    "living_cost_index": "LivingCostIndex",
}
MAJOR_COLUMNS = {
    "university": "UniversityName",
    "program": "Program",
    "level": "Degree",
    "duration_years": "Duration_Years",
}
ATTRIBUTE_COLUMNS = {"contract_time": "ContractTime", "category": "JobCategory"}


def territory_keys(costs: DataFrame) -> DataFrame:
    """Build ``DimTerritory`` without coordinates, with one row per distinct location and living cost index."""
    return _members(costs, TERRITORY_COLUMNS, "row_no", "TeritoryID")


def count_territories_per_location(costs: DataFrame) -> DataFrame:
    """Count ``territories`` per ``country`` and ``city``, which is the location's join fan-out in a fact table."""
    return (
        costs.select(*TERRITORY_COLUMNS)
        .distinct()
        .groupBy(*COST_LOCATION_KEY)
        .agg(F.count("*").alias("territories"))
    )


def dim_territory(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Build the territory dimension, with posting coordinates averaged by city name regardless of country."""
    by_city = postings.filter(F.col("city_name").isNotNull()).groupBy(
        F.col("city_name").alias("City")
    )
    avg_coordinates = by_city.agg(
        F.avg("longitude").alias("Longitude"), F.avg("latitude").alias("Latitude")
    )
    territories, centroids = run_concurrently(
        costs.sparkSession,
        lambda: territory_keys(costs),
        lambda: Lookup(avg_coordinates, ["City"]),
    )
    with_coordinates = centroids.attach(territories, ["TeritoryID"])
    return with_coordinates.select(
        "TeritoryID", "Country", "City", "Longitude", "Latitude", "LivingCostIndex"
    )


def dim_major(costs: DataFrame) -> DataFrame:
    """Build the dimension of distinct study programs. Universities are identified by name regardless of location."""
    return _members(costs, MAJOR_COLUMNS, "row_no", "UniversitiesID")


def dim_companies(postings: DataFrame) -> DataFrame:
    """Build the dimension of distinct non-null companies, including "Unknown"."""
    postings_with_company = postings.filter(F.col("company").isNotNull())
    companies = _members(
        postings_with_company, {"company": "CompanyName"}, "posting_no", "CompaniesID"
    )
    return companies.select("CompanyName", "CompaniesID")


def dim_attributes(postings: DataFrame) -> DataFrame:
    """Build the dimension of distinct contract time and job category pairs, including nulls."""
    attributes = _members(postings, ATTRIBUTE_COLUMNS, "posting_no", "ContractTypeID")
    contract_type_name = F.lit(CONTRACT_TYPE_NAME).alias("ContractTypeName")
    return attributes.select(
        "ContractTypeID", contract_type_name, *ATTRIBUTE_COLUMNS.values()
    )


def currency_keys(costs: DataFrame) -> DataFrame:
    """Build ``DimCurrency`` without currency codes, with one row per distinct exchange rate, including null."""
    return _members(costs, {"exchange_rate": "Money"}, "row_no", "CurrencyID")


def dim_currency(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Label each distinct exchange rate with the currency of the first posting that uses it, defaulting to USD."""
    # Each country has a single exchange rate, so only its first posting can be the first for that rate.
    first_postings = postings.groupBy("country_name", "salary_currency").agg(
        F.min("posting_no").alias("posting_no")
    )
    with_rates = first_row_per_key(
        first_postings, ["country_name"], ["posting_no"]
    ).join(get_first_exchange_rates(costs), "country_name", "left")
    currency_rates = with_rates.select(
        coerce_rate(F.col("exchange_rate")).alias("Money"),
        "posting_no",
        "salary_currency",
    )
    with_currency = currency_keys(costs).join(
        first_row_per_key(currency_rates, ["Money"], ["posting_no"]), "Money", "left"
    )
    return with_currency.select(
        "CurrencyID",
        "Money",
        currency_or_usd(F.col("salary_currency")).alias("CurrencyCode"),
    )


def dim_date(postings: DataFrame) -> DataFrame:
    """Build the dimension of distinct posting dates. Gaps are not filled, and null dates are excluded."""
    day = F.col("day")
    posting_dates = (
        postings.select(posting_date("created_at").alias("day"))
        .distinct()
        .filter(day.isNotNull())
    )
    return posting_dates.select(
        format_iso_date(day).alias("Date"), date_key(day).alias("DateID")
    )


def _members(
    df: DataFrame, column_mapping: dict[str, str], order: str, key_column: str
) -> DataFrame:
    return (
        surrogate_keys(df, list(column_mapping), order, key_column)
        .select(key_column, *column_mapping)
        .toDF(key_column, *column_mapping.values())
    )
