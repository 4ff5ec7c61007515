"""Build the two fact tables. Natural keys are resolved with null-safe joins.

Territories are joined on country and city only, so a location with k living-cost values fans each row out to k rows.
That is why the territory join runs last. ``gradmart.audits.places.territory_fanout_audit`` measures the fan-out.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import date_key, posting_date
from gradmart.operators.joins import Lookup
from gradmart.operators.numbering import with_row_number
from gradmart.schemas import (
    COST_AMOUNT_HEADERS,
    COST_LOCATION_KEY,
    POSTING_LOCATION_KEY,
)
from gradmart.session import run_concurrently
from gradmart.warehouse.dimensions import ATTRIBUTE_COLUMNS, MAJOR_COLUMNS

REJECTED_POSTING_FIELDS = "posting_no bigint, job_id string, country_name string, city_name string, reason string"

# Dimension sizes in bytes, measured at write time and keyed by table name.
TableSizes = Mapping[str, int | None]
UNKNOWN_SIZES: TableSizes = MappingProxyType({})


def with_cost_keys(
    costs: DataFrame,
    territories: DataFrame,
    majors: DataFrame,
    currencies: DataFrame,
    table_sizes: TableSizes = UNKNOWN_SIZES,
) -> DataFrame:
    """Add ``location``, ``UniversitiesID`` and ``CurrencyID`` to each cost row, with one row per matching territory."""
    lookups = run_concurrently(
        costs.sparkSession,
        partial(
            _build_key_lookup,
            currencies,
            "CurrencyID",
            {"exchange_rate": "Money"},
            table_sizes.get("DimCurrency"),
        ),
        partial(
            _build_key_lookup,
            majors,
            "UniversitiesID",
            MAJOR_COLUMNS,
            table_sizes.get("DimMajor"),
        ),
        partial(
            territory_lookup,
            territories,
            COST_LOCATION_KEY,
            table_sizes.get("DimTerritory"),
        ),
    )
    return Lookup.attach_all(lookups, costs, ["row_no"])


def with_posting_keys(
    postings: DataFrame,
    territories: DataFrame,
    companies: DataFrame,
    attributes: DataFrame,
    table_sizes: TableSizes = UNKNOWN_SIZES,
) -> DataFrame:
    """Add ``location``, ``CompaniesID`` and ``ContractTypeID`` (null if unmatched), one row per posting and territory."""
    lookups = run_concurrently(
        postings.sparkSession,
        partial(
            _build_key_lookup,
            attributes,
            "ContractTypeID",
            ATTRIBUTE_COLUMNS,
            table_sizes.get("DimAtributes"),
        ),
        partial(
            _build_key_lookup,
            companies,
            "CompaniesID",
            {"company": "CompanyName"},
            table_sizes.get("DimCompanies"),
        ),
        partial(
            territory_lookup,
            territories,
            POSTING_LOCATION_KEY,
            table_sizes.get("DimTerritory"),
        ),
    )
    return Lookup.attach_all(lookups, postings, ["posting_no"])


def fact_education_cost(
    costs: DataFrame,
    territories: DataFrame,
    majors: DataFrame,
    currencies: DataFrame,
    table_sizes: TableSizes = UNKNOWN_SIZES,
) -> DataFrame:
    """Build one numbered fact row per cost row and matching territory. ``Exchange_Rate`` is a foreign key, not a rate."""
    fact_df = with_cost_keys(
        costs, territories, majors, currencies, table_sizes
    ).select(
        "row_no",
        F.col("UniversitiesID").alias("University"),
        "location",
        *(F.col(name.lower()).alias(name) for name in COST_AMOUNT_HEADERS),
        F.col("CurrencyID").alias("Exchange_Rate"),
    )
    return with_row_number(fact_df, ["row_no", "location"], "EducationID").select(
        "EducationID", *fact_df.columns[1:]
    )


def fact_job_postings(
    normalized_postings: DataFrame,
    territories: DataFrame,
    companies: DataFrame,
    attributes: DataFrame,
    table_sizes: TableSizes = UNKNOWN_SIZES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per posting and matching territory. Salaries must already be converted to USD.

    Postings without a company or a territory are excluded; ``get_rejected_job_facts`` lists them. ``carried`` names
    pass-through posting columns to append after the fact columns.
    """
    dated_postings = normalized_postings.withColumn(
        "created_at", date_key(posting_date("created_at"))
    )
    postings_with_keys = with_posting_keys(
        dated_postings, territories, companies, attributes, table_sizes
    )
    return postings_with_keys.filter(
        "location IS NOT NULL AND CompaniesID IS NOT NULL AND ContractTypeID IS NOT NULL"
    ).selectExpr(
        "job_id",
        "title",
        "location",
        "ContractTypeID AS contract_attributes",
        "salary_min_usd AS salary_min",
        "salary_mean_usd AS salary_mean",
        "salary_max_usd AS salary_max",
        "url",
        "CompaniesID AS company",
        "created_at",
        "1 AS is_active",
        *carried,
    )


def territory_lookup(
    territories: DataFrame, place: tuple[str, str], size: int | None = None
) -> Lookup:
    """Build a lookup of territory keys, as ``location``. ``place`` names the country and city join columns."""
    locations = territories.select("Country", "City", "TeritoryID").toDF(
        *place, "location"
    )
    return Lookup(locations, place, stored=True, size=size)


def build_location_lookup(costs: DataFrame) -> Lookup:
    """Build a lookup of the distinct locations that have a territory, for ``get_rejected_job_facts``."""
    locations = costs.select(*COST_LOCATION_KEY).distinct().toDF(*POSTING_LOCATION_KEY)
    return Lookup(
        locations.withColumn("has_territory", F.lit(True)), POSTING_LOCATION_KEY
    )


def find_unresolved_postings(postings: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Return the full posting rows excluded from the job fact, with a ``reason``: ``company``, ``location`` or ``both``."""
    missing_company = F.col("company").isNull()
    missing_location = F.col("has_territory").isNull()
    reason = (
        F.when(missing_company & missing_location, "both")
        .when(missing_company, "company")
        .otherwise("location")
    )
    unresolved_df = location_lookup.attach(postings, ["posting_no"]).filter(
        missing_company | missing_location
    )
    return unresolved_df.withColumn("reason", reason).drop("has_territory")


def get_rejected_job_facts(postings: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Return the ID, location and ``reason`` columns from ``find_unresolved_postings``."""
    return find_unresolved_postings(postings, location_lookup).select(
        "posting_no", "job_id", *POSTING_LOCATION_KEY, "reason"
    )


def _build_key_lookup(
    dimension: DataFrame, key: str, columns: dict[str, str], size: int | None
) -> Lookup:
    return Lookup(
        dimension.select(*columns.values(), key).toDF(*columns, key),
        list(columns),
        stored=True,
        size=size,
    )
