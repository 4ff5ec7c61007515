"""Integrity checks for the star schema, covering the constraints that Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import MISSING_DATE_KEY
from gradmart.operators.joins import null_safe_join
from gradmart.schemas import COST_TO_POSTING_LOCATION, POSTING_LOCATION_KEY
from gradmart.warehouse.dimensions import count_territories_per_location
from gradmart.warehouse.star import DIMENSIONS, STAR_TABLES

# For each fact table, the dimension referenced by each foreign key column.
FOREIGN_KEYS = {
    "fact_education_cost": {
        "University": "DimMajor",
        "location": "DimTerritory",
        "Exchange_Rate": "DimCurrency",
    },
    "fact_job_postings": {
        "location": "DimTerritory",
        "contract_attributes": "DimAtributes",
        "company": "DimCompanies",
        "created_at": "DimDate",
    },
}


class IntegrityError(Exception):
    """Raised when a dimension has a duplicate key or a fact table has an orphaned foreign key."""


def find_key_violations(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate, orphaned or null ``key`` per ``dimension``.

    ``members`` counts the key's dimension rows and ``uses`` counts its references in fact tables. All keys are counted
    in a single aggregation, so each table is scanned once and no fact table is joined.
    """
    key_dfs = [
        star_tables[name].selectExpr(
            f"'{name}' AS dimension",
            f"bigint({STAR_TABLES[name].key}) AS key",
            "true AS is_member",
        )
        for name in DIMENSIONS
    ]
    for fact_name, foreign_keys in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{dimension}', bigint({column}), false"
            for column, dimension in foreign_keys.items()
        )
        key_dfs.append(
            star_tables[fact_name].selectExpr(
                f"stack({len(foreign_keys)}, {stack_args})"
            )
        )
    by_key = reduce(DataFrame.union, key_dfs).groupBy("dimension", "key")
    key_counts = by_key.agg(
        F.count_if("is_member").alias("members"),
        F.count_if(~F.col("is_member")).alias("uses"),
    )
    is_missing_date_key = (
        f"dimension = 'DimDate' AND key <=> {MISSING_DATE_KEY} AND members = 0"
    )
    return key_counts.filter(
        f"(members != 1 OR key IS NULL) AND NOT ({is_missing_date_key})"
    )


def verify_keys(star_tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` on duplicate dimension keys or orphaned foreign keys other than date key 0."""
    by_dimension = find_key_violations(star_tables).groupBy("dimension")
    violations = by_dimension.agg(
        F.expr("count_if(members > 1)"), F.expr("count_if(members <= 1)")
    ).collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                "{}: {} repeated and {} unresolved keys".format(*row)
                for row in sorted(violations)
            )
        )


def reconcile_job_fact(
    star_tables: Mapping[str, DataFrame], costs: DataFrame, postings: DataFrame
) -> DataFrame:
    """Reconcile job fact row counts per country: ``fact_rows = source_rows - dropped_rows + extra_rows``.

    The right-hand side is derived from the inputs and the left is counted in the fact table. The check is lazy:
    evaluating a country whose counts differ raises an error.
    """
    posting_counts = postings.groupBy(*POSTING_LOCATION_KEY).agg(
        F.count("*").alias("found"), F.count("company").alias("usable")
    )
    location_counts = null_safe_join(
        posting_counts,
        count_territories_per_location(costs).withColumnsRenamed(
            COST_TO_POSTING_LOCATION
        ),
        POSTING_LOCATION_KEY,
        "left",
    )
    expected_counts = location_counts.groupBy("country_name").agg(
        F.sum("found").alias("source_rows"),
        F.expr("sum(if(territories IS NULL, found, found - usable))").alias(
            "dropped_rows"
        ),
        F.expr("sum(usable * coalesce(territories - 1, 0))").alias("extra_rows"),
    )

    undated_count = F.count_if(F.col("created_at") == MISSING_DATE_KEY).alias("undated")
    territory_counts = (
        star_tables["fact_job_postings"]
        .groupBy("location")
        .agg(F.count("*").alias("facts"), undated_count)
    )
    countries = (
        star_tables["DimTerritory"]
        .select("TeritoryID", "Country")
        .toDF("location", "country_name")
    )
    by_country = territory_counts.join(countries, "location").groupBy("country_name")
    actual_counts = by_country.agg(
        F.sum("facts").alias("fact_rows"), F.sum("undated").alias("undated_fact_rows")
    )

    mismatch_error = F.raise_error(
        F.concat_ws(" ", F.lit("The job fact does not reconcile for"), "country_name")
    )
    validated_count = F.when(
        F.expr("fact_rows = source_rows - dropped_rows + extra_rows"),
        F.col("fact_rows"),
    )
    return (
        expected_counts.join(actual_counts, "country_name", "full")
        .fillna(0)
        .withColumn("fact_rows", validated_count.otherwise(mismatch_error))
    )
