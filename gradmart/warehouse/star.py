"""Star schema table definitions and resumable warehouse loads."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradmart.operators.joins import size_in_bytes
from gradmart.session import run_concurrently, measured
from gradmart.sources.tables import AppendTable
from gradmart.warehouse import dimensions, facts
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup


class StarTable(NamedTuple):
    """A table's DDL schema, key column and, for fact tables, the measure summed as a load's control total."""

    fields: str
    key: str
    amount: str | None = None


# In load order: dimensions come before the fact tables that reference them.
STAR_TABLES = {
    "DimTerritory": StarTable(
        "TeritoryID bigint, Country string, City string, Longitude double, Latitude double, LivingCostIndex double",
        "TeritoryID",
    ),
    "DimMajor": StarTable(
        "UniversitiesID bigint, UniversityName string, Program string, Degree string, Duration_Years double",
        "UniversitiesID",
    ),
    "DimCompanies": StarTable("CompanyName string, CompaniesID bigint", "CompaniesID"),
    "DimAtributes": StarTable(
        "ContractTypeID bigint, ContractTypeName string, ContractTime string, JobCategory string",
        "ContractTypeID",
    ),
    "DimDate": StarTable("Date string, DateID int", "DateID"),
    "DimCurrency": StarTable(
        "CurrencyID bigint, Money double, CurrencyCode string", "CurrencyID"
    ),
    "fact_education_cost": StarTable(
        "EducationID bigint, University bigint, location bigint, Tuition_USD double, Visa_Fee_USD double, "
        "Insurance_USD double, Rent_USD double, Exchange_Rate bigint",
        "EducationID",
        "Tuition_USD",
    ),
    "fact_job_postings": StarTable(
        "job_id string, title string, location bigint, contract_attributes bigint, salary_min bigint, "
        "salary_mean bigint, salary_max bigint, url string, company bigint, created_at int, is_active int",
        "job_id",
        "salary_mean",
    ),
}
DIMENSIONS = tuple(name for name, table in STAR_TABLES.items() if table.amount is None)
FACTS = tuple(name for name in STAR_TABLES if name not in DIMENSIONS)

TableBuilders = dict[str, Callable[[], DataFrame]]

_SUMMARIZED_FIELDS = "table_name string, key string, amount double"


class Warehouse:
    """The eight star schema tables in one directory. Surrogate keys restart at 1 per load, so only join within a load."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.tables = {
            name: AppendTable(spark, f"{base_path}/{name}", spec.fields)
            for name, spec in STAR_TABLES.items()
        }

    def finished(self, load: str) -> list[str]:
        """Return the names of the tables that ``load`` has fully written, based on their directories."""
        return [name for name, table in self.tables.items() if table.has(load)]

    def read(self, name: str, load: str) -> DataFrame:
        """Read the rows that ``load`` appended to the named table."""
        return self.tables[name].read([load])

    def append(
        self,
        costs: DataFrame,
        postings: DataFrame,
        load: str,
        max_tables: int | None = None,
    ) -> list[str]:
        """Write the pending tables for ``load`` in load order and return their names.

        Each table is published atomically, and fact tables look up their keys in the stored dimensions, so a load
        that failed, or was limited by ``max_tables``, can be resumed by calling this again with the same load name.
        Nothing is written if ``postings`` is empty.
        """
        completed_tables = self.finished(load)
        pending_tables = [name for name in STAR_TABLES if name not in completed_tables][
            :max_tables
        ]
        if not pending_tables or postings.isEmpty():
            return []
        table_sizes: dict[str, int | None] = {}
        builders = self._builders(costs, postings, load, table_sizes)
        for table_group in (DIMENSIONS, FACTS):
            if table_names := [name for name in pending_tables if name in table_group]:
                staged_writes = run_concurrently(
                    self.spark,
                    *(
                        partial(self._draft, name, builders[name])
                        for name in table_names
                    ),
                )
                for name, (staged_output, size) in zip(table_names, staged_writes):
                    self.tables[name].publish(staged_output, load)
                    table_sizes[name] = size
        return pending_tables

    def summary(self, load: str) -> DataFrame:
        """Read back each completed table and report load order, row count, distinct keys and, for facts, total amount."""
        completed_tables = self.finished(load)
        table_names = F.lit(list(STAR_TABLES))
        # Add one placeholder row of nulls per table so that empty tables still appear in the result.
        tables_df = self.spark.range(1, numPartitions=1).select(
            F.explode(table_names).alias("table_name")
        )
        placeholder_df = tables_df.filter(
            F.col("table_name").isin(completed_tables)
        ).to(StructType.fromDDL(_SUMMARIZED_FIELDS))
        combined_df = reduce(
            DataFrame.union,
            (self._summarized(name, load) for name in completed_tables),
            placeholder_df,
        )
        return combined_df.groupBy("table_name").agg(
            F.array_position(table_names, F.col("table_name"))
            .cast("int")
            .alias("load_order"),
            (F.count("*") - 1).alias("row_count"),
            F.count_distinct("key").alias("distinct_keys"),
            F.when(
                F.col("table_name").isin(*FACTS),
                F.coalesce(F.sum("amount"), F.lit(0.0)),
            ).alias("amount"),
        )

    def _builders(
        self,
        costs: DataFrame,
        postings: DataFrame,
        load: str,
        table_sizes: facts.TableSizes,
    ) -> TableBuilders:
        return get_table_builders(
            costs, postings, partial(self.read, load=load), table_sizes
        )

    def _draft(
        self, name: str, builder: Callable[[], DataFrame]
    ) -> tuple[str, int | None]:
        """Stage a table without publishing it. Dimension sizes are measured during the write, for the fact lookups."""
        df = builder()
        if name in FACTS:
            return self.tables[name].draft(df), None
        staged_output, [size] = measured(df, self.tables[name].draft, size_in_bytes(df))
        return staged_output, size

    def _summarized(self, name: str, load: str) -> DataFrame:
        spec = STAR_TABLES[name]
        return self.read(name, load).selectExpr(
            f"'{name}'", f"string({spec.key})", f"double({spec.amount or 'NULL'})"
        )


def get_table_builders(
    costs: DataFrame,
    postings: DataFrame,
    get_dimension: Callable[[str], DataFrame],
    table_sizes: facts.TableSizes = facts.UNKNOWN_SIZES,
) -> TableBuilders:
    """Return a builder for each table. Fact builders call ``get_dimension`` to fetch the dimensions they reference."""

    def build_education_fact() -> DataFrame:
        return facts.fact_education_cost(
            costs,
            *map(get_dimension, ("DimTerritory", "DimMajor", "DimCurrency")),
            table_sizes,
        )

    def build_job_fact() -> DataFrame:
        dimension_dfs = map(
            get_dimension, ("DimTerritory", "DimCompanies", "DimAtributes")
        )
        return facts.fact_job_postings(
            normalize_salaries(postings, rate_lookup(costs)),
            *dimension_dfs,
            table_sizes,
        )

    return {
        "DimTerritory": partial(dimensions.dim_territory, costs, postings),
        "DimMajor": partial(dimensions.dim_major, costs),
        "DimCompanies": partial(dimensions.dim_companies, postings),
        "DimAtributes": partial(dimensions.dim_attributes, postings),
        "DimDate": partial(dimensions.dim_date, postings),
        "DimCurrency": partial(dimensions.dim_currency, costs, postings),
        "fact_education_cost": build_education_fact,
        "fact_job_postings": build_job_fact,
    }


def build_star(costs: DataFrame, postings: DataFrame) -> dict[str, DataFrame]:
    """Build all eight tables, keyed by name, without writing them to the warehouse."""
    star_tables: dict[str, DataFrame] = {}
    builders = get_table_builders(costs, postings, star_tables.__getitem__)
    for table_group in (DIMENSIONS, FACTS):
        star_tables.update(
            zip(
                table_group,
                run_concurrently(
                    costs.sparkSession, *(builders[name] for name in table_group)
                ),
            )
        )
    return star_tables
