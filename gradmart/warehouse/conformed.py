"""A star schema with conformed dimensions, so that facts can be compared across loads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.operators.joins import null_safe_join
from gradmart.operators.numbering import with_row_number
from gradmart.warehouse.dimensions import (
    ATTRIBUTE_COLUMNS,
    MAJOR_COLUMNS,
    TERRITORY_COLUMNS,
)
from gradmart.warehouse.facts import TableSizes
from gradmart.warehouse.integrity import IntegrityError
from gradmart.warehouse.star import (
    FACTS,
    STAR_TABLES,
    TableBuilders,
    Warehouse,
    get_table_builders,
)

# The columns used to match incoming rows to existing dimension members.
NATURAL_KEYS = {
    "DimTerritory": list(TERRITORY_COLUMNS.values()),
    "DimMajor": list(MAJOR_COLUMNS.values()),
    "DimCompanies": ["CompanyName"],
    "DimAtributes": list(ATTRIBUTE_COLUMNS.values()),
    "DimDate": ["DateID"],
    "DimCurrency": ["Money"],
}


class ConformedWarehouse(Warehouse):
    """A ``Warehouse`` with stable surrogate keys, so that tables can be joined across all loads.

    Each load inserts only new dimension members, with keys continuing from the current maximum. Existing members are
    never updated (SCD Type 0), including their coordinates and currency codes. Apart from their keys, a load's facts
    are the same as in a plain ``Warehouse`` load.
    """

    def read_all(self) -> dict[str, DataFrame]:
        """Return all eight tables by name, with the rows from every load.

        Fact tables include the ``load`` column. Each load is a full snapshot of the costs known at the time, so sum
        costs only within a single load.
        """
        return {
            name: table.read_with_load() if name in FACTS else table.read()
            for name, table in self.tables.items()
        }

    def _builders(
        self, costs: DataFrame, postings: DataFrame, load: str, sizes: TableSizes
    ) -> TableBuilders:
        if all(table.loads() in ([], [load]) for table in self.tables.values()):
            return super()._builders(costs, postings, load, sizes)
        builders = get_table_builders(costs, postings, partial(self._members, costs))
        for table_name in NATURAL_KEYS:
            builders[table_name] = partial(
                self._new_members, table_name, builders[table_name]
            )
        builders["fact_education_cost"] = partial(
            self._continued_cost_fact, builders["fact_education_cost"]
        )
        return builders

    def _members(self, costs: DataFrame, table_name: str) -> DataFrame:
        dimension_df = self.tables[table_name].read()
        if table_name != "DimTerritory":
            return dimension_df
        # Fact rows fan out to every territory matching their location, so exclude territories found only in past loads.
        current_territories_df = (
            costs.select(*TERRITORY_COLUMNS).distinct().toDF(*NATURAL_KEYS[table_name])
        )
        return null_safe_join(
            dimension_df, current_territories_df, NATURAL_KEYS[table_name], "left_semi"
        )

    def _new_members(
        self, table_name: str, build_dimension: Callable[[], DataFrame]
    ) -> DataFrame:
        natural_key = NATURAL_KEYS[table_name]
        primary_key = STAR_TABLES[table_name].key
        new_members_df = null_safe_join(
            build_dimension(),
            self.tables[table_name].read().select(*natural_key),
            natural_key,
            "left_anti",
        )
        return (
            new_members_df
            if primary_key in natural_key
            else with_row_number(
                new_members_df,
                [primary_key],
                primary_key,
                self._highest_key(table_name) + 1,
            )
        )

    def _continued_cost_fact(self, build_fact: Callable[[], DataFrame]) -> DataFrame:
        return build_fact().withColumn(
            "EducationID",
            F.col("EducationID") + self._highest_key("fact_education_cost"),
        )

    def _highest_key(self, table_name: str) -> int:
        row_count, max_key = (
            self.tables[table_name]
            .read()
            .agg(F.count("*"), F.max(STAR_TABLES[table_name].key))
            .first()
        )
        if row_count != (max_key or 0):
            raise IntegrityError(
                f"{table_name} holds loads that each numbered their keys from 1, and cannot be continued."
            )
        return row_count
