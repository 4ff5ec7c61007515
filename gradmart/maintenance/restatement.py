"""Restatement of stored salaries at updated exchange rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup
from gradmart.session import checkpoint
from gradmart.sources.tables import PartitionedTable
from gradmart.warehouse.salaries import with_usd_salaries

_FIELDS = (
    "posting_no bigint, job_id string, country_name string, salary_min double, salary_max double, "
    "exchange_rate double, salary_min_usd bigint, salary_max_usd bigint, salary_mean_usd bigint"
)


def salary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table for ``normalize_salaries`` output, partitioned by country and retaining the original bounds."""
    return PartitionedTable(spark, path, _FIELDS, "country_name")


def latest_valid_rates(costs: DataFrame) -> DataFrame:
    """Return the most recently loaded positive exchange rate per ``country_name`` as ``new_rate``."""
    by_country = costs.filter("exchange_rate > 0").groupBy(
        F.col("country").alias("country_name")
    )
    return by_country.agg(F.max_by("exchange_rate", "row_no").alias("new_rate"))


def restate_salaries(table: PartitionedTable, costs: DataFrame) -> DataFrame:
    """Restate a ``salary_table`` at the latest valid rates, overwriting only the partitions whose rate changed.

    Returns one row per country with the old and new rates and totals, the row count and the changed midpoint count.
    """
    rates = Lookup(latest_valid_rates(costs), ["country_name"])

    def apply_latest_rates(df: DataFrame) -> DataFrame:
        old_values = F.struct("exchange_rate", "salary_mean_usd")
        new_rate = F.coalesce("new_rate", "exchange_rate")
        with_new_rates = rates.attach(df, ["posting_no"]).withColumns(
            {"was": old_values, "exchange_rate": new_rate}
        )
        return with_usd_salaries(with_new_rates)

    by_country = apply_latest_rates(table.read()).groupBy("country_name")
    impact = checkpoint(
        by_country.agg(
            F.min("was.exchange_rate").alias("old_rate"),
            F.min("exchange_rate").alias("new_rate"),
            F.expr("count_if(was.salary_mean_usd != salary_mean_usd)").alias(
                "changed_rows"
            ),
            _total("was.salary_mean_usd").alias("old_sum"),
        )
    )
    table.replace(
        apply_latest_rates(table.read(only=impact.filter("old_rate != new_rate"))),
        regroup=False,
    )

    totals = F.count("*").alias("posting_rows"), _total("salary_mean_usd").alias(
        "new_sum"
    )
    report = impact.join(
        table.read().groupBy("country_name").agg(*totals), "country_name"
    )
    return report.select(
        "country_name",
        "old_rate",
        "new_rate",
        "posting_rows",
        "changed_rows",
        "old_sum",
        "new_sum",
    )


def _total(usd_column: str) -> Column:
    # Sum whole dollars as exact decimals so the total neither overflows nor depends on row order.
    return F.sum(F.col(usd_column).cast("decimal(38, 0)")).cast("double")
