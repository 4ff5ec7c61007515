"""Convert advertised salaries to US dollars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.money import coerce_rate, salary_midpoint, to_usd
from gradmart.operators.joins import Lookup


def get_first_exchange_rates(costs: DataFrame) -> DataFrame:
    """Return the ``exchange_rate`` from the first cost row for each ``country_name``, even if that rate is null."""
    by_country = costs.filter(F.col("country").isNotNull()).groupBy(
        F.col("country").alias("country_name")
    )
    return by_country.agg(F.min_by("exchange_rate", "row_no").alias("exchange_rate"))


def rate_lookup(costs: DataFrame) -> Lookup:
    """Build a lookup from ``get_first_exchange_rates`` that can be reused across batches of postings."""
    return Lookup(get_first_exchange_rates(costs), ["country_name"])


def normalize_salaries(
    postings: DataFrame, rates: Lookup, id_columns: Sequence[str] = ("posting_no",)
) -> DataFrame:
    """Add the ``exchange_rate`` of each posting's country, defaulting to 1, and the three USD salary columns.

    The posting's own currency is ignored. ``id_columns`` must uniquely identify each posting.
    """
    postings_with_rates = rates.attach(postings, id_columns).withColumn(
        "exchange_rate", coerce_rate(F.col("exchange_rate"))
    )
    return with_usd_salaries(postings_with_rates)


def with_usd_salaries(postings_with_rates: DataFrame) -> DataFrame:
    """Set ``salary_min_usd``, ``salary_max_usd`` and ``salary_mean_usd`` from the salary bounds and ``exchange_rate``."""
    rate = F.col("exchange_rate")
    converted_df = postings_with_rates.withColumns(
        {
            f"{name}_usd": to_usd(F.col(name), rate)
            for name in ("salary_min", "salary_max")
        }
    )
    return converted_df.withColumn(
        "salary_mean_usd",
        salary_midpoint(F.col("salary_min_usd"), F.col("salary_max_usd")),
    )
