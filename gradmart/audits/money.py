"""Audits for exchange rates, salaries and costs that make USD amounts unreliable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import paid_adverts
from gradmart.functions.money import USD, coerce_rate, currency_or_usd, has_salary
from gradmart.operators.joins import Lookup
from gradmart.operators.quantiles import ALL_ROWS, exact_medians
from gradmart.schemas import COST_AMOUNT_HEADERS
from gradmart.session import checkpoint, run_concurrently
from gradmart.sources.countries import join_countries
from gradmart.warehouse.salaries import (
    normalize_salaries,
    rate_lookup,
    with_usd_salaries,
)

# An outlier is above or below its peer group's median by more than this factor. Small peer groups are skipped.
OUTLIER_FACTOR = 10.0
MIN_PEER_GROUP_SIZE = 10


def country_rates(costs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare the exchange rate used to convert each country's amounts with the other rates quoted for it."""
    rate = F.col("exchange_rate")
    by_rate = costs.filter(F.col("country").isNotNull()).groupBy(
        F.col("country").alias("country_name"), rate
    )
    rate_counts = by_rate.agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("quoted")
    )
    country_stats = rate_counts.groupBy("country_name").agg(
        F.min_by(rate, "row_no").alias("first_rate"),
        F.min_by("quoted", "row_no").alias("at_first_rate"),
        F.sum(F.when(rate == 1, F.col("quoted")).otherwise(0)).alias("at_par"),
        F.sum(F.when(rate.isNotNull(), F.col("quoted")).otherwise(0)).alias(
            "with_rate"
        ),
        F.count(rate).alias("distinct_rates"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )
    return join_countries(country_stats, mapping, "country_name", "left").select(
        F.col("country_name").alias("country"),
        "country_code",
        currency_or_usd(F.col("currency_code")).alias("local_currency"),
        "first_rate",
        coerce_rate(F.col("first_rate")).alias("used_rate"),
        "distinct_rates",
        "min_rate",
        "max_rate",
        F.expr("with_rate - if(first_rate IS NULL, at_par, at_first_rate)").alias(
            "disagreeing_rows"
        ),
    )


def currency_mismatch_audit(postings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count each country's foreign-currency postings, which the country's exchange rate converts incorrectly."""
    by_currency = postings.groupBy("country_name", "salary_currency")
    currency_counts = checkpoint(
        by_currency.agg(
            F.count("*").alias("posting_rows"),
            F.count_if(has_salary()).alias("salaried_rows"),
        )
    )
    country_totals = currency_counts.groupBy("country_name").agg(
        F.sum("posting_rows").alias("country_rows")
    )
    totals_lookup = Lookup(
        join_countries(country_totals, mapping, "country_name", "left"),
        ["country_name"],
    )
    currency_stats = totals_lookup.attach(currency_counts, ["salary_currency"]).select(
        "country_name",
        "salary_currency",
        currency_or_usd(F.col("currency_code")).alias("expected_currency"),
        "posting_rows",
        "salaried_rows",
        F.expr("posting_rows / country_rows").alias("country_share"),
    )
    return currency_stats.filter("salary_currency IS DISTINCT FROM expected_currency")


def own_currency_salaries(
    costs: DataFrame, postings: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return USD salary midpoints of foreign-currency postings, as stored and as converted from their own currency.

    A currency's rate is the median of the positive rates quoted for the countries that use it, or 1 for USD.
    The corrected midpoint is null if no rate is available.
    """
    costs_with_currency = join_countries(
        costs.withColumnRenamed("country", "country_name"), mapping, "country_name"
    )
    valid_rates = costs_with_currency.filter("exchange_rate > 0").select(
        F.col("currency_code").alias("salary_currency"), "exchange_rate"
    )
    country_rate_lookup, currency_rate_lookup = run_concurrently(
        costs.sparkSession,
        lambda: rate_lookup(costs),
        lambda: Lookup(
            exact_medians(
                valid_rates, ["salary_currency"], {"quoted": "exchange_rate"}
            ),
            ["salary_currency"],
        ),
    )
    salaried_postings = join_countries(
        postings.filter(has_salary()), mapping, "country_name", "left"
    )
    mismatched_postings = salaried_postings.filter(
        F.col("salary_currency") != currency_or_usd(F.col("currency_code"))
    )
    stored_salaries = normalize_salaries(
        mismatched_postings, country_rate_lookup
    ).withColumnRenamed("salary_mean_usd", "stored_usd")
    currency_rate = F.when(F.col("salary_currency") == USD, 1.0).otherwise(
        F.col("quoted")
    )
    with_corrected_rates = currency_rate_lookup.attach(
        stored_salaries, ["posting_no"]
    ).withColumn("exchange_rate", currency_rate)
    return with_usd_salaries(with_corrected_rates).selectExpr(
        "posting_no",
        "country_name",
        "salary_currency",
        "exchange_rate AS currency_rate",
        "stored_usd",
        "if(exchange_rate IS NULL, NULL, salary_mean_usd) AS corrected_usd",
    )


def salary_outliers(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Find adverts whose pay is an outlier for their country and category, such as hourly wages or amounts in cents."""
    group_columns = ("country_name", "category")
    return _find_outliers(
        checkpoint(paid_adverts(costs, postings, "category")),
        "job_id",
        group_columns,
        "pay",
    )


def cost_outliers(costs: DataFrame) -> DataFrame:
    """Find positive costs that are outliers for their country and column, such as values missing a decimal point."""
    amount_columns = [name.lower() for name in COST_AMOUNT_HEADERS]
    amounts = costs.unpivot(
        ["row_no", "country"], amount_columns, "column_name", "amount"
    ).filter("amount > 0")
    return _find_outliers(amounts, "row_no", ("country", "column_name"), "amount")


def _find_outliers(
    df: DataFrame, id_column: str, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    median_column = f"median_{amount_column}"
    medians = exact_medians(
        df, group_columns, {median_column: amount_column}, {"peers": ALL_ROWS}
    )
    with_medians = Lookup(
        medians.filter(F.col("peers") >= MIN_PEER_GROUP_SIZE), group_columns
    ).attach(df, [id_column], "inner")
    too_high = F.col(amount_column) > OUTLIER_FACTOR * F.col(median_column)
    too_low = F.col(amount_column) * OUTLIER_FACTOR < F.col(median_column)
    direction = F.when(too_high, "high").otherwise("low").alias("direction")
    return with_medians.filter(too_high | too_low).select(
        id_column, *group_columns, amount_column, median_column, direction
    )
