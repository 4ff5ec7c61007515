"""Convert salaries from their original currency to USD at the exchange rate as of the posting date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.functions.dates import posting_date
from gradmart.functions.money import USD, has_salary
from gradmart.operators.joins import Lookup
from gradmart.operators.picking import last_row_per_key
from gradmart.warehouse.salaries import with_usd_salaries

MAX_QUOTE_AGE_DAYS = 14


def rate_calendar(
    quotes_df: DataFrame, max_age_days: int = MAX_QUOTE_AGE_DAYS
) -> DataFrame:
    """Return the latest quote's ``exchange_rate`` and ``rate_date`` for each ``currency`` as of each ``day``.

    If a day has several positive quotes, the last one published is used. Rates are forward-filled over weekends and
    holidays for at most ``max_age_days``. This table turns an as-of rate lookup into an equi-join.
    """
    valid_quotes_df = (
        quotes_df.withColumn("currency", _normalize_currency_code("currency_code"))
        .dropna()
        .filter("units_per_usd > 0")
    )
    daily_quotes_df = last_row_per_key(
        valid_quotes_df, ["currency", "rate_date"], ["quote_id"]
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_intervals_df = daily_quotes_df.withColumn(
        "until",
        F.least(F.date_sub(next_rate_date, 1), F.date_add("rate_date", max_age_days)),
    )
    return rate_intervals_df.selectExpr(
        "currency",
        "explode(sequence(rate_date, until)) AS day",
        "rate_date",
        "units_per_usd AS exchange_rate",
    )


def convert_salaries_at_daily_rates(
    postings_df: DataFrame, quotes_df: DataFrame, max_age_days: int = MAX_QUOTE_AGE_DAYS
) -> DataFrame:
    """Convert each salaried posting's midpoint to USD as of its posting date, falling back to its fetch date.

    USD salaries need no quote. For other currencies, the rate and midpoint are null if no quote is recent enough.
    """
    as_of_date = F.coalesce(posting_date("created_at"), F.to_date("fetched_at"))
    salaried_df = postings_df.filter(has_salary()).withColumns(
        {"currency": _normalize_currency_code("salary_currency"), "day": as_of_date}
    )
    with_rates_df = Lookup(
        rate_calendar(quotes_df, max_age_days), ["currency", "day"]
    ).attach(salaried_df, ["posting_no"])
    rate = F.when(F.col("currency") == USD, 1.0).otherwise(F.col("exchange_rate"))
    midpoint = F.when(
        F.col("exchange_rate").isNotNull(), F.col("salary_mean_usd")
    ).alias("salary_mean_usd")
    converted_df = with_usd_salaries(with_rates_df.withColumn("exchange_rate", rate))
    return converted_df.select(
        "posting_no", "currency", "day", "rate_date", "exchange_rate", midpoint
    )


def _normalize_currency_code(column: str) -> Column:
    return F.upper(F.trim(column))
