"""USD salary reports by location, month and job title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_adverts_with_pay, paid_adverts
from gradmart.functions.dates import posting_date
from gradmart.functions.text import words
from gradmart.operators.joins import Lookup
from gradmart.operators.quantiles import ALL_ROWS, exact_medians, exact_quantiles
from gradmart.schemas import POSTING_TO_COST_LOCATION, POSTING_LOCATION_KEY
from gradmart.session import checkpoint


def aggregate_city_pay(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``median_pay`` and ``paid_adverts`` for each ``country`` and non-null ``city`` with pay data."""
    adverts = paid_adverts(costs, postings, "city_name").filter(
        F.col("city_name").isNotNull()
    )
    medians = exact_medians(
        adverts, POSTING_LOCATION_KEY, {"median_pay": "pay"}, {"paid_adverts": "pay"}
    )
    return medians.withColumnsRenamed(POSTING_TO_COST_LOCATION)


def city_salary_percentiles(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return total and paid advert counts and the exact 10th, 50th and 90th pay percentiles per search location."""
    percentiles = {"p10": ("pay", 0.1), "p50": ("pay", 0.5), "p90": ("pay", 0.9)}
    counts = {"adverts": ALL_ROWS, "paid_adverts": "pay"}
    cities = exact_quantiles(
        get_adverts_with_pay(costs, postings, "city_name"),
        POSTING_LOCATION_KEY,
        percentiles,
        counts,
    )
    return cities.select(*POSTING_LOCATION_KEY, *counts, *percentiles)


def monthly_salary_trend(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return median pay per country, category and posting month, with its ratio to the previous calendar month."""
    series_key = ("country_name", "category")
    adverts = paid_adverts(costs, postings, "category", "created_at")
    with_month = adverts.withColumn(
        "month_start", F.trunc(posting_date("created_at"), "month")
    )
    monthly_pay = exact_medians(
        with_month.filter("month_start IS NOT NULL"),
        [*series_key, "month_start"],
        {"median_pay": "pay"},
        {"paid_adverts": "pay"},
    )
    # After aggregation, each window partition has one row per month.
    window = Window.partitionBy(*series_key).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    change_ratio = F.when(
        is_consecutive, F.col("median_pay") / F.lag("median_pay").over(window)
    )
    return monthly_pay.select(
        *series_key,
        "month_start",
        "paid_adverts",
        "median_pay",
        change_ratio.alias("change_ratio")
    )


def with_relative_pay(adverts: DataFrame) -> DataFrame:
    """Add ``relative_pay``, the ratio of pay to the country median, to paid adverts."""
    adverts = checkpoint(adverts)
    national_medians = Lookup(
        exact_medians(adverts, ["country_name"], {"national_pay": "pay"}),
        ["country_name"],
    )
    return national_medians.attach(adverts, ["job_id"]).withColumn(
        "relative_pay", F.expr("pay / national_pay")
    )


def title_word_pay_premium(
    costs: DataFrame, postings: DataFrame, min_adverts: int = 20
) -> DataFrame:
    """Return the median relative pay for each word in the titles of at least ``min_adverts`` paid adverts."""
    adverts = with_relative_pay(paid_adverts(costs, postings, "title"))
    title_words = adverts.select(
        F.explode(F.array_distinct(words("title"))).alias("word"), "relative_pay"
    )
    premiums = exact_medians(
        title_words, ["word"], {"premium": "relative_pay"}, {"adverts": ALL_ROWS}
    )
    return premiums.filter(F.col("adverts") >= min_adverts).select(
        "word", "adverts", "premium"
    )
