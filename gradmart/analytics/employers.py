"""Employer ranking and concentration reports. Adverts without a known employer are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_adverts_with_pay, get_latest_adverts
from gradmart.functions.text import company_or_null
from gradmart.schemas import POSTING_LOCATION_KEY


def top_employers(costs: DataFrame, postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top employers by advert count, with city count and mean pay. Ties are broken by name."""
    adverts = get_adverts_with_pay(costs, postings, "city_name", "company").filter(
        company_or_null().isNotNull()
    )
    employers = adverts.groupBy("country_name", "company").agg(
        F.count("*").alias("adverts"),
        F.count_distinct("city_name").alias("cities"),
        F.avg("pay").alias("mean_pay"),
    )
    # Spark applies a limit on row_number before the shuffle, so each task sends at most top_n rows per country.
    rank = F.row_number().over(
        Window.partitionBy("country_name").orderBy(F.desc("adverts"), "company")
    )
    ranked = employers.select(
        "country_name", rank.alias("place"), "company", "adverts", "cities", "mean_pay"
    )
    return ranked.filter(F.col("place") <= top_n)


def employer_concentration(postings: DataFrame) -> DataFrame:
    """Return each city's largest employer and Herfindahl index (the sum of employers' squared advert shares)."""
    adverts = get_latest_adverts(postings, *POSTING_LOCATION_KEY, "company")
    valid_adverts = adverts.filter(
        F.col("city_name").isNotNull() & company_or_null().isNotNull()
    )
    employers = valid_adverts.groupBy(*POSTING_LOCATION_KEY, "company").agg(
        F.count("*").alias("held")
    )
    cities = employers.groupBy(*POSTING_LOCATION_KEY).agg(
        F.sum("held").alias("adverts"),
        F.count("*").alias("companies"),
        F.min(F.struct(-F.col("held"), "company"))["company"].alias("top_company"),
        F.max("held").alias("most_held"),
        F.sum(F.pow("held", 2)).alias("squares"),
    )
    shares = {
        "top_share": F.expr("most_held / adverts"),
        "concentration": F.expr("squares / pow(adverts, 2)"),
    }
    return cities.withColumns(shares).drop("most_held", "squares")
