"""Reports comparing study costs with local pay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.analytics.pay import aggregate_city_pay
from gradmart.analytics.study_costs import city_cost_medians, get_priced_offers
from gradmart.operators.joins import Lookup
from gradmart.operators.picking import last_row_per_key
from gradmart.operators.quantiles import exact_medians
from gradmart.operators.running import (
    group_sum,
    preceding_max,
    with_window_measures,
    running_sum,
)
from gradmart.schemas import COST_LOCATION_KEY
from gradmart.session import checkpoint, run_concurrently

# Minimum sample size for a city's median pay to be reliable enough for ranking.
MIN_PAID_ADVERTS = 5


def study_payback(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Join priced offers to city pay and add ``payback_years``: total cost divided by the city's median pay."""
    offers = Lookup(aggregate_city_pay(costs, postings), COST_LOCATION_KEY).attach(
        get_priced_offers(costs), ["row_no"]
    )
    return offers.fillna({"paid_adverts": 0}).withColumn(
        "payback_years", F.expr("total_cost / median_pay")
    )


def best_payback_programs(
    costs: DataFrame, postings: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the offers with the shortest payback per program and level, using each offer's latest price."""
    course_key = ("program", "level")
    university_key = (*COST_LOCATION_KEY, "university")
    value_cols = ("row_no", "total_cost", "payback_years")
    valid_offers = (
        _get_rankable_offers(costs, postings)
        .dropna(subset=["university", *course_key])
        .select(*course_key, *university_key, *value_cols)
    )
    latest_offers = last_row_per_key(
        valid_offers, [*course_key, *university_key], ["row_no"]
    )
    # Spark applies a limit on row_number before the shuffle, so each task sends at most top_n rows per course.
    rank = F.row_number().over(
        Window.partitionBy(*course_key).orderBy("payback_years", "row_no")
    )
    return latest_offers.select(
        *course_key, rank.alias("place"), *university_key, *value_cols
    ).filter(F.col("place") <= top_n)


def cost_pay_frontier(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the Pareto frontier of cities per degree level, minimizing median cost and maximizing median pay."""
    offers = _get_rankable_offers(costs, postings).filter(F.col("level").isNotNull())
    cities = checkpoint(
        exact_medians(
            offers,
            ["level", *COST_LOCATION_KEY, "median_pay"],
            {"median_cost": "total_cost"},
        )
    )
    # Sorted by ascending cost, then descending pay, a city can only be dominated by an earlier row. If any earlier row
    # dominates it, so does the highest-paid one, so a running maximum replaces a pairwise comparison.
    score = F.struct("median_pay", (-F.col("median_cost")).alias("cheapness"))
    order_cols = ["median_cost", "falling_pay", *COST_LOCATION_KEY]
    with_preceding_max = with_window_measures(
        cities.withColumn("falling_pay", -F.col("median_pay")),
        ["level"],
        order_cols,
        rival=preceding_max(score),
    )
    frontier = with_preceding_max.filter(
        F.col("rival").isNull() | (F.col("rival") <= score)
    )
    return frontier.select("level", *COST_LOCATION_KEY, "median_cost", "median_pay")


def city_affordability(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Rank cities within each country by pay adjusted to a living-cost index of 100, with rent as a share of pay."""
    cities = checkpoint(_join_city_pay_and_costs(costs, postings)).selectExpr(
        "*",
        "100 * median_pay / median_index AS adjusted_pay",
        "12 * median_rent / median_pay AS rent_share",
    )
    one = F.lit(1)
    with_counts = with_window_measures(
        cities,
        ["country"],
        ["adjusted_pay"],
        no_better=running_sum(one),
        cities=group_sum(one),
    )
    return with_counts.selectExpr(
        *cities.columns, "int(cities - no_better + 1) AS country_rank"
    )


def living_cost_pay_correlation(
    costs: DataFrame, postings: DataFrame, min_cities: int = 3
) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of city pay on living-cost index per country."""
    by_country = _join_city_pay_and_costs(costs, postings).groupBy("country")
    moments = by_country.agg(
        F.count("*").alias("cities"),
        F.avg("median_index").alias("mean_index"),
        F.avg("median_pay").alias("mean_pay"),
        F.covar_pop("median_index", "median_pay").alias("covariance"),
        # Compare min and max to detect constant values, since rounding can leave their variance slightly above zero.
        F.when(
            F.min("median_index") < F.max("median_index"), F.var_pop("median_index")
        ).alias("index_variance"),
        F.when(
            F.min("median_pay") < F.max("median_pay"), F.var_pop("median_pay")
        ).alias("pay_variance"),
    )
    return moments.filter(F.col("cities") >= min_cities).selectExpr(
        "country",
        "cities",
        "try_divide(covariance, sqrt(index_variance * pay_variance)) AS correlation",
        "try_divide(covariance, index_variance) AS slope",
        "mean_pay - slope * mean_index AS intercept",
    )


def _get_rankable_offers(costs: DataFrame, postings: DataFrame) -> DataFrame:
    return study_payback(costs, postings).filter(
        F.col("paid_adverts") >= MIN_PAID_ADVERTS
    )


def _join_city_pay_and_costs(costs: DataFrame, postings: DataFrame) -> DataFrame:
    city_pay, living_costs = run_concurrently(
        costs.sparkSession,
        lambda: aggregate_city_pay(costs, postings).filter(
            F.col("paid_adverts") >= MIN_PAID_ADVERTS
        ),
        lambda: city_cost_medians(
            costs, median_index="living_cost_index", median_rent="rent_usd"
        ),
    )
    return city_pay.drop("paid_adverts").join(
        living_costs.filter("median_index IS NOT NULL"), list(COST_LOCATION_KEY)
    )
