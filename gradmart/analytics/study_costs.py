"""Study cost and tuition reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.money import total_course_cost, positive_or_null
from gradmart.functions.text import normalize_name
from gradmart.operators.quantiles import ALL_ROWS, exact_medians
from gradmart.operators.running import preceding_max, with_window_measures
from gradmart.operators.totals import rollup_by_depth
from gradmart.schemas import COST_OFFER_KEY, COST_LOCATION_KEY

DEGREE_LEVELS = ("bachelor", "master", "phd")


def get_priced_offers(costs: DataFrame) -> DataFrame:
    """Add the course's ``total_cost`` and drop rows where it cannot be computed."""
    return costs.withColumn("total_cost", total_course_cost()).filter(
        F.col("total_cost").isNotNull()
    )


def city_cost_medians(costs: DataFrame, **medians: str) -> DataFrame:
    """Return medians of the given cost columns per non-null country and city, using only positive values."""
    amounts = costs.dropna(subset=list(COST_LOCATION_KEY)).withColumns(
        {name: positive_or_null(name) for name in medians.values()}
    )
    return exact_medians(amounts, COST_LOCATION_KEY, medians)


def study_cost_rollup(costs: DataFrame) -> DataFrame:
    """Return the offer count and min, mean and max total cost per university, city, country and overall."""
    levels = (*COST_LOCATION_KEY, "university")
    by_university = get_priced_offers(costs).groupBy(*levels)
    universities = by_university.agg(
        F.count("*").alias("offers"),
        F.min("total_cost").alias("least"),
        F.sum("total_cost").alias("summed"),
        F.max("total_cost").alias("greatest"),
    )
    measures = [
        F.coalesce(F.sum("offers"), F.lit(0)).alias("offers"),
        F.min("least").alias("min_total"),
        (F.sum("summed") / F.sum("offers")).alias("mean_total"),
        F.max("greatest").alias("max_total"),
    ]
    return rollup_by_depth(universities, levels, measures)


def tuition_by_level(costs: DataFrame) -> DataFrame:
    """Return median tuition per country and program, pivoted on ``DEGREE_LEVELS``. Zero tuition is included."""
    level = F.col("level")
    offers = (
        costs.withColumn("level", normalize_name(level))
        .filter(level.isin(*DEGREE_LEVELS))
        .filter("tuition_usd >= 0")
    )
    medians = exact_medians(
        offers,
        ["country", "program", "level"],
        {"tuition": "tuition_usd"},
        {"offers": ALL_ROWS},
    )
    pivot_cols = (
        F.max(F.when(level == name, F.col("tuition"))).alias(f"{name}_tuition")
        for name in DEGREE_LEVELS
    )
    return medians.groupBy("country", "program").agg(
        F.sum("offers").alias("offers"), *pivot_cols
    )


def tuition_price_changes(costs: DataFrame) -> DataFrame:
    """Return cost rows whose tuition differs from the same offer's previous record in load order."""
    prices = costs.filter("tuition_usd >= 0").select(
        "row_no", *COST_OFFER_KEY, "tuition_usd"
    )
    with_previous = with_window_measures(
        prices,
        COST_OFFER_KEY,
        ["row_no"],
        previous=preceding_max(F.struct("row_no", "tuition_usd")),
    )
    return with_previous.filter("tuition_usd != previous.tuition_usd").selectExpr(
        "row_no",
        *COST_OFFER_KEY,
        "previous.row_no AS previous_row_no",
        "previous.tuition_usd AS old_tuition",
        "tuition_usd AS new_tuition",
        "try_divide(new_tuition, old_tuition) AS change_ratio",
    )
