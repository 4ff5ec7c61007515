"""Adverts: job postings deduplicated by ``job_id`` across searches and fetch weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import week_start
from gradmart.functions.geo import has_valid_coordinates
from gradmart.functions.money import positive_or_null
from gradmart.operators.picking import drop_nulls_without_pushdown, last_row_per_key
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup

POSTING_FETCH_ORDER = ("fetched_at", "posting_no")


def filter_postings_with_job_id(postings: DataFrame) -> DataFrame:
    """Return postings with a non-null ``job_id``, which is required for deduplication."""
    return postings.filter(F.col("job_id").isNotNull())


def get_latest_adverts(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``job_id`` and ``columns`` from each advert's latest record, pruning unused columns before the shuffle."""
    required_cols = dict.fromkeys(("job_id", *POSTING_FETCH_ORDER, *columns))
    keyed_postings = filter_postings_with_job_id(postings).select(*required_cols)
    return last_row_per_key(keyed_postings, ["job_id"], POSTING_FETCH_ORDER).select(
        "job_id", *columns
    )


def get_adverts_with_pay(
    costs: DataFrame, postings: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest adverts with ``country_name`` and ``pay`` (the USD salary midpoint, null if not positive)."""
    adverts = get_latest_adverts(
        postings, "country_name", "salary_min", "salary_max", *columns
    )
    converted = normalize_salaries(adverts, rate_lookup(costs), ["job_id"])
    return converted.select(
        "job_id",
        "country_name",
        *columns,
        positive_or_null("salary_mean_usd").alias("pay")
    )


def paid_adverts(costs: DataFrame, postings: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of ``get_adverts_with_pay`` with non-null ``pay``."""
    return drop_nulls_without_pushdown(
        get_adverts_with_pay(costs, postings, *columns), "pay"
    )


def get_geolocated_adverts(postings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest adverts that have a valid ``latitude`` and ``longitude``."""
    adverts = get_latest_adverts(postings, "latitude", "longitude", *columns)
    return adverts.filter(has_valid_coordinates(F.col("latitude"), F.col("longitude")))


def latest_fetch_week(postings: DataFrame) -> Column:
    """Return the Monday of the most recent fetch week as a scalar subquery."""
    return postings.agg(week_start(F.max("fetched_at"))).scalar()
