"""Completeness and freshness audits for ingested search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import week_start, weeks_between
from gradmart.functions.documents import allow_duplicate_json_keys, extract_json_path
from gradmart.ingest.flatten import parse_results
from gradmart.ingest.pagination import OUTCOME_OK
from gradmart.ingest.worklists import build_city_worklist


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """Compare the fetched posting count with the service's reported total for each location of a paginated crawl.

    ``stopped_by`` is the outcome of the last request, or ``page_limit`` if that request succeeded. With the counts, it
    shows whether raising the page limit or retrying failed requests would recover more of the ``missed`` postings.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    is_success = F.col("outcome") == OUTCOME_OK
    last_outcome = F.max_by("outcome", "page")
    reported_count = F.when(
        is_success & (F.col("page") == 1),
        extract_json_path(F.col("body"), ".count", "bigint"),
    )
    by_location = responses.withColumn("reported", reported_count).groupBy(
        "country_code", "city_name"
    )
    location_stats = by_location.agg(
        F.count_if(is_success).alias("good_pages"),
        F.when(last_outcome == OUTCOME_OK, "page_limit")
        .otherwise(last_outcome)
        .alias("stopped_by"),
        F.sum("result_count").alias("fetched"),
        F.max("reported").alias("reported"),
    )
    return location_stats.withColumn(
        "missed", F.expr("reported - least(reported, fetched)")
    )


def landing_freshness(
    costs: DataFrame, mapping: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report when a usable document last landed for each worklist city, and its lag in weeks behind the latest run.

    The ``state`` is ``current`` (in the latest run), ``stale``, ``unusable`` (no document has had a results array) or
    ``never_landed``.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    usable_landed_at = F.when(
        parse_results(F.col("body")).isNotNull(), F.col("landed_at")
    )
    latest_landings = documents.groupBy("file_name").agg(
        F.max("landed_at").alias("last_landed_at"),
        F.max(usable_landed_at).alias("last_usable_at"),
    )
    latest_run_week = documents.agg(week_start(F.max("landed_at"))).scalar()
    cities = (
        build_city_worklist(costs, mapping)
        .join(latest_landings, "file_name", "left")
        .drop("file_name")
    )
    state = (
        F.when(F.col("last_landed_at").isNull(), "never_landed")
        .when(F.col("last_usable_at").isNull(), "unusable")
        .when(F.col("weeks_behind") > 0, "stale")
        .otherwise("current")
    )
    cities_with_lag = cities.withColumn(
        "weeks_behind", weeks_between(week_start("last_usable_at"), latest_run_week)
    )
    return cities_with_lag.withColumn("state", state)
