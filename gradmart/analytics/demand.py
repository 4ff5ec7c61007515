"""Job demand reports by study program and by distance from study cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_latest_adverts, get_geolocated_adverts
from gradmart.functions.text import company_or_null
from gradmart.operators.joins import Lookup
from gradmart.operators.phrases import normalize_phrase, with_mentioned_phrases
from gradmart.operators.proximity import within_radius
from gradmart.operators.quantiles import exact_medians
from gradmart.schemas import (
    POSTING_TO_COST_LOCATION,
    COST_LOCATION_KEY,
    POSTING_LOCATION_KEY,
)
from gradmart.session import checkpoint, run_concurrently

COMMUTE_RADIUS_KM = 25.0


def program_job_demand(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Per city and program, count the city's adverts, those with the program in their title, and their employers."""
    location_key = list(COST_LOCATION_KEY)
    programs = (
        costs.select(*location_key, "program")
        .dropna()
        .distinct()
        .withColumn("phrase", normalize_phrase("program"))
    )
    adverts = get_latest_adverts(
        postings, *POSTING_LOCATION_KEY, "title", "company"
    ).withColumnsRenamed(POSTING_TO_COST_LOCATION)
    programs, adverts = run_concurrently(
        costs.sparkSession, lambda: checkpoint(programs), lambda: checkpoint(adverts)
    )

    city_totals = adverts.groupBy(*location_key).agg(F.count("*").alias("city_adverts"))
    mentions = with_mentioned_phrases(adverts, "title", programs, ["job_id"])
    match_counts = mentions.groupBy(*location_key, "phrase").agg(
        F.count("*").alias("matching_adverts"),
        F.count_distinct(company_or_null()).alias("matching_companies"),
    )
    program_counts = programs.join(match_counts, [*location_key, "phrase"], "left")
    count_cols = ["city_adverts", "matching_adverts", "matching_companies"]
    return (
        Lookup(city_totals, location_key)
        .attach(program_counts, ["program"])
        .select(*location_key, "program", *count_cols)
        .fillna(0, count_cols)
    )


def jobs_near_study_cities(
    costs: DataFrame, postings: DataFrame, radius_km: float = COMMUTE_RADIUS_KM
) -> DataFrame:
    """Count adverts and employers within ``radius_km`` of each study city, regardless of search location.

    A city's centre is the median of its own adverts' coordinates, which is robust to a few geocoding errors.
    """
    location_key = list(COST_LOCATION_KEY)
    adverts = checkpoint(
        get_geolocated_adverts(
            postings, *POSTING_LOCATION_KEY, "company"
        ).withColumnsRenamed(POSTING_TO_COST_LOCATION)
    )
    coordinates = {"centre_latitude": "latitude", "centre_longitude": "longitude"}
    medians = exact_medians(adverts, location_key, coordinates, stored=True)
    cities = checkpoint(
        medians.join(costs.select(*location_key).distinct(), location_key, "left_semi")
    )

    # Deduplicate centres so distances are computed once per centre. Grouping the adverts too would add a shuffle.
    centre_key = list(coordinates)
    advert_points = adverts.select(
        "job_id", "latitude", "longitude", company_or_null().alias("company")
    )
    nearby_adverts = within_radius(
        advert_points, cities.select(*centre_key).distinct(), radius_km, ["job_id"]
    )
    nearby_counts = nearby_adverts.groupBy(*centre_key).agg(
        F.count("*").alias("nearby_adverts"),
        F.count_distinct("company").alias("nearby_companies"),
    )
    count_cols = ["nearby_adverts", "nearby_companies"]
    city_counts = (
        cities.join(nearby_counts, centre_key, "left")
        .select(*location_key, *centre_key, *count_cols)
        .fillna(0, count_cols)
    )
    return city_counts.withColumnsRenamed(coordinates)
