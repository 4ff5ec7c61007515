"""Build the location worklists and request URLs for job searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.addresses import landing_file_name, search_url
from gradmart.operators.numbering import shuffle_rows
from gradmart.schemas import COST_LOCATION_KEY
from gradmart.sources.countries import join_countries

DEFAULT_SEED = 42
MAX_PAGES = 5


def get_supported_locations(costs: DataFrame, country_mapping: DataFrame) -> DataFrame:
    """Return distinct ``country``, ``city`` and ``country_code`` rows for mapped countries, including null cities."""
    locations = costs.select(F.col("country").alias("country_name"), "city")
    mapped = join_countries(locations, country_mapping, "country_name")
    return mapped.select(
        F.col("country_name").alias("country"), "city", "country_code"
    ).distinct()


def location_worklist(
    costs: DataFrame, country_mapping: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the supported locations with a seeded random ``location_rank``, so that no country is favoured."""
    return shuffle_rows(
        get_supported_locations(costs, country_mapping),
        COST_LOCATION_KEY,
        "location_rank",
        seed,
    )


def build_city_worklist(costs: DataFrame, country_mapping: DataFrame) -> DataFrame:
    """Return ``country_code``, ``city`` and the landing ``file_name`` for each supported location with a city."""
    cities = get_supported_locations(costs, country_mapping).filter(
        F.col("city").isNotNull()
    )
    return cities.select(
        "country_code",
        "city",
        landing_file_name("country_code", "city").alias("file_name"),
    )


def request_urls(
    worklist: DataFrame, service_url: str, pages: int = MAX_PAGES
) -> DataFrame:
    """Expand ``build_city_worklist`` rows by ``page`` and build each ``url`` from the trimmed country code and city."""
    paged = worklist.withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(pages))))
    url = search_url(service_url, F.trim("country_code"), F.trim("city"), F.col("page"))
    return paged.select("country_code", "city", "page", url.alias("url"), "file_name")
