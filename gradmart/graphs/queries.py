"""Query entry points that run the graph analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.graphs import networks
from gradmart.sources.inputs import read_input


def labour_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into labour markets by the adverts that their search results share."""
    return networks.labour_market_areas(read_input(spark, data_dir, "job_postings"))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company name variants and aliases into groups with one canonical name each."""
    return networks.company_alias_groups(read_input(spark, data_dir, "job_postings"))


def city_hiring_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's PageRank centrality in the location-employer graph."""
    return networks.city_hiring_rank(read_input(spark, data_dir, "job_postings"))


def posting_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high advert density, regardless of city names and borders."""
    return networks.posting_hotspots(read_input(spark, data_dir, "job_postings"))
