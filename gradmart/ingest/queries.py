"""Query entry points that run the ingestion steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.ingest import cost_files, flatten, landed, pagination, worklists
from gradmart.schemas import POSTING_LOCATION_KEY
from gradmart.session import scratch_folder
from gradmart.sources.countries import join_countries
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.search import EXAMPLE_SERVICE_URL, RecordedTransport


def location_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supported study locations with their country codes, in a deterministic pseudorandom order."""
    return worklists.location_worklist(
        *read_inputs(spark, data_dir, "education_costs", "country_mapping")
    )


def city_code_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged cities with the country codes used by the search service."""
    cities = worklists.build_city_worklist(
        *read_inputs(spark, data_dir, "education_costs", "country_mapping")
    )
    return cities.select("city", "country_code").toDF("City", "CountryCode")


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every page that a crawl may request, with its location's landing file name."""
    cities = worklists.build_city_worklist(
        *read_inputs(spark, data_dir, "education_costs", "country_mapping")
    )
    return worklists.request_urls(cities, EXAMPLE_SERVICE_URL)


def fetch_paginated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every supported location using the recorded responses, and list each request with its outcome."""
    costs, mapping, pages = read_inputs(
        spark, data_dir, "education_costs", "country_mapping", "search_pages"
    )
    responses = pagination.crawl_study_cities(
        costs, mapping, RecordedTransport(pages), scratch_folder(spark, "crawl")
    )
    return responses.drop("body")


def fetch_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded response to the weekly request for each staged city, including failures."""
    costs, mapping, pages = read_inputs(
        spark, data_dir, "education_costs", "country_mapping", "search_pages"
    )
    return pagination.fetch_raw_documents(
        worklists.build_city_worklist(costs, mapping), RecordedTransport(pages)
    )


def limit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded pages that a crawl would have used."""
    return pagination.limit_pages(read_input(spark, data_dir, "search_pages"))


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting in the successful recorded responses as JSON, including fields the warehouse ignores."""
    postings = flatten.explode_results(
        read_input(spark, data_dir, "search_pages").filter(
            pagination.is_successful_response()
        )
    )
    return postings.selectExpr("response_id", "position", "to_json(posting) AS posting")


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the successful recorded responses into one row per posting."""
    pages, mapping = read_inputs(spark, data_dir, "search_pages", "country_mapping")
    responses = join_countries(
        pages.filter(pagination.is_successful_response()),
        mapping,
        "country_code",
        "left",
    )
    job_id, *details = flatten.POSTING_PATHS
    return flatten.flatten_postings(responses).select(
        "response_id", "position", job_id, *POSTING_LOCATION_KEY, *details
    )


def validate_cost_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation summary for each uploaded cost file, including whether staging would accept it."""
    return cost_files.validate_cost_uploads(
        read_input(spark, data_dir, "cost_uploads"), "upload_id"
    )


def faulty_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header, record and cell errors that cause an upload to be rejected or its text truncated."""
    return cost_files.find_upload_errors(
        read_input(spark, data_dir, "cost_uploads"), "upload_id"
    )


def unusable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed documents that cannot yield postings, with the reason."""
    documents = landed.with_location(
        *read_inputs(spark, data_dir, "landed_documents", "country_mapping")
    )
    return (
        landed.unusable_documents(documents)
        .select("document_id", "file_name", "landed_at", "reason")
        .distinct()
    )
