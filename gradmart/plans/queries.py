"""End-to-end jobs exposed as queries over a folder of input tables, with recorded responses replacing network calls."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.ingest.cost_files import to_cost_rows, split_uploads_by_validity
from gradmart.ingest.landed import count_deliveries, assign_document_numbers
from gradmart.operators.numbering import next_number, with_row_number
from gradmart.plans import live_search, raw_zone, warehouse_build
from gradmart.session import run_concurrently, scratch_folder
from gradmart.sources.files import read_files
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.landing import list_documents
from gradmart.sources.search import RecordedTransport, configured_service
from gradmart.warehouse.conformed import ConformedWarehouse

_LOG = logging.getLogger(__name__)


def fetch_live_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every supported study city and return the flattened postings.

    Calls the service at ``spark.gradmart.search.url``, falling back to recorded responses if that is not set.
    ``origin`` indicates which source was used.
    """
    transport = configured_service(spark)
    if transport is None:
        _LOG.warning(
            "spark.gradmart.search.url is not set, so the search is answered from the recorded pages."
        )
        transport = RecordedTransport(read_input(spark, data_dir, "search_pages"))
    costs, mapping = read_inputs(spark, data_dir, "education_costs", "country_mapping")
    return live_search.fetch_live_postings(
        costs, mapping, transport, scratch_folder(spark, "crawl")
    )


def ingest_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first result page for each staged city to a new landing folder and read the documents back."""
    costs, mapping, pages = read_inputs(
        spark, data_dir, "education_costs", "country_mapping", "search_pages"
    )
    landing_folder = scratch_folder(spark, "landing")
    attempts = raw_zone.ingest_raw_postings(
        costs, mapping, RecordedTransport(pages), landing_folder
    )
    landed_documents = list_documents(spark, landing_folder).join(
        attempts.drop("body_chars"), "file_name"
    )
    return read_files(landed_documents, landing_folder, "body").select(
        "country_code", "city", "file_name", "body"
    )


def resume_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest weekly ingestion and report each location as skipped, fetched or failed."""
    costs, mapping, landed_documents, pages = read_inputs(
        spark,
        data_dir,
        "education_costs",
        "country_mapping",
        "landed_documents",
        "search_pages",
    )
    landing_folder = scratch_folder(spark, "landing")
    return raw_zone.resume_raw_ingest(
        costs, mapping, RecordedTransport(pages), landing_folder, landed_documents
    )


def load_landed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed postings from all valid landed documents, with salaries in USD."""
    inputs = read_inputs(
        spark, data_dir, "landed_documents", "country_mapping", "education_costs"
    )
    return raw_zone.load_landed_postings(
        *inputs, scratch_folder(spark, "landed-postings")
    ).postings


def extend_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial warehouse load, then a second with the uploads and landed documents, preserving surrogate keys.

    Returns a summary of what each load added to each table.
    """
    costs, postings, uploads, landed_documents, mapping = read_inputs(
        spark,
        data_dir,
        "education_costs",
        "job_postings",
        "cost_uploads",
        "landed_documents",
        "country_mapping",
    )
    warehouse = ConformedWarehouse(spark, scratch_folder(spark, "warehouse"))

    def union_uploaded_costs() -> DataFrame:
        valid_rows = split_uploads_by_validity(
            uploads.select("upload_id", "csv_text"), "upload_id"
        ).rows
        numbered = with_row_number(
            valid_rows,
            ["upload_id", "record_no"],
            "row_no",
            next_number(costs, "row_no"),
        )
        return costs.unionByName(to_cost_rows(numbered, "row_no"))

    _, combined_costs, documents = run_concurrently(
        spark,
        lambda: warehouse.append(costs, postings, "first"),
        union_uploaded_costs,
        lambda: assign_document_numbers(
            landed_documents, count_deliveries(landed_documents), "document_no"
        ),
    )
    second_summary = warehouse_build.load_documents(
        warehouse, combined_costs, documents, mapping, "second"
    )
    first_summary = warehouse.summary("first")
    return first_summary.select(F.lit(1).alias("load_no"), "*").union(
        second_summary.select(F.lit(2), "*")
    )
