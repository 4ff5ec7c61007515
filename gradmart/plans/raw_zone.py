"""Weekly raw ingestion, which lands the first result page for each staged city as one document per location."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.functions.dates import date_key, posting_date, week_start
from gradmart.ingest.landed import (
    deduplicate_documents,
    landed_postings,
    unusable_documents,
    with_location,
)
from gradmart.ingest.pagination import fetch_raw_documents, is_successful_response
from gradmart.ingest.worklists import build_city_worklist
from gradmart.plans.staging import CostStaging, stage_education_costs
from gradmart.session import checkpoint, run_concurrently, scratch_folder
from gradmart.sources import folders
from gradmart.sources.files import read_files
from gradmart.sources.landing import land_documents, list_documents
from gradmart.sources.search import Transport, batch_requests
from gradmart.sources.tables import AppendTable, new_load_name
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup

_FETCH_ATTEMPT_FIELDS = "country_code string, city string, file_name string, body_chars bigint, existed boolean"
_LANDED_POSTING_FIELDS = (
    "document_id bigint, position int, country_name string, city_name string, job_id string, title string, "
    "company string, contract_time string, category string, salary_min_usd bigint, salary_mean_usd bigint, "
    "salary_max_usd bigint, date_key int"
)
_QUARANTINE_FIELDS = "document_id bigint, file_name string, landed_at timestamp_ntz, reason string, body string"


class LoadedPostings(NamedTuple):
    """The typed ``postings`` table and the ``quarantine`` table of invalid documents."""

    postings: DataFrame
    quarantine: DataFrame


def ingest_raw_postings(
    staging_df: DataFrame, mapping: DataFrame, transport: Transport, landing_folder: str
) -> DataFrame:
    """Request page 1 once per staged city and land the raw response, overwriting the location's previous document.

    A failed request writes nothing and does not abort the run. Returns the worklist with ``body_chars`` (the length of
    the landed document, or null on failure) and ``existed`` (whether there was a previous document).
    """
    return _fetch_and_land(
        build_city_worklist(staging_df, mapping), transport, landing_folder
    )


def resume_raw_ingest(
    staging_df: DataFrame,
    mapping: DataFrame,
    transport: Transport,
    landing_folder: str,
    landing_log: DataFrame | None = None,
) -> DataFrame:
    """Resume the latest weekly run, fetching only the locations with no document landed since that week's Monday.

    Progress is read from the landing folder. If documents are moved out of it, pass ``landing_log`` (``file_name``,
    ``landed_at``) to account for them; its latest week is then taken as the week of the run. Returns the worklist with
    each location's ``action``: ``skipped``, ``fetched`` or ``failed``. Failures are retried on the next restart.
    """
    folders.create_folder(staging_df.sparkSession, landing_folder)
    file_listing = list_documents(staging_df.sparkSession, landing_folder).drop("path")
    history_dfs = (
        [file_listing]
        if landing_log is None
        else [landing_log.select(*file_listing.columns), file_listing]
    )
    run_week_start = F.coalesce(
        *(df.agg(week_start(F.max("landed_at"))).scalar() for df in history_dfs)
    )
    current_run_files = reduce(DataFrame.union, history_dfs).filter(
        week_start("landed_at") >= run_week_start
    )
    completed = current_run_files.select(
        "file_name", F.lit("skipped").alias("action")
    ).distinct()
    worklist = checkpoint(
        build_city_worklist(staging_df, mapping).join(completed, "file_name", "left")
    )

    attempts = _fetch_and_land(
        worklist.filter("action IS NULL"), transport, landing_folder
    )
    fetch_results = attempts.withColumn(
        "action", F.when(F.col("body_chars").isNull(), "failed").otherwise("fetched")
    )
    all_results = fetch_results.unionByName(
        worklist.filter("action IS NOT NULL"), allowMissingColumns=True
    )
    return all_results.select(
        "country_code", "city", "file_name", "action", "body_chars"
    )


def refresh_raw_zone(
    spark: SparkSession,
    uploads_folder: str,
    staging_folder: str,
    mapping: DataFrame,
    transport: Transport,
    landing_folder: str,
) -> DataFrame:
    """Stage the uploads, run ingestion for the updated staging table and return all documents in the landing folder.

    A document's ``outcome`` is ``new``, ``replaced``, ``kept_failed`` (its request failed) or ``kept_unlisted`` (its
    name is not on the worklist). Documents are never deleted.
    """
    stage_education_costs(spark, uploads_folder, staging_folder)
    attempts = ingest_raw_postings(
        CostStaging(spark, staging_folder).rows.read(),
        mapping,
        transport,
        landing_folder,
    )

    fetch_results = attempts.select(
        "file_name", "existed", F.col("body_chars").isNotNull().alias("fetched")
    )
    documents = list_documents(spark, landing_folder).join(
        fetch_results, "file_name", "left"
    )
    outcome = (
        F.when(F.col("fetched").isNull(), "kept_unlisted")
        .when(~F.col("fetched"), "kept_failed")
        .when(F.col("existed"), "replaced")
        .otherwise("new")
    )
    document_outcomes = documents.select("path", "file_name", outcome.alias("outcome"))
    return read_files(document_outcomes, landing_folder, "body").select(
        "file_name", "body", "outcome"
    )


def load_landed_postings(
    documents: DataFrame,
    mapping: DataFrame,
    costs: DataFrame,
    target_folder: str,
    load: str | None = None,
) -> LoadedPostings:
    """Append the postings from landed documents to a table, with salaries in USD, and quarantine invalid documents."""
    spark, load = documents.sparkSession, load or new_load_name()
    postings = AppendTable(spark, f"{target_folder}/postings", _LANDED_POSTING_FIELDS)
    quarantine = AppendTable(spark, f"{target_folder}/quarantine", _QUARANTINE_FIELDS)

    def write_postings() -> None:
        flattened = landed_postings(deduplicate_documents(documents), mapping)
        normalized = normalize_salaries(
            flattened, rate_lookup(costs), ["document_id", "position"]
        )
        postings.append(
            normalized.withColumn("date_key", date_key(posting_date("created_at"))),
            load,
        )

    def write_quarantine() -> None:
        quarantine.append(
            deduplicate_documents(
                unusable_documents(with_location(documents, mapping))
            ),
            load,
        )

    run_concurrently(spark, write_postings, write_quarantine)
    return LoadedPostings(postings.read(), quarantine.read())


def _fetch_and_land(
    worklist: DataFrame, transport: Transport, landing_folder: str
) -> DataFrame:
    """Fetch and land responses in batches, so that an interrupted run loses at most one batch."""

    def ingest_batch(cities: DataFrame) -> DataFrame:
        responses = fetch_raw_documents(cities, transport).withColumn(
            "body", F.when(is_successful_response(), F.col("body"))
        )
        documents = responses.drop("status").withColumn(
            "body_chars", F.length("body").cast("long")
        )
        return land_documents(documents, landing_folder)

    if transport.requests_per_slice is None:
        return ingest_batch(worklist)
    spark = worklist.sparkSession
    folders.create_folder(spark, landing_folder)
    attempts = AppendTable(
        spark, scratch_folder(spark, "attempts"), _FETCH_ATTEMPT_FIELDS
    )
    for cities in batch_requests(worklist, ["file_name"], transport):
        attempts.append(ingest_batch(cities))
    return attempts.read()
