"""Maintenance jobs as queries over a directory of input tables. Each writes its table to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.maintenance import companies, history, merges, repair, replay, restatement
from gradmart.session import scratch_folder
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.tables import write_new_table
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup


def merge_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension with new companies from the postings added under new surrogate keys."""
    existing, postings = read_inputs(
        spark, data_dir, "loaded_companies", "job_postings"
    )
    return companies.merge_company_dimension(
        existing, postings, scratch_folder(spark, "companies")
    )


def merge_landed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed documents and return the current adverts, each marked inserted, updated or unchanged."""
    postings, documents = read_inputs(
        spark, data_dir, "job_postings", "landed_documents"
    )
    return merges.merge_landed_postings(
        postings, documents, scratch_folder(spark, "adverts")
    )


def upsert_education_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads and return the current row per study offer, marked inserted, updated or unchanged."""
    costs, uploads = read_inputs(spark, data_dir, "education_costs", "cost_uploads")
    return merges.upsert_education_costs(
        costs, uploads, scratch_folder(spark, "offers")
    )


def replay_rejected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job fact table, add the uploaded territories and report which quarantined postings are recovered."""
    costs, postings, uploads = read_inputs(
        spark, data_dir, "education_costs", "job_postings", "cost_uploads"
    )
    mart_dir = scratch_folder(spark, "job-mart")
    replay.JobMart(spark, mart_dir).build(costs, postings)
    return replay.replay_rejected_postings(uploads, mart_dir)


def deduplicate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staging table, keeping the first occurrence of each row."""
    deduplicated = repair.deduplicate_staging(
        read_input(spark, data_dir, "education_costs")
    )
    return write_new_table(deduplicated, scratch_folder(spark, "cleaned-costs"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's SCD2 versions with their validity intervals."""
    versions = history.posting_history(read_input(spark, data_dir, "job_postings"))
    return write_new_table(versions, scratch_folder(spark, "posting-history"))


def restate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write converted postings partitioned by country, restate them at the latest valid rates and report the impact."""
    costs, postings = read_inputs(spark, data_dir, "education_costs", "job_postings")
    table = restatement.salary_table(spark, scratch_folder(spark, "salaries"))
    table.replace(normalize_salaries(postings, rate_lookup(costs)))
    return restatement.restate_salaries(table, costs)
