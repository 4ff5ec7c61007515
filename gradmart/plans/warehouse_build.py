"""Load the star schema from cost exports and a job search, or from the raw zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradmart.functions.addresses import KEYWORD
from gradmart.ingest.cost_files import read_cost_rows
from gradmart.ingest.flatten import POSTING_PATHS, posting_number
from gradmart.ingest.landed import landed_postings
from gradmart.ingest.worklists import DEFAULT_SEED, MAX_PAGES
from gradmart.plans.live_search import fetch_live_postings
from gradmart.plans.staging import CostStaging
from gradmart.schemas import POSTING_LOCATION_KEY
from gradmart.session import scratch_folder
from gradmart.sources.countries import country_lookup
from gradmart.sources.database import Database
from gradmart.sources.delimited import CSV_PATTERNS
from gradmart.sources.landing import read_numbered_documents
from gradmart.sources.search import Transport
from gradmart.sources.tables import new_load_name, write_scratch_table
from gradmart.warehouse.conformed import ConformedWarehouse
from gradmart.warehouse.star import STAR_TABLES, Warehouse

LOAD_LOG = "warehouse_loads"


def build_warehouse(
    spark: SparkSession,
    exports_path: str,
    transport: Transport,
    target_folder: str,
    *,
    patterns: Sequence[str] = CSV_PATTERNS,
    mapping: DataFrame | None = None,
    load: str | None = None,
    crawl_folder: str | None = None,
    max_pages: int = MAX_PAGES,
    seed: int = DEFAULT_SEED,
    keyword: str = KEYWORD,
    continue_keys: bool = False,
) -> DataFrame:
    """Read cost exports, fetch their cities' postings, append the star schema to ``target_folder`` and summarize the load.

    ``exports_path`` is a single file, or a folder from which the files matching ``patterns`` are read.

    Nothing is written if the search returns no postings. To resume a failed build without duplicate requests or
    writes, set ``load`` and ``crawl_folder`` and reuse the same values on retry. Surrogate keys start from 1 in every
    load unless ``continue_keys`` is set, in which case the load shares its dimensions with previous loads.
    """
    mapping = country_lookup(spark) if mapping is None else mapping
    crawl_folder = crawl_folder or scratch_folder(spark, "crawl")
    costs = write_scratch_table(read_cost_rows(spark, exports_path, patterns), "costs")
    postings = fetch_live_postings(
        costs, mapping, transport, crawl_folder, max_pages, seed, keyword
    )
    return _load_and_summarize(
        (ConformedWarehouse if continue_keys else Warehouse)(spark, target_folder),
        costs,
        postings,
        load,
    )


def load_raw_zone(
    warehouse: Warehouse,
    staging_folder: str,
    landing_folder: str,
    mapping: DataFrame,
    load: str | None = None,
) -> DataFrame:
    """Load the currently staged costs and landed documents without making any requests, and summarize the load."""
    spark = warehouse.spark
    documents = read_numbered_documents(spark, landing_folder, "document_no")
    return load_documents(
        warehouse,
        CostStaging(spark, staging_folder).cost_rows(),
        documents,
        mapping,
        load,
    )


def load_documents(
    warehouse: Warehouse,
    costs: DataFrame,
    documents: DataFrame,
    mapping: DataFrame,
    load: str | None = None,
) -> DataFrame:
    """Load cost rows and the postings in raw ``documents`` (``document_no``, ``file_name``, ``body``)."""
    posting_no = posting_number(documents["document_no"])
    postings = landed_postings(documents, mapping).select(
        posting_no, *POSTING_LOCATION_KEY, *POSTING_PATHS
    )
    return _load_and_summarize(warehouse, costs, postings, load)


def copy_to_database(warehouse: Warehouse, load: str, database: Database) -> list[str]:
    """Append a completed load to the same-named tables in a SQL database, dimensions first; return the names written.

    Each table's rows and its ``warehouse_loads`` log entry are committed in one transaction, so retrying a failed copy
    is idempotent.
    """
    if warehouse.finished(load) != list(STAR_TABLES):
        raise ValueError(f"Load {load} is not finished.")
    if not database.has_table(LOAD_LOG):
        columns = '"load" VARCHAR(255) NOT NULL, "table" VARCHAR(255) NOT NULL, PRIMARY KEY ("load", "table")'
        database.transact(f'CREATE TABLE "{LOAD_LOG}" ({columns})')
    copied_tables = database.query(
        f"""SELECT "table" FROM "{LOAD_LOG}" WHERE "load" = '{load}'"""
    ).collect()
    pending_tables = [name for name in STAR_TABLES if (name,) not in copied_tables]
    for name in pending_tables:
        log_insert_sql = f"""INSERT INTO "{LOAD_LOG}" VALUES ('{load}', '{name}')"""
        database.append(warehouse.read(name, load), f'"{name}"', log_insert_sql)
    return pending_tables


def _load_and_summarize(
    warehouse: Warehouse, costs: DataFrame, postings: DataFrame, load: str | None
) -> DataFrame:
    load = load or new_load_name()
    warehouse.append(costs, write_scratch_table(postings, "postings"), load)
    return warehouse.summary(load)
