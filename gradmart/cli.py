"""Command-line interface: ``python -m gradmart COMMAND`` or ``spark-submit gradmart/__main__.py COMMAND``.

Secrets are read from JSON files because command-line arguments are visible to other users on the machine.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gradmart.functions.addresses import KEYWORD
from gradmart.ingest.worklists import DEFAULT_SEED, MAX_PAGES
from gradmart.maintenance import companies, company_repair, merges, replay
from gradmart.plans import (
    database_staging,
    live_search,
    raw_zone,
    staging,
    warehouse_build,
)
from gradmart.session import build_session
from gradmart.sources.countries import country_lookup
from gradmart.sources.database import Database
from gradmart.sources.delimited import CSV_PATTERNS
from gradmart.sources.search import (
    HttpTransport,
    RecordedTransport,
    Transport,
    read_secrets,
)
from gradmart.streaming import deliveries, postings, responses
from gradmart.warehouse.conformed import ConformedWarehouse
from gradmart.warehouse.star import Warehouse

_QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "maintenance",
    "audits",
    "analytics",
    "graphs",
    "models",
)

_STREAMING_JOBS = (
    deliveries.ingest_weekly_incremental,
    deliveries.stream_cost_uploads,
    deliveries.stream_latest_documents,
    postings.stream_company_keys,
    postings.stream_job_facts,
    postings.stream_listing_spells,
    postings.stream_new_adverts,
    postings.stream_salary_changes,
    postings.stream_weekly_volumes,
    responses.stream_fetch_health,
    responses.stream_fetch_recoveries,
)

_MERGE_JOBS = (
    companies.merge_company_dimension,
    merges.merge_landed_postings,
    merges.upsert_education_costs,
)

_REPAIR_JOBS = (company_repair.repair_company_keys, replay.replay_rejected_postings)

_Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output`` if given, otherwise show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gradmart").setLevel(logging.INFO)
    result = options.job(build_session(), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a directory of input tables, keyed by name."""
    modules = [
        importlib.import_module(f"gradmart.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the star schema from cost exports and a job search."""
    return warehouse_build.build_warehouse(
        spark,
        options.exports,
        _create_transport(spark, options),
        options.target,
        patterns=options.pattern or CSV_PATTERNS,
        mapping=_load_country_mapping(spark, options),
        load=options.load,
        crawl_folder=options.crawl,
        max_pages=options.max_pages,
        seed=options.seed,
        keyword=options.keyword,
        continue_keys=options.continue_keys,
    )


def _load_raw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the staged costs and landed documents into the star schema, preserving keys from earlier loads."""
    warehouse = ConformedWarehouse(spark, options.target)
    mapping = _load_country_mapping(spark, options)
    return warehouse_build.load_raw_zone(
        warehouse, options.staging, options.landing, mapping, options.load
    )


def _copy_to_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a completed warehouse load to a SQL database."""
    warehouse = Warehouse(spark, options.warehouse)
    database = Database(spark, options.jdbc_url, read_secrets(options.properties))
    warehouse_build.copy_to_database(warehouse, options.load, database)
    return warehouse.summary(options.load)


def _fetch_postings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch paginated search results for every staged city and save the responses."""
    costs = _read_staged_costs(spark, options)
    mapping = _load_country_mapping(spark, options)
    transport = _create_transport(spark, options)
    return live_search.fetch_live_postings(
        costs,
        mapping,
        transport,
        options.crawl,
        options.max_pages,
        options.seed,
        options.keyword,
    )


def _stage_costs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append uploaded cost files to the staging table (a directory or JDBC URL) and list the rejected files."""
    if database := _get_staging_database(spark, options):
        if options.load:
            raise ValueError(
                "A staging table in a database does not record load names."
            )
        return database_staging.stage_uploads_in_database(options.uploads, database)
    return staging.stage_education_costs(
        spark, options.uploads, options.staging, options.load
    )


def _load_costs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a cost export file or directory to a table, and report each file as loaded or skipped."""
    patterns = options.pattern or CSV_PATTERNS
    return staging.load_cost_exports(
        spark, options.exports, options.target, patterns, options.load
    )


def _ingest_raw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest the first result page for every staged city into the landing zone."""
    costs = _read_staged_costs(spark, options)
    mapping = _load_country_mapping(spark, options)
    transport = _create_transport(spark, options)
    if options.resume:
        return raw_zone.resume_raw_ingest(costs, mapping, transport, options.landing)
    return raw_zone.ingest_raw_postings(costs, mapping, transport, options.landing)


def _refresh_raw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage uploaded cost files, then ingest the first result page for every staged city into the landing zone."""
    mapping = _load_country_mapping(spark, options)
    transport = _create_transport(spark, options)
    return raw_zone.refresh_raw_zone(
        spark, options.uploads, options.staging, mapping, transport, options.landing
    )


def _stage_raw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the landed documents to the raw staging table without flattening them."""
    return staging.stage_raw_documents(
        spark, options.landing, options.target, options.load_time
    )


def _call(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job, resolving each parameter by annotation to the session, a path, or a DataFrame read from Parquet."""

    def resolve_argument(
        parameter: inspect.Parameter,
    ) -> SparkSession | DataFrame | str:
        if parameter.annotation is SparkSession:
            return spark
        path = getattr(options, parameter.name)
        return spark.read.parquet(path) if parameter.annotation is DataFrame else path

    return options.function(
        *map(resolve_argument, inspect.signature(options.function).parameters.values())
    )


def _create_transport(spark: SparkSession, options: argparse.Namespace) -> Transport:
    if options.recorded:
        return RecordedTransport(spark.read.parquet(options.recorded))
    return HttpTransport(
        options.service_url,
        read_secrets(options.credentials),
        options.pages_per_second,
        options.connections,
        options.timeout,
        requests_per_slice=options.requests_per_slice,
    )


def _load_country_mapping(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return (
        spark.read.parquet(options.mapping)
        if options.mapping
        else country_lookup(spark)
    )


def _read_staged_costs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if database := _get_staging_database(spark, options):
        return database_staging.places_in_database(database)
    return staging.CostStaging(spark, options.staging).rows.read()


def _get_staging_database(
    spark: SparkSession, options: argparse.Namespace
) -> Database | None:
    is_database = options.staging.startswith("jdbc:")
    return (
        Database(spark, options.staging, read_secrets(options.properties))
        if is_database
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradmart", description="Study costs and job postings in one warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build = _add_command(
        subparsers, "build-warehouse", _build_warehouse, "exports", "target"
    )
    copy = _add_command(
        subparsers,
        "copy-to-database",
        _copy_to_database,
        "warehouse",
        "load",
        "jdbc_url",
    )
    fetch = _add_command(
        subparsers, "fetch-postings", _fetch_postings, "staging", "crawl"
    )
    stage = _add_command(subparsers, "stage-costs", _stage_costs, "uploads", "staging")
    load_costs = _add_command(
        subparsers, "load-costs", _load_costs, "exports", "target"
    )
    ingest = _add_command(subparsers, "ingest-raw", _ingest_raw, "staging", "landing")
    refresh = _add_command(
        subparsers, "refresh-raw", _refresh_raw, "uploads", "staging", "landing"
    )
    stage_raw = _add_command(subparsers, "stage-raw", _stage_raw, "landing", "target")
    load_raw = _add_command(
        subparsers, "load-raw", _load_raw, "staging", "landing", "target"
    )

    for command in (build, fetch, ingest, refresh):
        _add_search_options(command)
    for command in (build, fetch, ingest, refresh, load_raw):
        command.add_argument(
            "--mapping",
            metavar="TABLE",
            help="Parquet table to replace the built-in countries",
        )
    for command in (build, fetch):
        command.add_argument(
            "--max-pages",
            type=int,
            default=MAX_PAGES,
            help="pages per location at most",
        )
        command.add_argument("--keyword", default=KEYWORD, help="what to search for")
        command.add_argument(
            "--seed",
            type=int,
            default=DEFAULT_SEED,
            help="seed of the order of locations",
        )
    for command in (build, load_costs):
        command.add_argument(
            "--pattern",
            action="append",
            help="names to read from a folder, such as 'costs-*.csv'",
        )
    for command in (build, stage, load_costs, load_raw):
        command.add_argument(
            "--load",
            help="name of this load; giving it again finishes the load without repeating it",
        )
    for command in (copy, fetch, stage, ingest):
        command.add_argument(
            "--properties",
            help="JSON file of JDBC properties such as user and password",
        )
    build.add_argument(
        "--crawl",
        help="folder that keeps the responses, so that a second attempt need not fetch them",
    )
    build.add_argument(
        "--continue-keys",
        action="store_true",
        help="share the dimensions of the earlier loads",
    )
    ingest.add_argument(
        "--resume",
        action="store_true",
        help="skip the cities that the latest run has landed",
    )
    stage_raw.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="the LoadDate to write instead of now",
    )

    command_groups = {
        "query": (
            "Run a named query over a folder of input tables.",
            get_queries_by_name().values(),
        ),
        "stream": (
            "Process what has arrived in an inbox since the last run.",
            _STREAMING_JOBS,
        ),
        "merge": ("Merge new rows into a stored table.", _MERGE_JOBS),
        "repair": ("Mend what earlier loads left in stored tables.", _REPAIR_JOBS),
    }
    for group_name, (summary, functions) in command_groups.items():
        group_subparsers = subparsers.add_parser(
            group_name, help=summary
        ).add_subparsers(required=True, metavar="NAME")
        for function in functions:
            path_params = [
                name
                for name in inspect.signature(function).parameters
                if name != "spark"
            ]
            _add_command(
                group_subparsers,
                function.__name__,
                _call,
                *path_params,
                function=function,
            )
    return parser


def _add_command(
    subparsers: argparse.Action,
    name: str,
    job: _Job,
    *positionals: str,
    function: Callable | None = None,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function or job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for positional in positionals:
        command.add_argument(positional)
    command.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    command.set_defaults(job=job, function=function)
    return command


def _add_search_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url",
        help="address of the live search service, up to the country code",
    )
    source_group.add_argument(
        "--recorded",
        metavar="TABLE",
        help="Parquet table of recorded answers to use instead",
    )
    command.add_argument(
        "--credentials", help="JSON file of query parameters that authorize a request"
    )
    command.add_argument(
        "--pages-per-second", type=float, default=HttpTransport.pages_per_second
    )
    command.add_argument("--connections", type=int, default=HttpTransport.connections)
    command.add_argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout_seconds,
        help="seconds per request",
    )
    command.add_argument(
        "--requests-per-slice",
        type=int,
        default=HttpTransport.requests_per_slice,
        help="how many a stop may lose",
    )
