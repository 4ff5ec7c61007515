"""Fetch search results, either the first page only or paginating until a page is empty or fails."""

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.functions.addresses import KEYWORD, search_url
from gradmart.functions.documents import allow_duplicate_json_keys, extract_json_path
from gradmart.ingest.worklists import MAX_PAGES, request_urls, get_supported_locations
from gradmart.operators.joins import Lookup
from gradmart.operators.picking import last_row_per_key
from gradmart.schemas import COST_TO_POSTING_LOCATION
from gradmart.session import measured
from gradmart.sources import folders
from gradmart.sources.search import REQUEST_KEY, Transport, batch_requests
from gradmart.sources.tables import AppendTable, new_load_name

OUTCOME_OK = "ok"

_LOCATION_COLUMNS = ["country_code", "city_name"]
_KEYWORD_MARKER_PREFIX = "_keyword-"
_RESPONSE_FIELDS = "page int, status int, body string, outcome string, result_count int"


def is_successful_response() -> Column:
    """Check whether a response has a non-null HTTP status below 400."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and ``result_count``, which is 0 unless the outcome is ``ok``.

    The other outcomes are ``failed`` (no status), ``not_found``, ``http_error``, ``bad_json`` (the body is not a JSON
    object) and ``empty`` (it has no results).
    """
    allow_duplicate_json_keys(responses.sparkSession)
    parsed = F.when(
        is_successful_response(),
        extract_json_path(F.col("body"), "", "struct<results: array<struct<>>>"),
    )
    status = F.col("status")
    result_count = F.coalesce(F.array_size("_parsed.results"), F.lit(0))
    outcome = (
        F.when(status.isNull(), "failed")
        .when(status == 404, "not_found")
        .when(status >= 400, "http_error")
        .when(F.col("_parsed").isNull(), "bad_json")
        .when(result_count == 0, "empty")
        .otherwise(OUTCOME_OK)
    )
    classified = responses.withColumn("_parsed", parsed).withColumns(
        {"outcome": outcome, "result_count": result_count}
    )
    return classified.drop("_parsed")


def fetch_paginated(
    locations: DataFrame,
    transport: Transport,
    crawl_dir: str,
    max_pages: int = MAX_PAGES,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Paginate each location's search, stopping after its first page that is not ``ok``, and return all responses.

    ``locations`` must have ``country_code`` and ``city_name``; other columns pass through, and null cities are
    skipped. Each page is fetched for all locations before the next, and responses are persisted to ``crawl_dir`` in
    batches. Rerunning with that directory resumes the crawl, sending only requests with no stored response: the
    interrupted batch, later batches and new locations. Each directory can be used for only one ``keyword``.
    """
    responses = _open_responses_table(keyword, locations.sparkSession, crawl_dir)
    is_resumed = bool(responses.loads())
    location_lookup = Lookup(
        locations.filter(F.col("city_name").isNotNull()), _LOCATION_COLUMNS
    )
    url = search_url(
        transport.service_url,
        F.col("country_code"),
        F.col("city_name"),
        F.col("page"),
        keyword,
    )

    def read_page_responses(page: int) -> DataFrame:
        return responses.read(
            [load for load in responses.loads() if load.split("-")[1] == str(page)]
        )

    active = location_lookup.table.select(*_LOCATION_COLUMNS).distinct()
    for page in range(1, max_pages + 1):
        pending = (
            active.join(read_page_responses(page), _LOCATION_COLUMNS, "left_anti")
            if is_resumed
            else active
        )
        ok_count = 0
        for requests in batch_requests(
            pending.withColumn("page", F.lit(page)), _LOCATION_COLUMNS, transport
        ):
            batch_responses = with_outcome(
                transport.send(requests.withColumn("url", url), page)
            )
            write_batch = partial(
                responses.append, load=f"page-{page}-{new_load_name()}"
            )
            _, [batch_ok_count] = measured(
                batch_responses, write_batch, F.count_if(F.col("outcome") == OUTCOME_OK)
            )
            ok_count += batch_ok_count
        if not (ok_count or is_resumed):
            break
        active = (
            read_page_responses(page)
            .filter(F.col("outcome") == OUTCOME_OK)
            .select(*_LOCATION_COLUMNS)
        )
        active = (
            location_lookup.attach(active, [], "left_semi") if is_resumed else active
        )

    # Pass-through columns come from this run's locations, regardless of which run fetched the page.
    joined = location_lookup.attach(
        responses.read().filter(F.col("page") <= max_pages), [], "inner"
    )
    return joined.select(
        *locations.columns, *responses.schema.names[len(_LOCATION_COLUMNS) :]
    )


def crawl_study_cities(
    costs: DataFrame, mapping: DataFrame, transport: Transport, crawl_dir: str
) -> DataFrame:
    """Run ``fetch_paginated`` for the supported locations in ``costs``, including each one's ``country_name``."""
    locations = get_supported_locations(costs, mapping).withColumnsRenamed(
        COST_TO_POSTING_LOCATION
    )
    return fetch_paginated(locations, transport, crawl_dir)


def fetch_raw_documents(worklist: DataFrame, transport: Transport) -> DataFrame:
    """Request page 1 once for each ``build_city_worklist`` row, adding the response ``status`` and full ``body``.

    Requests use the trimmed country code and city, while the worklist and its file names keep the staged values.
    Requests are sent lazily when the result is evaluated, so materialize it before reusing it.
    """
    requests = request_urls(worklist, transport.service_url, pages=1).withColumns(
        {
            "staged_code": F.col("country_code"),
            "country_code": F.trim("country_code"),
            "city_name": F.trim("city"),
        }
    )
    return transport.send(requests, 1).selectExpr(
        "staged_code AS country_code", "city", "file_name", "status", "body"
    )


def limit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the stored responses that a crawl would have used: each location's consecutive ``ok`` pages from page 1.

    Bodies are classified and dropped before the shuffle; join on ``response_id`` to retrieve them.
    """
    classified = with_outcome(pages.filter(F.col("page").between(1, max_pages)))
    latest = last_row_per_key(
        classified.select(*REQUEST_KEY, "response_id", "result_count"),
        REQUEST_KEY,
        ["response_id"],
    )
    # Each window partition (one location) has at most ``max_pages`` rows.
    ok_page_rank = F.row_number().over(
        Window.partitionBy("country_code", "city_name").orderBy("page")
    )
    return (
        latest.filter("result_count > 0")
        .withColumn("_good", ok_page_rank)
        .filter("_good = page")
        .drop("_good")
    )


def _open_responses_table(
    keyword: str, spark: SparkSession, crawl_dir: str
) -> AppendTable:
    """Open the responses table in ``crawl_dir``, writing a keyword marker to prevent mixing different searches."""
    marker = _KEYWORD_MARKER_PREFIX + hashlib.sha256(keyword.encode()).hexdigest()
    if any(
        name.startswith(_KEYWORD_MARKER_PREFIX) and name != marker
        for name in folders.list_child_names(spark, crawl_dir)
    ):
        raise ValueError(
            f"{crawl_dir} holds a search for another keyword than {keyword!r}."
        )
    folders.create_folder(spark, f"{crawl_dir}/{marker}")
    return AppendTable(
        spark, crawl_dir, f"country_code string, city_name string, {_RESPONSE_FIELDS}"
    )
