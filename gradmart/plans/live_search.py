"""Fetch job postings for every study location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.addresses import KEYWORD
from gradmart.ingest.flatten import POSTING_PATHS, flatten_postings, posting_number
from gradmart.ingest.pagination import OUTCOME_OK, fetch_paginated
from gradmart.ingest.worklists import DEFAULT_SEED, MAX_PAGES, location_worklist
from gradmart.schemas import COST_TO_POSTING_LOCATION, POSTING_LOCATION_KEY
from gradmart.sources.countries import join_countries
from gradmart.sources.search import Transport


def fetch_live_postings(
    costs: DataFrame,
    mapping: DataFrame,
    transport: Transport,
    crawl_folder: str,
    max_pages: int = MAX_PAGES,
    seed: int = DEFAULT_SEED,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Search the supported cities in ``costs`` and return the flattened postings, including duplicates.

    With an ``HttpTransport`` this calls the live service under a cluster-wide rate limit. Responses are saved in
    ``crawl_folder``. ``posting_no`` orders the postings by location, page and position but is not contiguous, and
    ``origin`` is either ``live`` or ``recorded``.
    """
    locations = location_worklist(costs, mapping, seed).withColumnsRenamed(
        COST_TO_POSTING_LOCATION
    )
    responses = fetch_paginated(locations, transport, crawl_folder, max_pages, keyword)
    pages = join_countries(
        responses.filter(F.col("outcome") == OUTCOME_OK),
        mapping.drop("country_name"),
        "country_code",
    )
    posting_no = posting_number(F.col("location_rank") * max_pages + F.col("page"))
    origin = F.lit(transport.origin).alias("origin")
    return flatten_postings(pages).select(
        posting_no, *POSTING_LOCATION_KEY, *POSTING_PATHS, origin
    )
