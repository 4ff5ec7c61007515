"""DuckDB reference SQL for the raw-zone queries, used by the tests to compute expected results."""

from gradmart.ingest.sql import FETCH_RAW_DOCUMENTS, LOCATED_DOCUMENTS, flat_postings
from gradmart.warehouse.sql import DATE_KEY, build_salary_conversion_sql

_FIRST_PAGES = f"""
    SELECT country_code, city, file_name, if(status < 400, body, NULL) AS body FROM ({FETCH_RAW_DOCUMENTS})
"""

INGEST_RAW_POSTINGS = f"SELECT * FROM ({_FIRST_PAGES}) WHERE body IS NOT NULL"

RESUME_RAW_INGEST = f"""
    WITH this_week AS (
        SELECT file_name FROM landed_documents
        QUALIFY date_trunc('week', landed_at) = date_trunc('week', max(landed_at) OVER ()))
    SELECT country_code, city, file_name,
           if(landed, 'skipped', if(body IS NULL, 'failed', 'fetched')) AS action,
           if(action = 'fetched', length(body), NULL) AS body_chars
    FROM (SELECT *, file_name IN (FROM this_week) AS landed FROM ({_FIRST_PAGES}))
"""

_DOCUMENTS_WITH_VALID_LOCATION = f"SELECT * FROM ({LOCATED_DOCUMENTS}) WHERE country_name IS NOT NULL AND city_name IS NOT NULL"

LOAD_LANDED_POSTINGS = f"""
    SELECT document_id, position::INT AS position, country_name, city_name, job_id, title, company, contract_time,
           category, salary_min_usd, salary_mean_usd, salary_max_usd, {DATE_KEY} AS date_key
    FROM ({build_salary_conversion_sql(flat_postings(_DOCUMENTS_WITH_VALID_LOCATION))})
"""
