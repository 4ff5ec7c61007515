"""DuckDB SQL reference implementations of the maintenance queries, used to verify results in tests."""

from gradmart.analytics.sql import LATEST_ADVERTS
from gradmart.ingest.sql import flat_postings
from gradmart.warehouse.sql import CONVERTED_POSTINGS, build_salary_conversion_sql

MERGE_COMPANY_DIMENSION = """
    SELECT companies_id AS CompaniesID, company_name AS CompanyName, false AS is_new FROM loaded_companies
    UNION ALL
    SELECT (SELECT coalesce(max(companies_id), 0) FROM loaded_companies) + row_number() OVER (ORDER BY min(posting_no)),
           company, true
    FROM job_postings WHERE company IS NOT NULL AND company NOT IN (SELECT company_name FROM loaded_companies)
    GROUP BY company
"""

MERGE_LANDED_POSTINGS = f"""
    WITH source AS (
        SELECT * FROM ({flat_postings("SELECT *, NULL AS currency_code FROM landed_documents")})
        WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landed_at DESC, document_id DESC, position DESC) = 1),
    compared AS (
        SELECT job_id, struct_pack(s.title, s.company, s.salary_min, s.salary_max) AS arrived,
               struct_pack(t.title, t.company, t.salary_min, t.salary_max) AS held,
               CASE WHEN fetched_at IS NULL THEN 'inserted'
                    WHEN landed_at > fetched_at AND arrived IS DISTINCT FROM held THEN 'updated'
                    ELSE 'unchanged' END AS action
        FROM ({LATEST_ADVERTS}) t FULL JOIN source s USING (job_id))
    SELECT job_id, unnest(if(action = 'unchanged', held, arrived)), action FROM compared
"""

DEDUPLICATE_STAGING = """
    SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies FROM education_costs GROUP BY ALL
"""

POSTING_HISTORY = """
    WITH moments AS (
        SELECT *, row(title, company, salary_min, salary_max) AS terms FROM job_postings WHERE job_id IS NOT NULL
        QUALIFY posting_no = max(posting_no) OVER (PARTITION BY job_id, fetched_at)),
    starts AS (
        SELECT * FROM moments QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY job_id ORDER BY fetched_at))
    SELECT job_id, (row_number() OVER versions)::INT AS version_no, title, company, salary_min, salary_max,
           fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
    FROM starts WINDOW versions AS (PARTITION BY job_id ORDER BY fetched_at)
"""

_LATEST_RATES = """
    SELECT country AS country_name,
           coalesce(last(exchange_rate ORDER BY row_no) FILTER (exchange_rate > 0),
                    first(exchange_rate ORDER BY row_no)) AS rate
    FROM education_costs GROUP BY 1
"""

RESTATE_SALARIES = f"""
    SELECT o.country_name, o.exchange_rate AS old_rate, n.exchange_rate AS new_rate, count(*) AS posting_rows,
           count(*) FILTER (o.salary_mean_usd != n.salary_mean_usd) AS changed_rows,
           sum(o.salary_mean_usd)::DOUBLE AS old_sum, sum(n.salary_mean_usd)::DOUBLE AS new_sum
    FROM ({CONVERTED_POSTINGS}) o JOIN ({build_salary_conversion_sql("SELECT * FROM job_postings", _LATEST_RATES)}) n USING (posting_no)
    GROUP BY ALL
"""
