"""DuckDB SQL reference implementations of the ingestion queries, used to compute expected results in tests."""

CITY_WORKLIST = """
    SELECT DISTINCT country_name, country_code, city, country_code || '_' || city || '_raw.json' AS file_name
    FROM education_costs JOIN country_mapping ON country = country_name
    WHERE city IS NOT NULL
"""

LATEST_RESPONSES = """
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN status < 400 THEN coalesce(json_array_length(document, '$.results'), 0) ELSE 0 END AS results
    FROM search_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY country_code, city_name, page)
"""


def result_objects(source_query: str) -> str:
    """Build SQL that unnests the results in ``body`` into one row per ``posting`` object, with its ``position``."""
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (results), unnest(results) AS posting, generate_subscripts(results, 1) AS position
            FROM (SELECT * EXCLUDE (body),
                         json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS results
                  FROM ({source_query})))
        WHERE json_type(posting) = 'OBJECT'
    """


def flat_postings(source_query: str) -> str:
    """Build SQL that flattens ``result_objects`` into columns. The source needs ``body`` and ``currency_code``."""

    def extract_string(path: str, default: str) -> str:
        return (
            f"if(json_exists(posting, '$.{path}'), posting ->> '$.{path}', {default})"
        )

    return f"""
        SELECT * EXCLUDE (posting),
               posting ->> '$.id' AS job_id,
               {extract_string("title", "'Unknown'")} AS title,
               {extract_string("company.display_name", "'Unknown'")} AS company,
               try_cast(posting ->> '$.salary_min' AS DOUBLE) AS salary_min,
               try_cast(posting ->> '$.salary_max' AS DOUBLE) AS salary_max,
               {extract_string("salary_currency_code", "coalesce(currency_code, 'USD')")} AS salary_currency,
               try_cast(posting ->> '$.latitude' AS DOUBLE) AS latitude,
               try_cast(posting ->> '$.longitude' AS DOUBLE) AS longitude,
               {extract_string("contract_time", "'unknown'")} AS contract_time,
               {extract_string("category.label", "'unknown'")} AS category,
               posting ->> '$.created' AS created_at,
               posting ->> '$.redirect_url' AS url
        FROM ({result_objects(source_query)})
    """


CITY_CODE_WORKLIST = (
    f"SELECT city AS City, country_code AS CountryCode FROM ({CITY_WORKLIST})"
)

REQUEST_URLS = f"""
    SELECT country_code, city, page::INT AS page,
           format('https://jobs.example/{{}}/search/{{}}?results_per_page=50&where={{}}&what=data',
                  trim(country_code, ' '), page, url_encode(trim(city, ' '))) AS url,
           file_name
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS page FROM ({CITY_WORKLIST}))
"""

FETCH_PAGINATED = f"""
    WITH possible AS (
        SELECT country_name, city AS city_name, country_code, unnest([1, 2, 3, 4, 5]) AS page FROM ({CITY_WORKLIST})),
    answered AS (
        SELECT country_name, city_name, country_code, page, status,
               CASE WHEN status IS NULL THEN 'failed'
                    WHEN status = 404 THEN 'not_found'
                    WHEN status >= 400 THEN 'http_error'
                    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                    WHEN results = 0 THEN 'empty'
                    ELSE 'ok' END AS outcome,
               coalesce(results, 0)::INT AS result_count
        FROM possible LEFT JOIN ({LATEST_RESPONSES}) USING (country_code, city_name, page))
    SELECT * FROM answered
    QUALIFY page <= min(if(outcome = 'ok', 5, page)) OVER (PARTITION BY country_code, city_name)
"""

CRAWLED_POSTINGS = flat_postings(f"""
    SELECT country_name, city_name, page, currency_code, body
    FROM ({FETCH_PAGINATED}) JOIN ({LATEST_RESPONSES}) USING (country_code, city_name, page)
    JOIN country_mapping USING (country_name) WHERE outcome = 'ok'
""")

FETCH_RAW_DOCUMENTS = f"""
    SELECT w.country_code, city, file_name, status, body
    FROM ({CITY_WORKLIST}) w
    LEFT JOIN ({LATEST_RESPONSES}) r
           ON r.country_code = trim(w.country_code, ' ') AND city_name = trim(city, ' ') AND page = 1
"""

LIMIT_PAGES = f"""
    WITH good AS (SELECT * FROM ({LATEST_RESPONSES}) WHERE results > 0 AND page BETWEEN 1 AND 5)
    SELECT country_code, city_name, page, response_id, results::INT AS result_count
    FROM good g
    WHERE page = (SELECT count(*) FROM good e
                  WHERE e.country_code = g.country_code AND e.city_name = g.city_name AND e.page <= g.page)
"""

_SUCCESSFUL_PAGES = "SELECT * FROM search_pages LEFT JOIN country_mapping USING (country_code) WHERE status < 400"

FLATTEN_POSTINGS = f"""
    SELECT response_id, position::INT AS position, job_id, country_name, city_name, title, company, salary_min,
           salary_max, salary_currency, latitude, longitude, contract_time, category, created_at, url
    FROM ({flat_postings(_SUCCESSFUL_PAGES)})
"""

LOCATED_DOCUMENTS = """
    SELECT DISTINCT *,
           if(file_name GLOB '*_?*_raw.json', file_name[strpos(file_name, '_') + 1 : -10], NULL) AS city_name
    FROM landed_documents LEFT JOIN country_mapping ON country_code = split_part(file_name, '_', 1)
"""

UNUSABLE_DOCUMENTS = f"""
    SELECT document_id, file_name, landed_at,
           CASE WHEN city_name IS NULL THEN 'malformed_name'
                WHEN country_name IS NULL THEN 'unmapped_country'
                WHEN json_type(if(json_valid(body), body, NULL), '$.results') IS DISTINCT FROM 'ARRAY'
                     THEN 'no_results_array' END AS reason
    FROM ({LOCATED_DOCUMENTS}) WHERE reason IS NOT NULL
"""
