"""DuckDB reference queries that the tests compare the audit results against."""

import string

from gradmart.analytics.sql import PAID_ADVERTS
from gradmart.ingest.sql import (
    CITY_WORKLIST,
    FETCH_PAGINATED,
    LATEST_RESPONSES,
    result_objects,
)
from gradmart.schemas import COST_NUMBER_COLUMNS, COST_TEXT_COLUMNS
from gradmart.warehouse.sql import CONVERTED_POSTINGS, build_salary_conversion_sql

NORMALIZED_COMPANY = (
    f"regexp_replace(translate(trim(company, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),"
    " ' +', ' ', 'g')"
)

COUNTRY_RATES = """
    SELECT country, country_code, coalesce(currency_code, 'USD') AS local_currency, first_rate,
           coalesce(first_rate, 1e0) AS used_rate, count(DISTINCT exchange_rate) AS distinct_rates,
           min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate,
           count(*) FILTER (exchange_rate != coalesce(first_rate, 1e0)) AS disagreeing_rows
    FROM (SELECT *, first_value(exchange_rate) OVER (PARTITION BY country ORDER BY row_no) AS first_rate
          FROM education_costs WHERE country IS NOT NULL)
    LEFT JOIN country_mapping ON country = country_name
    GROUP BY ALL
"""

CURRENCY_MISMATCH_AUDIT = """
    SELECT country_name, salary_currency, coalesce(currency_code, 'USD') AS expected_currency,
           count(*) AS posting_rows, count(*) FILTER (salary_min > 0 OR salary_max > 0) AS salaried_rows,
           count(*) / min(country_rows) AS country_share
    FROM (SELECT *, count(*) OVER (PARTITION BY country_name) AS country_rows FROM job_postings)
    LEFT JOIN country_mapping USING (country_name)
    WHERE salary_currency IS DISTINCT FROM expected_currency
    GROUP BY ALL
"""

SALARY_OUTLIERS = f"""
    SELECT job_id, country_name, category, pay, median_pay, if(pay > median_pay, 'high', 'low') AS direction
    FROM (SELECT *, median(pay) OVER peers AS median_pay, count(*) OVER peers AS peer_count
          FROM ({PAID_ADVERTS}) WINDOW peers AS (PARTITION BY country_name, category))
    WHERE peer_count >= 10 AND pay NOT BETWEEN median_pay / 10 AND median_pay * 10
"""

LOCATION_COVERAGE = """
    SELECT country, city, count(*) - count(fetched_at) AS cost_rows, count(fetched_at) AS posting_rows,
           max(fetched_at) AS last_fetched,
           CASE WHEN cost_rows > 0 AND posting_rows > 0 THEN 'covered'
                WHEN posting_rows > 0 THEN 'no_costs'
                WHEN country IS NULL OR country NOT IN (SELECT country_name FROM country_mapping)
                     THEN 'unmapped_country'
                WHEN city IS NULL THEN 'no_city'
                ELSE 'no_postings' END AS coverage
    FROM (SELECT country, city, NULL AS fetched_at FROM education_costs
          UNION ALL SELECT country_name, city_name, fetched_at FROM job_postings)
    GROUP BY country, city
"""

TERRITORY_FANOUT_AUDIT = """
    SELECT *, cost_rows * (index_values - 1) AS extra_cost_facts, posting_rows * (index_values - 1) AS extra_job_facts
    FROM (SELECT *, (SELECT count(company) FROM job_postings
                     WHERE country_name = country AND city_name IS NOT DISTINCT FROM city) AS posting_rows
          FROM (SELECT country, city, count(DISTINCT [living_cost_index]) AS index_values,
                       min(living_cost_index) AS min_index, max(living_cost_index) AS max_index, count(*) AS cost_rows
                FROM education_costs GROUP BY ALL))
    WHERE index_values > 1
"""

CITY_CENTROIDS = """
    SELECT * FROM (SELECT country_name, city_name, count(*) AS posting_rows, avg(latitude) AS latitude,
                          avg(longitude) AS longitude
                   FROM job_postings GROUP BY ALL)
    JOIN (SELECT city_name, avg(latitude) AS blended_latitude, avg(longitude) AS blended_longitude,
                 count(DISTINCT country_name) AS countries
          FROM job_postings GROUP BY ALL) USING (city_name)
"""

_TEXT_PROFILE = """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS null_rows, count(DISTINCT {0}) AS distinct_values,
           count(*) FILTER ({0} = '' OR {0} LIKE ' %' OR {0} LIKE '% ') AS padded_rows, max(length({0})) AS max_chars,
           NULL::BIGINT AS negative_rows, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
    FROM education_costs
"""
_NUMBER_PROFILE = """
    SELECT '{0}', count(*) - count({0}), count(DISTINCT {0}), NULL, NULL, count(*) FILTER ({0} < 0), min({0}), max({0})
    FROM education_costs
"""
COST_COLUMN_PROFILE = "UNION ALL".join(
    [
        *map(_TEXT_PROFILE.format, COST_TEXT_COLUMNS),
        *map(_NUMBER_PROFILE.format, COST_NUMBER_COLUMNS),
    ]
)

_WEEKLY_DOCUMENTS = "SELECT DISTINCT *, date_trunc('week', landed_at)::DATE AS week_start FROM landed_documents"

JSON_FIELD_DRIFT = f"""
    SELECT week_start, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS postings, count(*) / min(objects) AS week_share
    FROM (SELECT week_start, objects, unnest(json_keys(posting)) AS field_name,
                 unnest(json_type(posting, '$.*')) AS kind
          FROM (SELECT *, count(*) OVER (PARTITION BY week_start) AS objects
                FROM ({result_objects(_WEEKLY_DOCUMENTS)})))
    GROUP BY ALL
"""

REPEATED_POSTINGS_AUDIT = """
    WITH classified AS (
        SELECT country_name,
               CASE WHEN job_id IS NULL THEN 'no_id'
                    WHEN posting_no = min(posting_no) OVER (PARTITION BY job_id) THEN 'first_seen'
                    WHEN posting_no > min(posting_no) OVER (PARTITION BY job_id, monday, country_name, city_name)
                         THEN 'same_search'
                    WHEN posting_no > min(posting_no) OVER (PARTITION BY job_id, monday) THEN 'other_place'
                    ELSE 'other_week' END AS kind
        FROM (SELECT *, date_trunc('week', fetched_at) AS monday FROM job_postings))
    SELECT country_name, count(*) AS posting_rows, count(*) FILTER (kind = 'no_id') AS no_id,
           count(*) FILTER (kind = 'first_seen') AS first_seen, count(*) FILTER (kind = 'same_search') AS same_search,
           count(*) FILTER (kind = 'other_place') AS other_place, count(*) FILTER (kind = 'other_week') AS other_week
    FROM classified GROUP BY ALL
"""

# DuckDB's edit distance counts bytes, so single edits are detected by deleting one character and comparing the rest.
COMPANY_NAME_MATCHES = f"""
    WITH employers AS (
        SELECT DISTINCT company, {NORMALIZED_COMPANY} AS plain FROM job_postings
        WHERE company != 'Unknown' AND length(plain) >= 5),
    shortened AS (
        SELECT *, left(plain, place - 1) || substr(plain, place + 1) AS rest
        FROM (SELECT *, unnest(generate_series(1, length(plain))) AS place FROM employers)),
    pairs AS (
        SELECT a.company AS one, b.company AS other, (a.plain != b.plain)::INT AS distance
        FROM shortened a JOIN shortened b USING (place, rest)
        UNION ALL SELECT a.company, b.company, 1 FROM shortened a JOIN employers b ON a.rest = b.plain)
    SELECT DISTINCT least(one, other) AS name_a, greatest(one, other) AS name_b, distance FROM pairs WHERE one != other
"""

_CURRENCY_RATES = """
    SELECT currency_code AS salary_currency, median(exchange_rate) AS rate, rate AS currency_rate
    FROM education_costs JOIN country_mapping ON country = country_name
    WHERE exchange_rate > 0 AND currency_code != 'USD' GROUP BY 1
    UNION ALL SELECT 'USD', 1e0, 1e0
"""

OWN_CURRENCY_SALARIES = f"""
    SELECT posting_no, stored.country_name, stored.salary_currency, currency_rate, stored.salary_mean_usd AS stored_usd,
           if(currency_rate IS NULL, NULL, own.salary_mean_usd) AS corrected_usd
    FROM ({CONVERTED_POSTINGS}) stored LEFT JOIN country_mapping USING (country_name)
    JOIN ({build_salary_conversion_sql("SELECT * FROM job_postings", _CURRENCY_RATES, "salary_currency")}) own USING (posting_no)
    WHERE (own.salary_min > 0 OR own.salary_max > 0) AND own.salary_currency != coalesce(currency_code, 'USD')
"""

COST_OUTLIERS = """
    SELECT row_no, country, column_name, amount, median(amount) OVER peers AS median_amount,
           if(amount > median_amount, 'high', 'low') AS direction
    FROM education_costs UNPIVOT (amount FOR column_name IN (tuition_usd, visa_fee_usd, insurance_usd, rent_usd))
    WHERE amount > 0
    WINDOW peers AS (PARTITION BY country, column_name)
    QUALIFY count(*) OVER peers >= 10 AND (amount > 10 * median_amount OR amount * 10 < median_amount)
"""


def _has_valid_coordinates(latitude: str, longitude: str) -> str:
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0))"


def _is_within_radius(latitude: str, longitude: str) -> str:
    cosine = f"""sin(radians({latitude})) * sin(radians(city_latitude))
                 + cos(radians({latitude})) * cos(radians(city_latitude)) * cos(radians({longitude} - city_longitude))"""
    return f"({_has_valid_coordinates(latitude, longitude)} AND {cosine} >= cos(100 / 6371))"


MISPLACED_POSTINGS = f"""
    SELECT posting_no, country_name, city_name, latitude, longitude, city_latitude, city_longitude,
           CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero'
                WHEN {_is_within_radius("longitude", "latitude")} THEN 'swapped'
                WHEN {_has_valid_coordinates("latitude", "longitude")} THEN 'far'
                ELSE 'out_of_range' END AS fault
    FROM job_postings
    LEFT JOIN (SELECT country_name, city_name, median(latitude) AS city_latitude, median(longitude) AS city_longitude
               FROM job_postings WHERE {_has_valid_coordinates("latitude", "longitude")} GROUP BY ALL)
         USING (country_name, city_name)
    WHERE city_name IS NOT NULL AND latitude + longitude IS NOT NULL AND NOT {_is_within_radius("latitude", "longitude")}
"""

CITY_SPELLING_VARIANTS = """
    SELECT country, city, count(*) AS cost_rows,
           first_value(city) OVER (PARTITION BY country, lower(nfc_normalize(trim(city, ' ')))
                                   ORDER BY count(*) DESC, city) AS usual_spelling
    FROM education_costs GROUP BY country, city
    QUALIFY city != usual_spelling
"""

CRAWL_COMPLETENESS = f"""
    SELECT country_code, city_name, count(*) FILTER (outcome = 'ok') AS good_pages,
           coalesce(min(outcome) FILTER (outcome != 'ok'), 'page_limit') AS stopped_by,
           sum(result_count)::BIGINT AS fetched,
           min(try_cast(document ->> '$.count' AS BIGINT)) FILTER (page = 1 AND outcome = 'ok') AS reported,
           if(reported < fetched, 0, reported - fetched) AS missed
    FROM ({FETCH_PAGINATED}) LEFT JOIN ({LATEST_RESPONSES}) USING (country_code, city_name, page)
    GROUP BY country_code, city_name
"""

LANDING_FRESHNESS = f"""
    SELECT *, CASE WHEN last_landed_at IS NULL THEN 'never_landed'
                   WHEN last_usable_at IS NULL THEN 'unusable'
                   ELSE if(weeks_behind = 0, 'current', 'stale') END AS state
    FROM (SELECT *, ((SELECT date_trunc('week', max(landed_at))::DATE FROM landed_documents)
                     - date_trunc('week', last_usable_at)::DATE)::INT // 7 AS weeks_behind
          FROM (SELECT country_code, city, max(landed_at) AS last_landed_at,
                       max(landed_at) FILTER (json_type(if(json_valid(body), body, NULL), '$.results') = 'ARRAY')
                           AS last_usable_at
                FROM ({CITY_WORKLIST}) LEFT JOIN landed_documents USING (file_name) GROUP BY ALL))
"""
