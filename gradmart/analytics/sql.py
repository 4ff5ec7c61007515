"""DuckDB reference queries that the tests compare report results against."""

from gradmart.warehouse.sql import (
    DIM_ATTRIBUTES,
    DIM_TERRITORY,
    FACT_EDUCATION_COST,
    FACT_JOB_POSTINGS,
    POSTING_DATE,
    build_salary_conversion_sql,
)

LATEST_ADVERTS = """
    SELECT * FROM job_postings WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, posting_no DESC) = 1
"""
ADVERTS_WITH_PAY = f"SELECT *, if(salary_mean_usd > 0, salary_mean_usd, NULL) AS pay FROM ({build_salary_conversion_sql(LATEST_ADVERTS)})"
PAID_ADVERTS = f"SELECT * FROM ({ADVERTS_WITH_PAY}) WHERE pay IS NOT NULL"
LOCATED_ADVERTS = f"""
    SELECT * FROM ({LATEST_ADVERTS})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
"""

_PRICED_OFFERS = """
    SELECT *, duration_years * (tuition_usd + 12 * rent_usd + insurance_usd) + visa_fee_usd AS total_cost
    FROM education_costs
    WHERE duration_years > 0 AND tuition_usd >= 0 AND rent_usd >= 0 AND insurance_usd >= 0 AND visa_fee_usd >= 0
"""
_CITY_PAY = f"""
    SELECT country_name AS country, city_name AS city, count(*) AS paid, median(pay) AS median_pay
    FROM ({PAID_ADVERTS}) GROUP BY ALL
"""
_OFFERS_WITH_PAY = f"""
    SELECT *, coalesce(paid, 0) AS paid_adverts, total_cost / median_pay AS payback_years
    FROM ({_PRICED_OFFERS}) LEFT JOIN ({_CITY_PAY}) USING (country, city)
"""
_LATEST_FETCH_WEEK = (
    "(SELECT date_trunc('week', max(fetched_at))::DATE FROM job_postings)"
)

STUDY_PAYBACK = f"SELECT row_no, total_cost, paid_adverts, median_pay, payback_years FROM ({_OFFERS_WITH_PAY})"

BEST_PAYBACK_PROGRAMS = f"""
    SELECT program, level, row_number() OVER (PARTITION BY program, level ORDER BY payback_years, row_no)::INT AS place,
           country, city, university, row_no, total_cost, payback_years
    FROM (SELECT * FROM ({_OFFERS_WITH_PAY})
          WHERE paid_adverts >= 5 AND university IS NOT NULL AND program IS NOT NULL AND level IS NOT NULL
          QUALIFY row_no = max(row_no) OVER (PARTITION BY country, city, university, program, level))
    QUALIFY place <= 5
"""

COST_PAY_FRONTIER = f"""
    WITH candidates AS (
        SELECT level, country, city, median(total_cost) AS median_cost, median_pay
        FROM ({_OFFERS_WITH_PAY}) WHERE paid_adverts >= 5 AND level IS NOT NULL GROUP BY ALL)
    SELECT * FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM candidates r
                      WHERE r.level = c.level AND r.median_cost <= c.median_cost AND r.median_pay >= c.median_pay
                        AND (r.median_cost < c.median_cost OR r.median_pay > c.median_pay))
"""

CITY_AFFORDABILITY = f"""
    SELECT country, city, median_pay, median_index, median_rent, 100 * median_pay / median_index AS adjusted_pay,
           12 * median_rent / median_pay AS rent_share,
           rank() OVER (PARTITION BY country ORDER BY adjusted_pay DESC)::INT AS country_rank
    FROM (SELECT country, city, median(living_cost_index) FILTER (living_cost_index > 0) AS median_index,
                 median(rent_usd) FILTER (rent_usd > 0) AS median_rent
          FROM education_costs GROUP BY ALL)
    JOIN ({_CITY_PAY}) USING (country, city)
    WHERE paid >= 5 AND median_index IS NOT NULL
"""

LIVING_COST_PAY_CORRELATION = f"""
    SELECT country, count(*) AS cities,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
    FROM (SELECT country, median_index AS x, median_pay AS y FROM ({CITY_AFFORDABILITY}))
    GROUP BY country HAVING count(*) >= 3
"""

STUDY_COST_ROLLUP = f"""
    SELECT (3 - grouping(country) - grouping(city) - grouping(university))::INT AS depth, country, city, university,
           count(*) AS offers, min(total_cost) AS min_total, avg(total_cost) AS mean_total, max(total_cost) AS max_total
    FROM ({_PRICED_OFFERS}) GROUP BY ROLLUP (country, city, university)
"""

TUITION_BY_LEVEL = """
    SELECT country, program, count(*) AS offers,
           median(tuition_usd) FILTER (degree = 'bachelor') AS bachelor_tuition,
           median(tuition_usd) FILTER (degree = 'master') AS master_tuition,
           median(tuition_usd) FILTER (degree = 'phd') AS phd_tuition
    FROM (SELECT *, lower(trim(level, ' ')) AS degree FROM education_costs)
    WHERE tuition_usd >= 0 AND degree IN ('bachelor', 'master', 'phd')
    GROUP BY ALL
"""


def _normalize_words(text_expr: str) -> str:
    return rf"(' ' || lower(array_to_string(regexp_extract_all({text_expr}, '[\pL\pN]+'), ' ')) || ' ')"


PROGRAM_JOB_DEMAND = f"""
    SELECT country, city, program, count(job_id) AS city_adverts, count(*) FILTER (is_named) AS matching_adverts,
           count(DISTINCT company) FILTER (is_named AND company != 'Unknown') AS matching_companies
    FROM (SELECT *, subject != '  ' AND contains(title_words, subject) AS is_named
          FROM (SELECT DISTINCT country, city, program, {_normalize_words("program")} AS subject
                FROM education_costs WHERE country IS NOT NULL AND city IS NOT NULL AND program IS NOT NULL)
          LEFT JOIN (SELECT *, {_normalize_words("title")} AS title_words FROM ({LATEST_ADVERTS}))
                 ON country = country_name AND city = city_name)
    GROUP BY ALL
"""

JOBS_NEAR_STUDY_CITIES = f"""
    WITH located AS ({LOCATED_ADVERTS}),
    cities AS (
        SELECT country, city, median(latitude) AS latitude, median(longitude) AS longitude
        FROM (SELECT DISTINCT country, city FROM education_costs)
        JOIN located ON country = country_name AND city = city_name
        GROUP BY ALL)
    SELECT c.*, count(job_id) AS nearby_adverts, count(DISTINCT nullif(company, 'Unknown')) AS nearby_companies
    FROM cities c
    LEFT JOIN located a
           ON a.latitude BETWEEN c.latitude - 1 AND c.latitude + 1
          AND 2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitude - c.latitude) / 2) ** 2
                  + cos(radians(a.latitude)) * cos(radians(c.latitude))
                    * sin(radians(a.longitude - c.longitude) / 2) ** 2))) <= 25
    GROUP BY ALL
"""

TERRITORY_SCORECARD = f"""
    SELECT TeritoryID, Country, City, cost_facts, mean_tuition, mean_rent,
           coalesce(jobs, 0) AS job_facts, coalesce(companies, 0) AS employers, mean_salary
    FROM ({DIM_TERRITORY})
    JOIN (SELECT location AS TeritoryID, count(*) AS cost_facts, avg(Tuition_USD) AS mean_tuition,
                 avg(Rent_USD) AS mean_rent
          FROM ({FACT_EDUCATION_COST}) GROUP BY 1) USING (TeritoryID)
    LEFT JOIN (SELECT location AS TeritoryID, count(*) AS jobs, count(DISTINCT company) AS companies,
                      avg(salary_mean) FILTER (salary_mean > 0) AS mean_salary
               FROM ({FACT_JOB_POSTINGS}) GROUP BY 1) USING (TeritoryID)
"""

SALARY_CUBE = f"""
    SELECT grouping(Country, JobCategory, ContractTime)::INT AS rolled_up, Country, JobCategory, ContractTime,
           count(*) AS fact_rows, count(pay) AS paid_rows, avg(pay) AS mean_salary, max(pay) AS max_salary
    FROM (SELECT *, if(salary_mean > 0, salary_mean, NULL) AS pay FROM ({FACT_JOB_POSTINGS}))
    JOIN ({DIM_TERRITORY}) ON location = TeritoryID
    JOIN ({DIM_ATTRIBUTES}) ON contract_attributes = ContractTypeID
    GROUP BY CUBE (Country, JobCategory, ContractTime)
"""

CITY_SALARY_PERCENTILES = f"""
    SELECT country_name, city_name, count(*) AS adverts, count(pay) AS paid_adverts,
           quantile_cont(pay, 0.1) AS p10, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.9) AS p90
    FROM ({ADVERTS_WITH_PAY}) GROUP BY ALL
"""

MONTHLY_SALARY_TREND = f"""
    WITH months AS (
        SELECT country_name, category, date_trunc('month', {POSTING_DATE})::DATE AS month_start,
               count(*) AS paid_adverts, median(pay) AS median_pay
        FROM ({PAID_ADVERTS}) WHERE month_start IS NOT NULL GROUP BY ALL)
    SELECT m.*, m.median_pay / b.median_pay AS change_ratio
    FROM months m
    LEFT JOIN months b ON m.country_name = b.country_name AND m.category IS NOT DISTINCT FROM b.category
                      AND m.month_start = b.month_start + INTERVAL 1 MONTH
"""

TITLE_WORD_PAY_PREMIUM = rf"""
    SELECT word, count(*) AS adverts, median(relative_pay) AS premium
    FROM (SELECT DISTINCT job_id, relative_pay, lower(unnest(regexp_extract_all(title, '\pL+'))) AS word
          FROM (SELECT *, pay / median(pay) OVER (PARTITION BY country_name) AS relative_pay FROM ({PAID_ADVERTS})))
    GROUP BY word HAVING count(*) >= 20
"""

TOP_EMPLOYERS = f"""
    SELECT country_name, row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, company)::INT AS place,
           company, count(*) AS adverts, count(DISTINCT city_name) AS cities, avg(pay) AS mean_pay
    FROM ({ADVERTS_WITH_PAY}) WHERE company != 'Unknown'
    GROUP BY country_name, company QUALIFY place <= 10
"""

EMPLOYER_CONCENTRATION = f"""
    SELECT country_name, city_name, sum(held)::BIGINT AS adverts, count(*) AS companies,
           first(company ORDER BY held DESC, company) AS top_company, max(part) AS top_share,
           sum(part * part) AS concentration
    FROM (SELECT *, held / sum(held) OVER (PARTITION BY country_name, city_name) AS part
          FROM (SELECT country_name, city_name, company, count(*) AS held FROM ({LATEST_ADVERTS})
                WHERE city_name IS NOT NULL AND company != 'Unknown' GROUP BY ALL))
    GROUP BY ALL
"""

DAILY_POSTING_TREND = f"""
    WITH dated AS (SELECT country_name, {POSTING_DATE} AS posted FROM ({LATEST_ADVERTS}) WHERE posted IS NOT NULL),
    calendar AS (
        SELECT country_name, unnest(generate_series(min(posted), max(posted), INTERVAL 1 DAY))::DATE AS posting_date
        FROM dated GROUP BY country_name)
    SELECT c.country_name, posting_date, count(*) FILTER (posted = posting_date) AS adverts,
           count(*) FILTER (posted > posting_date - 7) AS last_7_days,
           count(*) FILTER (posted <= posting_date - 7) AS prior_7_days,
           last_7_days / nullif(prior_7_days, 0) AS growth_ratio
    FROM calendar c
    LEFT JOIN dated d ON c.country_name = d.country_name AND posted BETWEEN posting_date - 13 AND posting_date
    GROUP BY c.country_name, posting_date
"""

ADVERT_RETENTION = f"""
    WITH adverts AS (
        SELECT list(date_trunc('week', fetched_at)::DATE) AS seen, list_min(seen) AS cohort_week
        FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id)
    SELECT cohort_week, age_weeks, count(*) AS cohort_size,
           count(*) FILTER (list_contains(seen, cohort_week + 7 * age_weeks)) AS still_listed,
           still_listed / cohort_size AS retention
    FROM (SELECT *, unnest(generate_series(0, ({_LATEST_FETCH_WEEK} - cohort_week) // 7))::INT AS age_weeks FROM adverts)
    GROUP BY cohort_week, age_weeks
"""

WEEKLY_POSTING_CHANGES = f"""
    WITH adverts AS (
        SELECT country_name, list(date_trunc('week', fetched_at)::DATE) AS seen, list_min(seen) AS first_week
        FROM job_postings WHERE job_id IS NOT NULL GROUP BY country_name, job_id),
    states AS (
        SELECT *, list_contains(seen, week_start) AS is_listed, list_contains(seen, week_start - 7) AS was_listed
        FROM (SELECT *, unnest(generate_series(first_week, {_LATEST_FETCH_WEEK}, INTERVAL 7 DAY))::DATE AS week_start
              FROM adverts))
    SELECT country_name, week_start, count(*) FILTER (is_listed) AS listed,
           count(*) FILTER (NOT was_listed) AS opened,
           count(*) FILTER (NOT was_listed AND week_start > first_week) AS returned,
           count(*) FILTER (NOT is_listed) AS closed
    FROM states WHERE is_listed OR was_listed GROUP BY ALL
"""

TUITION_PRICE_CHANGES = """
    SELECT row_no, country, city, university, program, level, duration_years,
           lag(row_no) OVER offer AS previous_row_no, lag(tuition_usd) OVER offer AS old_tuition,
           tuition_usd AS new_tuition, tuition_usd / nullif(old_tuition, 0) AS change_ratio
    FROM education_costs WHERE tuition_usd >= 0
    WINDOW offer AS (PARTITION BY country, city, university, program, level, duration_years ORDER BY row_no)
    QUALIFY old_tuition != new_tuition
"""
