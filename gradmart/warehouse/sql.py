"""DuckDB SQL reference implementations of the warehouse queries, used to compute expected results in tests."""

POSTING_DATE = r"if(regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}'), try_cast(created_at[:10] AS DATE), NULL)"
DATE_KEY = f"coalesce(strftime({POSTING_DATE}, '%Y%m%d')::INT, 0)"

FIRST_RATES = """
    SELECT country AS country_name, first(exchange_rate ORDER BY row_no) AS rate FROM education_costs GROUP BY 1
"""


def build_salary_conversion_sql(
    postings_sql: str, rates_sql: str = FIRST_RATES, join_key: str = "country_name"
) -> str:
    """Build SQL that adds ``exchange_rate`` and the three USD salary columns to a postings query."""

    def to_usd_sql(column: str) -> str:
        return f"coalesce(try_cast(trunc({column} / nullif(exchange_rate, 0)) AS BIGINT), 0)"

    return f"""
        SELECT * EXCLUDE (rate), coalesce(rate, 1e0) AS exchange_rate,
               {to_usd_sql("salary_min")} AS salary_min_usd,
               {to_usd_sql("salary_max")} AS salary_max_usd,
               CASE WHEN salary_min_usd > 0 AND salary_max_usd = 0 THEN salary_min_usd
                    WHEN salary_max_usd > 0 AND salary_min_usd = 0 THEN salary_max_usd
                    ELSE ((salary_min_usd::HUGEINT + salary_max_usd) // 2)::BIGINT END AS salary_mean_usd
        FROM ({postings_sql}) LEFT JOIN ({rates_sql}) USING ({join_key})
    """


CONVERTED_POSTINGS = build_salary_conversion_sql("SELECT * FROM job_postings")

_DAILY_RATES = f"""
    SELECT posting_no, posted.currency, day, if(day - quoted_on <= 14, quoted_on, NULL) AS rate_date,
           if(posted.currency = 'USD', 1e0, if(day - quoted_on <= 14, units, NULL)) AS rate, rate AS daily_rate
    FROM (SELECT posting_no, upper(trim(salary_currency, ' ')) AS currency,
                 coalesce({POSTING_DATE}, fetched_at::DATE) AS day
          FROM job_postings) posted
    ASOF LEFT JOIN (
        SELECT upper(trim(currency_code, ' ')) AS currency, rate_date AS quoted_on,
               arg_max(units_per_usd, quote_id) AS units
        FROM exchange_rates WHERE units_per_usd > 0 AND rate_date IS NOT NULL GROUP BY ALL
    ) quotes ON posted.currency = quotes.currency AND day >= quoted_on
"""

SALARIES_AT_DAILY_RATES = f"""
    SELECT posting_no, currency, day, rate_date, daily_rate AS exchange_rate,
           if(daily_rate IS NULL, NULL, salary_mean_usd) AS salary_mean_usd
    FROM ({build_salary_conversion_sql("SELECT * FROM job_postings", _DAILY_RATES, "posting_no")})
    WHERE salary_min > 0 OR salary_max > 0
"""

NORMALIZE_SALARIES = f"""
    SELECT posting_no, exchange_rate, salary_min_usd, salary_max_usd, salary_mean_usd FROM ({CONVERTED_POSTINGS})
"""

DIM_TERRITORY = """
    SELECT row_number() OVER (ORDER BY first_row) AS TeritoryID, country AS Country, city AS City,
           Longitude, Latitude, living_cost_index AS LivingCostIndex
    FROM (SELECT country, city, living_cost_index, min(row_no) AS first_row FROM education_costs GROUP BY ALL)
    LEFT JOIN (SELECT city_name, avg(longitude) AS Longitude, avg(latitude) AS Latitude FROM job_postings GROUP BY 1)
           ON city = city_name
"""

DIM_MAJOR = """
    SELECT row_number() OVER (ORDER BY min(row_no)) AS UniversitiesID, university AS UniversityName,
           program AS Program, level AS Degree, duration_years AS Duration_Years
    FROM education_costs GROUP BY university, program, level, duration_years
"""

DIM_COMPANIES = """
    SELECT company AS CompanyName, row_number() OVER (ORDER BY min(posting_no)) AS CompaniesID
    FROM job_postings WHERE company IS NOT NULL GROUP BY company
"""

DIM_ATTRIBUTES = """
    SELECT row_number() OVER (ORDER BY min(posting_no)) AS ContractTypeID, 'Pobrane z API' AS ContractTypeName,
           contract_time AS ContractTime, category AS JobCategory
    FROM job_postings GROUP BY contract_time, category
"""

DIM_CURRENCY = f"""
    SELECT CurrencyID, Money, coalesce(code, 'USD') AS CurrencyCode
    FROM (SELECT row_number() OVER (ORDER BY min(row_no)) AS CurrencyID, exchange_rate AS Money
          FROM education_costs GROUP BY exchange_rate)
    LEFT JOIN (SELECT exchange_rate, first(salary_currency ORDER BY posting_no) AS code
               FROM ({CONVERTED_POSTINGS}) GROUP BY 1) ON Money = exchange_rate
"""

DIM_DATE = f"""
    SELECT DISTINCT strftime({POSTING_DATE}, '%Y-%m-%d') AS "Date", {DATE_KEY} AS DateID
    FROM job_postings WHERE DateID != 0
"""

_KEYED_COSTS = f"""
    SELECT e.*, TeritoryID, UniversitiesID, CurrencyID
    FROM education_costs e
    JOIN ({DIM_TERRITORY}) t ON e.country IS NOT DISTINCT FROM t.Country AND e.city IS NOT DISTINCT FROM t.City
    JOIN ({DIM_MAJOR}) m
      ON e.university IS NOT DISTINCT FROM m.UniversityName AND e.program IS NOT DISTINCT FROM m.Program
     AND e.level IS NOT DISTINCT FROM m.Degree AND e.duration_years IS NOT DISTINCT FROM m.Duration_Years
    JOIN ({DIM_CURRENCY}) c ON e.exchange_rate IS NOT DISTINCT FROM c.Money
"""

_KEYED_POSTINGS = f"""
    SELECT p.*, TeritoryID, CompaniesID, ContractTypeID
    FROM ({CONVERTED_POSTINGS}) p
    LEFT JOIN ({DIM_TERRITORY}) ON country_name = Country AND city_name IS NOT DISTINCT FROM City
    LEFT JOIN ({DIM_COMPANIES}) ON p.company = CompanyName
    JOIN ({DIM_ATTRIBUTES})
      ON contract_time IS NOT DISTINCT FROM ContractTime AND category IS NOT DISTINCT FROM JobCategory
"""

TRACE_COST_KEYS = (
    f"SELECT row_no, TeritoryID, UniversitiesID, CurrencyID FROM ({_KEYED_COSTS})"
)

TRACE_POSTING_KEYS = f"SELECT posting_no, TeritoryID, CompaniesID, ContractTypeID FROM ({_KEYED_POSTINGS})"

FACT_EDUCATION_COST = f"""
    SELECT row_number() OVER (ORDER BY row_no, TeritoryID) AS EducationID, UniversitiesID AS University,
           TeritoryID AS location, tuition_usd AS Tuition_USD, visa_fee_usd AS Visa_Fee_USD,
           insurance_usd AS Insurance_USD, rent_usd AS Rent_USD, CurrencyID AS Exchange_Rate
    FROM ({_KEYED_COSTS})
"""

FACT_JOB_POSTINGS = f"""
    SELECT job_id, title, TeritoryID AS location, ContractTypeID AS contract_attributes, salary_min_usd AS salary_min,
           salary_mean_usd AS salary_mean, salary_max_usd AS salary_max, url, CompaniesID AS company,
           {DATE_KEY} AS created_at, 1 AS is_active
    FROM ({_KEYED_POSTINGS}) WHERE TeritoryID IS NOT NULL AND CompaniesID IS NOT NULL
"""

REJECTED_JOB_FACTS = """
    SELECT posting_no, job_id, country_name, city_name,
           if(placed, 'company', if(company IS NULL, 'both', 'location')) AS reason
    FROM (SELECT *, EXISTS (SELECT 1 FROM education_costs
                            WHERE country = country_name AND city IS NOT DISTINCT FROM city_name) AS placed
          FROM job_postings)
    WHERE company IS NULL OR NOT placed
"""

LOAD_RECONCILIATION = f"""
    SELECT country_name, count(*) AS source_rows, count(*) FILTER (copies = 0) AS dropped_rows,
           sum(greatest(copies - 1, 0))::BIGINT AS extra_rows, sum(copies)::BIGINT AS fact_rows,
           sum(if({DATE_KEY} = 0, copies, 0))::BIGINT AS undated_fact_rows
    FROM (SELECT *, if(company IS NULL, 0, coalesce(territories, 0)) AS copies
          FROM job_postings
          LEFT JOIN (SELECT Country, City, count(*) AS territories FROM ({DIM_TERRITORY}) GROUP BY ALL)
                 ON country_name = Country AND city_name IS NOT DISTINCT FROM City)
    GROUP BY 1
"""

RESUME_WAREHOUSE_LOAD = f"""
    SELECT * FROM (VALUES
        ('DimTerritory', 1, 1, (SELECT count(*) FROM ({DIM_TERRITORY}))),
        ('DimMajor', 2, 1, (SELECT count(*) FROM ({DIM_MAJOR}))),
        ('DimCompanies', 3, 1, (SELECT count(*) FROM ({DIM_COMPANIES}))),
        ('DimAtributes', 4, 1, (SELECT count(*) FROM ({DIM_ATTRIBUTES}))),
        ('DimDate', 5, 2, (SELECT count(*) FROM ({DIM_DATE}))),
        ('DimCurrency', 6, 2, (SELECT count(*) FROM ({DIM_CURRENCY}))),
        ('fact_education_cost', 7, 2, (SELECT count(*) FROM ({FACT_EDUCATION_COST}))),
        ('fact_job_postings', 8, 2, (SELECT count(*) FROM ({FACT_JOB_POSTINGS})))
    ) AS loaded(table_name, load_order, written_by_run, row_count)
    WHERE EXISTS (SELECT 1 FROM job_postings)
"""
