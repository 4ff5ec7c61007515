"""Column names, types and placeholder values shared across jobs."""

# The twelve cost file columns in declared order: five string columns with their staging widths, then seven numeric ones.
COST_TEXT_WIDTHS = {
    "Country": 100,
    "City": 100,
    "University": 255,
    "Program": 255,
    "Level": 50,
}
COST_NUMBER_HEADERS = (
    "Duration_Years",
    "Tuition_USD",
    "Living_Cost_Index",
    "Rent_USD",
    "Visa_Fee_USD",
    "Insurance_USD",
    "Exchange_Rate",
)
COST_HEADERS = (*COST_TEXT_WIDTHS, *COST_NUMBER_HEADERS)

# The amounts a student pays, in the column order of the study-cost fact table.
COST_AMOUNT_HEADERS = ("Tuition_USD", "Visa_Fee_USD", "Insurance_USD", "Rent_USD")

# The cost file columns as named in the ``education_costs`` table.
COST_TEXT_COLUMNS = tuple(name.lower() for name in COST_TEXT_WIDTHS)
COST_NUMBER_COLUMNS = tuple(name.lower() for name in COST_NUMBER_HEADERS)
COST_COLUMNS = (*COST_TEXT_COLUMNS, *COST_NUMBER_COLUMNS)

COST_FIELDS = ", ".join(
    f"{name} {'string' if name in COST_TEXT_WIDTHS else 'double'}"
    for name in COST_HEADERS
)

# Defaults for fields the service omits: UNKNOWN_NAME for title or company, UNKNOWN_LABEL for contract time or category.
UNKNOWN_NAME = "Unknown"
UNKNOWN_LABEL = "unknown"

# Change-tracked advert attributes. A change to any of them creates a new version of the advert.
ADVERT_ATTRIBUTES = ("title", "company", "salary_min", "salary_max")
ADVERT_ATTRIBUTE_FIELDS = (
    "title string, company string, salary_min double, salary_max double"
)

# Locations are keyed by country and city; cost rows and postings use different column names for them.
COST_LOCATION_KEY = ("country", "city")
POSTING_LOCATION_KEY = ("country_name", "city_name")
POSTING_TO_COST_LOCATION = dict(zip(POSTING_LOCATION_KEY, COST_LOCATION_KEY))
COST_TO_POSTING_LOCATION = dict(zip(COST_LOCATION_KEY, POSTING_LOCATION_KEY))

# Natural key of an offer (one course at one university). The other six cost columns hold its costs at a point in time.
COST_OFFER_KEY = (
    *COST_LOCATION_KEY,
    "university",
    "program",
    "level",
    "duration_years",
)

INPUT_SCHEMAS = {
    "country_mapping": "country_code string, country_name string, currency_code string",
    "education_costs": f"row_no bigint, {COST_FIELDS.lower()}",
    "cost_uploads": "upload_id bigint, file_path string, uploaded_at timestamp_ntz, csv_text string",
    "cost_exports": "export_id bigint, file_path string, csv_text string",
    "job_postings": (
        "posting_no bigint, fetched_at timestamp_ntz, job_id string, country_name string, city_name string, "
        "title string, company string, salary_min double, salary_max double, salary_currency string, "
        "latitude double, longitude double, contract_time string, category string, created_at string, url string"
    ),
    "search_pages": (
        "response_id bigint, fetched_at timestamp_ntz, country_code string, city_name string, page int, "
        "status int, body string"
    ),
    "landed_documents": "document_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "loaded_companies": "companies_id bigint, company_name string",
    "exchange_rates": "quote_id bigint, currency_code string, rate_date date, units_per_usd double",
}
