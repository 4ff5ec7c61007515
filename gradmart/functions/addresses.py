"""Column expressions for search URLs and the landing file names of their responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page size and default keyword for search requests.
PAGE_SIZE = 50
KEYWORD = "data"

_RAW_FILE_SUFFIX = "_raw.json"
_RAW_FILE_PATTERN = r"(?s)\A([^_]*)_(.+)_raw\.json\z"

# Replacements that convert Spark's form encoding to URI component percent-encoding.
_FORM_TO_URI = {"+": "%20", "*": "%2A", "%7E": "~"}


def encode_uri_component(text: Column) -> Column:
    """Percent-encode text as UTF-8, leaving only ASCII letters, digits and ``-._~`` unescaped."""
    encoded = F.url_encode(text)
    for form_token, uri_token in _FORM_TO_URI.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(uri_token))
    return encoded


def search_url(
    service_url: str,
    country_code: Column,
    city: Column,
    page: Column,
    keyword: str = KEYWORD,
) -> Column:
    """Build the URL of a result page. Credentials are omitted; the transport adds them at request time."""
    return F.concat(
        F.lit(f"{service_url.rstrip('/')}/"),
        country_code,
        F.lit("/search/"),
        page.cast("string"),
        F.lit(f"?results_per_page={PAGE_SIZE}&where="),
        encode_uri_component(city),
        F.lit("&what="),
        encode_uri_component(F.lit(keyword)),
    )


def landing_file_name(country_code: Column | str, city: Column | str) -> Column:
    """Build the file name ``{country_code}_{city}_raw.json`` without trimming or encoding either value."""
    return F.concat(country_code, F.lit("_"), city, F.lit(_RAW_FILE_SUFFIX))


def parse_landing_file_name(file_name: Column) -> tuple[Column, Column]:
    """Split a landing file name at its first underscore into country code and city; both are null if malformed."""
    is_valid = file_name.rlike(_RAW_FILE_PATTERN)
    country_code, city = (
        F.when(is_valid, F.regexp_extract(file_name, _RAW_FILE_PATTERN, group))
        for group in (1, 2)
    )
    return country_code, city
