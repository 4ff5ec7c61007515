"""Reference data for the countries supported by the job search service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.schemas import INPUT_SCHEMAS

# Maps the search service's country codes to the country names used in cost files.
COUNTRY_NAMES = {
    "ae": "UAE",
    "ar": "Argentina",
    "at": "Austria",
    "au": "Australia",
    "bd": "Bangladesh",
    "be": "Belgium",
    "bg": "Bulgaria",
    "bh": "Bahrain",
    "br": "Brazil",
    "ca": "Canada",
    "ch": "Switzerland",
    "cn": "China",
    "co": "Colombia",
    "cy": "Cyprus",
    "cz": "Czech Republic",
    "de": "Germany",
    "dk": "Denmark",
    "do": "Dominican Republic",
    "dz": "Algeria",
    "ec": "Ecuador",
    "eg": "Egypt",
    "es": "Spain",
    "fi": "Finland",
    "fr": "France",
    "gb": "UK",
    "gh": "Ghana",
    "gr": "Greece",
    "hk": "Hong Kong",
    "hr": "Croatia",
    "hu": "Hungary",
    "id": "Indonesia",
    "ie": "Ireland",
    "il": "Israel",
    "in": "India",
    "ir": "Iran",
    "is": "Iceland",
    "it": "Italy",
    "jp": "Japan",
    "kr": "South Korea",
    "kw": "Kuwait",
    "lb": "Lebanon",
    "lu": "Luxembourg",
    "ma": "Morocco",
    "mx": "Mexico",
    "my": "Malaysia",
    "ng": "Nigeria",
    "nl": "Netherlands",
    "no": "Norway",
    "nz": "New Zealand",
    "pa": "Panama",
    "pe": "Peru",
    "pl": "Poland",
    "pt": "Portugal",
    "ro": "Romania",
    "rs": "Serbia",
    "ru": "Russia",
    "sa": "Saudi Arabia",
    "se": "Sweden",
    "sg": "Singapore",
    "si": "Slovenia",
    "sv": "El Salvador",
    "th": "Thailand",
    "tn": "Tunisia",
    "tr": "Turkey",
    "tw": "Taiwan",
    "ua": "Ukraine",
    "us": "USA",
    "uy": "Uruguay",
    "uz": "Uzbekistan",
    "vn": "Vietnam",
    "za": "South Africa",
}

# Salary currency by country code. Unlisted countries are assumed to advertise salaries in USD.
COUNTRY_CURRENCIES = {
    "at": "EUR",
    "au": "AUD",
    "be": "EUR",
    "ca": "CAD",
    "ch": "CHF",
    "cn": "CNY",
    "de": "EUR",
    "dk": "DKK",
    "es": "EUR",
    "fi": "EUR",
    "fr": "EUR",
    "gb": "GBP",
    "gr": "EUR",
    "ie": "EUR",
    "in": "INR",
    "it": "EUR",
    "jp": "JPY",
    "kr": "KRW",
    "nl": "EUR",
    "nz": "NZD",
    "pl": "PLN",
    "pt": "EUR",
    "se": "SEK",
    "sg": "SGD",
    "us": "USD",
}


def country_lookup(spark: SparkSession) -> DataFrame:
    """Return the built-in country mapping, for callers that do not supply their own."""
    rows = [
        (code, name, COUNTRY_CURRENCIES.get(code))
        for code, name in COUNTRY_NAMES.items()
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["country_mapping"])


def join_countries(
    df: DataFrame, mapping_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join the country mapping on an exact match of ``country_code`` or ``country_name``.

    The mapping has at most one row per country, so it is always broadcast.
    """
    return df.join(F.broadcast(mapping_df), on, how)
