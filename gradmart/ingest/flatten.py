"""Flatten nested search responses into posting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.documents import (
    allow_duplicate_json_keys,
    extract_json_path,
    text_or_default,
)
from gradmart.functions.money import currency_or_usd
from gradmart.functions.text import parse_decimal
from gradmart.schemas import UNKNOWN_LABEL, UNKNOWN_NAME

# Maps each flattened posting column to its JSON path in a search result.
POSTING_PATHS = {
    "job_id": "id",
    "title": "title",
    "company": "company.display_name",
    "salary_min": "salary_min",
    "salary_max": "salary_max",
    "salary_currency": "salary_currency_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "contract_time": "contract_time",
    "category": "category.label",
    "created_at": "created",
    "url": "redirect_url",
}

# Fields with defaults are read as variants to distinguish a missing key from a null. Numbers are read as strings,
# since a direct cast would convert ``true`` to 1.
_RESULT_SCHEMA = """struct<
    id: string, title: variant, company: struct<display_name: variant>, salary_min: string, salary_max: string,
    salary_currency_code: variant, latitude: string, longitude: string, contract_time: variant,
    category: struct<label: variant>, created: string, redirect_url: string>"""

_NUMERIC_COLUMNS = ("salary_min", "salary_max", "latitude", "longitude")

# Positions within a document are 32-bit integers, so this stride prevents posting number collisions across documents.
_POSITIONS_PER_DOCUMENT = 2**31


def parse_results(body: Column, element_type: str = "struct<>") -> Column:
    """Parse the ``results`` array from a body; null unless the body is a JSON object containing that array.

    Elements that do not match ``element_type`` become null. The default type drops all fields and is used for counting.
    """
    return extract_json_path(body, ".results", f"array<{element_type}>")


def explode_results(documents: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per result object, with its 1-based ``position`` and the full ``posting``."""
    return _posexplode_results(documents, "variant").filter(
        F.try_variant_get("posting", "$", "struct<>").isNotNull()
    )


def flatten_postings(documents: DataFrame) -> DataFrame:
    """Flatten ``body`` into one row per posting, with its ``position`` and the ``POSTING_PATHS`` columns.

    A missing key gets a default, while an explicit null stays null: a posting without a company is kept as
    "Unknown", but one whose company is null is excluded from the job fact table. The currency defaults to the
    document's ``currency_code`` if that column exists, and otherwise to USD.
    """
    local_currency = (
        F.col("currency_code") if "currency_code" in documents.columns else F.lit(None)
    )
    defaults = {
        "title": F.lit(UNKNOWN_NAME),
        "company": F.lit(UNKNOWN_NAME),
        "salary_currency": currency_or_usd(local_currency),
        "contract_time": F.lit(UNKNOWN_LABEL),
        "category": F.lit(UNKNOWN_LABEL),
    }
    columns = {name: F.col(f"posting.{path}") for name, path in POSTING_PATHS.items()}
    columns |= {
        name: text_or_default(columns[name], default)
        for name, default in defaults.items()
    }
    columns |= {name: parse_decimal(columns[name]) for name in _NUMERIC_COLUMNS}
    postings = _posexplode_results(documents, _RESULT_SCHEMA).filter(
        F.col("posting").isNotNull()
    )
    return postings.withColumns(columns).drop("posting", "currency_code")


def posting_number(document_number: Column) -> Column:
    """Build a non-consecutive ``posting_no`` that orders flattened postings by document number, then by position."""
    return (document_number * _POSITIONS_PER_DOCUMENT + F.col("position")).alias(
        "posting_no"
    )


def _posexplode_results(documents: DataFrame, element_type: str) -> DataFrame:
    allow_duplicate_json_keys(documents.sparkSession)
    elements = F.posexplode(parse_results(F.col("body"), element_type)).alias(
        "position", "posting"
    )
    return (
        documents.select("*", elements)
        .drop("body")
        .withColumn("position", F.col("position") + 1)
    )
