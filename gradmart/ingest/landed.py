"""Deduplicate, enrich and validate the raw documents landed by the weekly runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.addresses import parse_landing_file_name
from gradmart.functions.documents import allow_duplicate_json_keys
from gradmart.ingest.flatten import flatten_postings, parse_results
from gradmart.operators.joins import Lookup
from gradmart.operators.numbering import with_row_number_and_size
from gradmart.sources.countries import join_countries


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by ``document_id``. Rows with the same ID are identical redeliveries.

    Duplicates are detected from the IDs alone. When there are few, only the duplicated bodies are shuffled.
    """
    duplicate_ids = Lookup(
        count_deliveries(documents).filter("deliveries > 1"), ["document_id"]
    )
    if not duplicate_ids.is_small:
        return documents.dropDuplicates(["document_id"])
    return _deduplicate_deliveries(
        duplicate_ids.attach(documents, []).fillna({"deliveries": 1})
    )


def count_deliveries(documents: DataFrame) -> DataFrame:
    """Count the ``deliveries`` of each ``document_id``."""
    return documents.groupBy("document_id").agg(F.count("*").alias("deliveries"))


def assign_document_numbers(
    documents: DataFrame, ids: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Deduplicate the documents in ``ids`` (rows from ``count_deliveries``) and number them by ID in ``output_col``."""
    # Sort only the IDs, then join the bodies back.
    numbered, size = with_row_number_and_size(ids, ["document_id"], output_col, start)
    number_lookup = Lookup(numbered, ["document_id"], stored=True, size=size)
    if not number_lookup.is_small:
        return number_lookup.attach(deduplicate_documents(documents), [], "inner").drop(
            "deliveries"
        )
    return _deduplicate_deliveries(number_lookup.attach(documents, [], "inner"))


def with_location(documents: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``city_name`` and the country mapping columns based on the file name; null if malformed or unmapped."""
    country_code, city = parse_landing_file_name(F.col("file_name"))
    parsed = documents.withColumns({"country_code": country_code, "city_name": city})
    return join_countries(parsed, mapping, "country_code", "left")


def landed_postings(documents: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return flattened postings and their location for documents whose file name has a mapped country and a city."""
    return flatten_postings(
        with_location(documents, mapping).filter(F.col("country_name").isNotNull())
    )


def unusable_documents(documents: DataFrame) -> DataFrame:
    """Return the documents from ``with_location`` that cannot yield postings, with the first applicable ``reason``."""
    allow_duplicate_json_keys(documents.sparkSession)
    reason = (
        F.when(F.col("city_name").isNull(), "malformed_name")
        .when(F.col("country_name").isNull(), "unmapped_country")
        .when(parse_results(F.col("body")).isNull(), "no_results_array")
    )
    return documents.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _deduplicate_deliveries(documents_with_counts: DataFrame) -> DataFrame:
    deduplicated = documents_with_counts.filter("deliveries > 1").dropDuplicates(
        ["document_id"]
    )
    return (
        documents_with_counts.filter("deliveries = 1")
        .unionByName(deduplicated)
        .drop("deliveries")
    )
