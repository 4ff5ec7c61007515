"""Jobs that return a transformed corpus. See ``queries`` for jobs that only report on it."""

from pyspark.sql import DataFrame, SparkSession

from gradmart.llm.mixing import mix_sources
from gradmart.llm.near_duplicates import drop_near_duplicates
from gradmart.llm.quality import drop_low_quality, fit_line_model
from gradmart.llm.queries import TRAINING_MIX, read_table
from gradmart.llm.recompression import remove_repeated_passages
from gradmart.llm.secret_scan import (
    fit_randomness_model,
    labelled_tokens,
    redact_secrets,
)


def without_low_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass the count-based quality rules and have enough content lines."""
    documents = read_table(spark, data_dir)
    return drop_low_quality(
        documents, fit_line_model(documents, read_table(spark, data_dir, "labels"))
    )


def without_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first document of each near-duplicate cluster, using a similarity threshold of 0.8."""
    return drop_near_duplicates(read_table(spark, data_dir))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ID, its text with duplicated 35-word passages removed, and the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "text", "removed"
    )


def without_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with all detected secrets redacted."""
    documents = read_table(spark, data_dir)
    return redact_secrets(documents, fit_randomness_model(labelled_tokens(documents)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents resampled according to the training mix."""
    return mix_sources(read_table(spark, data_dir), TRAINING_MIX)
