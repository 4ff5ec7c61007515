"""Advert history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import filter_postings_with_job_id
from gradmart.operators.running import (
    AddMeasuresFn,
    preceding_max,
    next_value,
    with_window_passes,
    running_sum,
)
from gradmart.schemas import ADVERT_ATTRIBUTES


def posting_history(postings: DataFrame) -> DataFrame:
    """Return one row per advert version, valid from its first fetch until the next version starts.

    A new version starts when the title, company or a salary bound differs from the previous observation, ordered by
    fetch time rather than arrival. If several observations share a timestamp, the last to arrive is used.
    """
    observations = filter_postings_with_job_id(postings).select(
        "job_id",
        F.col("fetched_at").alias("valid_from"),
        "posting_no",
        F.struct(*ADVERT_ATTRIBUTES).alias("terms"),
    )
    versions = with_window_passes(
        observations, ["job_id"], ["valid_from", "posting_no"], _build_versions
    )
    return versions.selectExpr(
        "job_id", "int(number) AS version_no", "terms.*", "valid_from", "valid_to"
    )


def _build_versions(sightings: DataFrame, measured: AddMeasuresFn) -> DataFrame:
    # All three window passes share one ordering, so rows of non-skewed adverts are shuffled and sorted only once.
    deduplicated = measured(sightings, later=next_value("valid_from")).filter(
        "later IS DISTINCT FROM valid_from"
    )
    with_previous = measured(
        deduplicated.drop("later"),
        previous=preceding_max(F.struct("valid_from", "terms")),
    )
    version_starts = with_previous.filter("previous.terms IS DISTINCT FROM terms").drop(
        "previous"
    )
    return measured(
        version_starts, number=running_sum(F.lit(1)), valid_to=next_value("valid_from")
    )
