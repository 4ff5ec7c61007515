"""Removal of duplicate rows caused by repeated staging loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.schemas import COST_COLUMNS


def deduplicate_staging(costs: DataFrame) -> DataFrame:
    """Deduplicate on all twelve cost columns, keeping the first row and counting occurrences in ``copies``."""
    deduplicated = costs.groupBy(*COST_COLUMNS).agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    return deduplicated.select("row_no", *COST_COLUMNS, "copies")
