"""Train/test split helpers for model evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST, MISSING = "train", "test", "missing"


class Predictions(NamedTuple):
    """A model's predicted ``rows`` and a one-row ``report`` comparing its test score with a baseline."""

    rows: DataFrame
    report: DataFrame


def advert_split(is_labelled: Column) -> Column:
    """Assign a split: ``missing`` if unlabelled, ``test`` if the job ID ends in 0 or 1 (about 20%), else ``train``."""
    is_holdout = F.right("job_id", F.lit(1)).isin("0", "1")
    return (
        F.when(is_labelled & is_holdout, TEST)
        .when(is_labelled, TRAIN)
        .otherwise(MISSING)
    )


def in_split(name: str) -> Column:
    """Return a predicate matching rows whose ``split`` equals ``name``."""
    return F.col("split") == name
