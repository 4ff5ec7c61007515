"""Imputation of missing salaries and tuition.

Both amounts are modelled as the country median multiplied by a factor for each feature term and each group the row
belongs to. Factors are fitted on a log scale: term factors jointly by ridge regression, and group factors as shrunken
means of the residuals. Both are stored in tables, so every term and group gets its own factor.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_latest_adverts
from gradmart.functions.text import normalize_name, words
from gradmart.models.holdout import (
    MISSING,
    TEST,
    TRAIN,
    Predictions,
    advert_split,
    in_split,
)
from gradmart.operators.joins import Lookup
from gradmart.operators.quantiles import exact_medians
from gradmart.operators.ridge import exact_sum, fit_term_effects
from gradmart.schemas import COST_LOCATION_KEY, POSTING_LOCATION_KEY
from gradmart.session import checkpoint, run_concurrently
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup

# Regularization pseudo-counts: each term or group is fitted as if it had this many extra rows with zero effect.
_TERM_PRIOR_ROWS = 1.0
_PRIOR_ROWS = 2.0

# Default outlier threshold: amounts off the country median by this factor are assumed to be hourly or in cents.
MAX_OUTLIER_RATIO = 10.0

# Round fitted values well above the noise caused by floating-point summation order.
_DIGITS = 6

# Accuracy for percentile_approx: the reported medians have a relative rank error of at most 1 / accuracy.
_ERROR_ACCURACY = 1000


class _ModelSpec(NamedTuple):
    """Input and output columns of a model.

    ``terms`` is a string array derived from the feature columns in ``described``. ``hierarchy`` starts with the
    country, and each subsequent column subdivides the preceding groups.
    """

    row_id: str
    amount: str
    prediction: str
    described: Sequence[str]
    terms: Column
    hierarchy: Sequence[str]


def impute_missing_salaries(
    costs: DataFrame, postings: DataFrame, outlier_ratio: float = MAX_OUTLIER_RATIO
) -> Predictions:
    """Return each advert's USD ``pay`` and its ``predicted_pay`` based on title, contract, category and city.

    Pay at least ``outlier_ratio`` times above or below the country median is assumed to be in another unit and is
    excluded from training. The report counts these as ``implausible_rows``; pass infinity to disable the filter.
    """
    features = ("title", "contract_time", "category")
    adverts = get_latest_adverts(
        postings, *POSTING_LOCATION_KEY, *features, "salary_min", "salary_max"
    )
    salaries = normalize_salaries(
        adverts, rate_lookup(costs), ["job_id"]
    ).withColumnRenamed("salary_mean_usd", "pay")
    examples = salaries.select(
        "job_id",
        "pay",
        advert_split(F.col("pay") > 0).alias("split"),
        *POSTING_LOCATION_KEY,
        *features,
    )
    terms = F.array_union(
        words(F.coalesce("title", F.lit(""))),
        _categorical_terms("contract_time", "category"),
    )
    return _fit_predict(
        examples,
        _ModelSpec(
            "job_id", "pay", "predicted_pay", features, terms, POSTING_LOCATION_KEY
        ),
        outlier_ratio,
    )


def estimate_missing_tuition(
    costs: DataFrame, outlier_ratio: float = MAX_OUTLIER_RATIO
) -> Predictions:
    """Return each cost row's tuition and its ``predicted_tuition`` based on program, level, city and university.

    Free courses reflect policy rather than pricing, so they are excluded from both the training and test sets.
    ``outlier_ratio`` works as in ``impute_missing_salaries``.
    """
    tuition = F.col("tuition_usd")
    split = (
        F.when(tuition.isNull() | (tuition < 0), MISSING)
        .when(tuition == 0, "free")
        .when(F.col("row_no") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    hierarchy = (*COST_LOCATION_KEY, "university")
    features = ("program", "level")
    spec = _ModelSpec(
        "row_no",
        "tuition_usd",
        "predicted_tuition",
        features,
        _categorical_terms(*features),
        hierarchy,
    )
    return _fit_predict(
        costs.select("row_no", tuition, split.alias("split"), *hierarchy, *features),
        spec,
        outlier_ratio,
    )


def _categorical_terms(*columns: str) -> Column:
    return F.array(
        *(
            F.concat_ws("=", F.lit(f"#{column}"), normalize_name(column))
            for column in columns
        )
    )


def _fit_predict(
    examples: DataFrame, spec: _ModelSpec, outlier_ratio: float
) -> Predictions:
    """Fit on the training split and predict for all rows."""
    df = _with_baseline(checkpoint(examples), spec)
    deviation = F.log(spec.amount) - F.log("baseline")
    is_train_inlier = in_split(TRAIN) & (F.abs(deviation) < math.log(outlier_ratio))
    df = df.withColumn("deviation", F.when(is_train_inlier, deviation))
    df = (
        Lookup(_description_effects(df, spec), spec.described)
        .attach(df, [spec.row_id])
        .drop(*spec.described)
    )
    for depth in range(2, len(spec.hierarchy) + 1):
        df = _with_group_effect(checkpoint(df), spec.row_id, spec.hierarchy[:depth])
    predictions = df.withColumn(spec.prediction, F.col("baseline") * F.exp("effect"))

    def median_abs_log_error(prediction_column: str) -> Column:
        abs_log_error = F.when(
            in_split(TEST), F.abs(F.log(prediction_column) - F.log(spec.amount))
        )
        return F.percentile_approx(abs_log_error, 0.5, _ERROR_ACCURACY)

    report = predictions.agg(
        F.lit("median_abs_log_error").alias("metric"),
        F.count_if(in_split(TEST)).alias("test_rows"),
        median_abs_log_error(spec.prediction).alias("model_score"),
        median_abs_log_error("baseline").alias("baseline_score"),
        F.count_if(in_split(TRAIN) & F.col("deviation").isNull()).alias(
            "implausible_rows"
        ),
    )
    return Predictions(
        predictions.select(spec.row_id, spec.amount, "split", spec.prediction), report
    )


def _with_baseline(df: DataFrame, spec: _ModelSpec) -> DataFrame:
    """Add ``baseline``: the country's training median, falling back to the global one, or 1 without training data."""
    country_column = spec.hierarchy[0]
    median_columns = {"baseline": spec.amount}
    train_df = df.filter(in_split(TRAIN))
    country_medians, global_median = run_concurrently(
        df.sparkSession,
        lambda: Lookup(
            exact_medians(train_df, [country_column], median_columns), [country_column]
        ),
        lambda: exact_medians(
            train_df.withColumn(country_column, F.lit("all")),
            [country_column],
            median_columns,
        ).first(),
    )
    return country_medians.attach(df, [spec.row_id]).fillna(
        {"baseline": global_median["baseline"] if global_median else 1.0}
    )


def _description_effects(df: DataFrame, spec: _ModelSpec) -> DataFrame:
    """Return each distinct feature combination with its ``effect``: the log deviation predicted from its terms.

    Rows with identical features are aggregated into one regression example, weighted by their count.
    """
    train_count = F.count("deviation")
    aggregations = F.try_divide(exact_sum(F.col("deviation")), train_count).alias(
        "target"
    ), train_count.alias("weight")
    aggregated = df.groupBy(*spec.described).agg(*aggregations)
    examples = checkpoint(
        aggregated.withColumns(
            {"terms": spec.terms, "example": F.monotonically_increasing_id()}
        )
    )
    example_terms = examples.withColumn("term", F.explode("terms"))
    effects = fit_term_effects(example_terms.filter("weight > 0"), _TERM_PRIOR_ROWS)
    with_effects = (
        Lookup(effects, ["term"], stored=True)
        .attach(example_terms, ["example"])
        .fillna({"effect": 0.0})
    )
    return with_effects.groupBy(*spec.described).agg(
        F.round(exact_sum(F.col("effect")), _DIGITS).alias("effect")
    )


def _with_group_effect(
    df: DataFrame, row_id: str, group_columns: Sequence[str]
) -> DataFrame:
    residual = F.col("deviation") - F.col("effect")
    shrunken_mean = F.round(
        F.sum(residual) / (F.count(residual) + _PRIOR_ROWS), _DIGITS
    )
    effects = Lookup(
        df.groupBy(*group_columns).agg(shrunken_mean.alias("group_effect")),
        group_columns,
    )
    total_effect = F.expr("effect + coalesce(group_effect, 0)")
    return (
        effects.attach(df, [row_id])
        .withColumn("effect", total_effect)
        .drop("group_effect")
    )
