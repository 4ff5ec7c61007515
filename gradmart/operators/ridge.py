"""Ridge regression on sparse binary term features. Coefficients stay in a DataFrame to scale to any number of terms."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup, size_in_bytes
from gradmart.session import checkpoint, checkpoint_with_metrics, temporary_settings

_STATE_COLUMNS = ("effect", "direction", "residual", "diagonal")


def fit_term_effects(
    training_df: DataFrame,
    reg_param: float,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit a weighted ridge regression and return each ``term`` with its coefficient in ``effect``.

    ``training_df`` has one row per ``example`` and ``term``, with the example's ``weight`` and ``target``. The normal
    equations are solved by Jacobi-preconditioned conjugate gradients until the residual norm falls to ``tolerance``
    times its initial value. Each iteration scans the training data once and collects only a few sums to the driver.
    """
    weight = F.col("weight")
    residual = F.col("residual")
    diagonal = F.col("diagonal")
    effect = F.col("effect")
    direction = F.col("direction")
    matvec = F.col("change")
    training_df = _partition_by_example(
        training_df.select("example", "term", "weight", "target")
    )
    terms = training_df.groupBy("term").agg(
        exact_sum(weight * F.col("target")).alias("residual"),
        (F.sum(weight) + reg_param).alias("diagonal"),
    )
    terms = terms.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    terms, [size_bytes, error] = checkpoint_with_metrics(
        terms, size_in_bytes(terms), exact_sum(residual * direction)
    )
    convergence_threshold = tolerance**2 * error

    for _ in range(max_steps):
        if error <= convergence_threshold:
            break
        direction_lookup = Lookup(
            terms.select("term", direction), ["term"], stored=True, size=size_bytes
        )
        contribution = (
            weight * exact_sum(direction, Window.partitionBy("example"))
        ).alias("moved")
        contributions = direction_lookup.attach(training_df, ["example"]).select(
            "term", contribution
        )
        by_term = (
            terms.select("term", *_STATE_COLUMNS)
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("term")
        )
        joined = by_term.agg(
            exact_sum(F.col("moved")).alias("moved"),
            *(F.max(name).alias(name) for name in _STATE_COLUMNS)
        )
        terms, [curvature, cross_term, matvec_norm_sq] = checkpoint_with_metrics(
            joined.withColumn("change", F.col("moved") + reg_param * direction).drop(
                "moved"
            ),
            exact_sum(direction * matvec),
            exact_sum(residual * matvec / diagonal),
            exact_sum(matvec * matvec / diagonal),
        )
        if curvature <= 0:
            break
        step_size = error / curvature
        next_error = error - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
        terms = terms.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        terms = terms.withColumn(
            "direction", residual / diagonal + next_error / error * direction
        )
        error = next_error
    return terms.select("term", "effect")


def _partition_by_example(training_df: DataFrame) -> DataFrame:
    """Partition and sort by example once for all iterations. AQE is disabled so the checkpoint keeps the partitioning."""
    with temporary_settings(
        training_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint(
            training_df.repartition("example").sortWithinPartitions("example")
        )


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum as decimals with 12 places so that, unlike a floating-point sum, the result is independent of row order."""
    total = F.sum(value.cast("decimal(38, 12)"))
    return (total.over(window) if window else total).cast("double")
