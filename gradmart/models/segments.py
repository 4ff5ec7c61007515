"""Cluster study cities into cost segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.study_costs import city_cost_medians
from gradmart.schemas import COST_LOCATION_KEY
from gradmart.session import checkpoint, run_concurrently, shuffle_partitions

_MEDIANS = {
    "median_tuition": "tuition_usd",
    "median_rent": "rent_usd",
    "median_index": "living_cost_index",
}


def segment_study_cities(
    costs: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each city's median tuition, rent and living-cost index, along with its ``segment``.

    Cities are clustered by k-means on the three log-transformed, standardized medians, and segments are numbered from 1
    by ascending tuition. K-means only finds a local optimum, so it is fitted with ``num_runs`` different seeds and the
    model with the lowest training cost is kept.
    """
    spark = costs.sparkSession
    # Centroid initialization depends on row position, so fix the partitioning and sort order for reproducibility.
    medians = city_cost_medians(costs, **_MEDIANS).dropna()
    cities = checkpoint(
        medians.repartition(
            shuffle_partitions(spark), *COST_LOCATION_KEY
        ).sortWithinPartitions(*COST_LOCATION_KEY)
    )
    num_segments = min(
        num_segments, cities.select(*map(F.log, _MEDIANS)).distinct().count()
    )
    if num_segments < 2:
        return cities.withColumn("segment", F.lit(1))

    city_features = cities.withColumn("features", _standardized_logarithms(cities))
    estimators = (
        KMeans(k=num_segments, seed=seed, initSteps=num_segments, maxIter=50, tol=0.01)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, city_features) for estimator in estimators)
    )
    clustered = min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(city_features)

    avg_tuition = clustered.groupBy("prediction").agg(
        F.avg("median_tuition").alias("tuition")
    )
    cluster_order = [
        row["prediction"]
        for row in avg_tuition.orderBy("tuition", "prediction")
        .limit(num_segments)
        .collect()
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered.select(*cities.columns, segment.alias("segment"))


def _standardized_logarithms(cities: DataFrame) -> Column:
    log_features = [F.log(name) for name in _MEDIANS]
    stats = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in log_features
    )
    scaled = (
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            log_features, cities.agg(*stats).first()
        )
    )
    return array_to_vector(F.array(*scaled))
