"""Weighted k-means with random restarts, as a single run often ends in a poor local optimum."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.concurrency import run_concurrently
from roomtally.sources.scratch import materialize


def with_clusters(points: DataFrame, num_clusters: int, num_runs: int = 6) -> DataFrame:
    """Add a zero-based ``cluster`` to rows that have a ``features`` array and a ``weight``.

    Each run iterates to convergence, and the model with the lowest sum of squared distances is
    used. There are fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    # Initialization samples rows by position, so sort them for reproducibility.
    points = materialize(points.sortWithinPartitions("features"))
    distinct_features = [
        point.features
        for point in points.select("features").distinct().take(num_clusters + 1)
    ]
    if len(distinct_features) <= num_clusters:
        return points.withColumn(
            "cluster", _assign_trivial_clusters(sorted(distinct_features))
        )
    points = points.withColumn("features", array_to_vector(F.col("features")))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
        )
        return kmeans.setInitSteps(3).setMaxIter(200).setTol(1e-9).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def _assign_trivial_clusters(distinct_features: list[list[float]]) -> Column:
    """Assign each distinct point its own cluster. Spark's k-means can fail with so few points."""
    cluster = F.lit(0)
    for cluster_id, features in enumerate(distinct_features):
        cluster = F.when(F.col("features") == F.lit(features), cluster_id).otherwise(
            cluster
        )
    return cluster
