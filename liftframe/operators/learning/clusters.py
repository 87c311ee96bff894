"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftframe.design import STEP_COUNTS
from liftframe.operators.frames import repartition_deterministically
from liftframe.sources.workspace import cached, materialize, write_table

FEATURE_COLUMNS = (*STEP_COUNTS, "revenue")

_NUM_RESTARTS = 10


def behaviour_clusters(behaviour: DataFrame, output_dir: str, k: int = 6) -> DataFrame:
    """Add ``cluster_no`` from k-means on log-transformed features, numbered by descending size.

    Many users have identical feature vectors, so the model is fitted on the distinct vectors,
    weighted by user count. Each cluster's size and centroid are written to the ``centres`` table.
    """
    users = materialize(behaviour)
    points = materialize(
        users.groupBy(_log_feature_vector().alias("point")).agg(
            F.count("*").alias("users")
        )
    )
    featurized = users.withColumn("point", _log_feature_vector())
    clustered = featurized.withColumn(
        "cluster_no", _nearest_centroid(_fit_centroids(points, k))
    )
    means = [
        F.avg(F.col("point")[i]).alias(f"log_{name}")
        for i, name in enumerate(FEATURE_COLUMNS)
    ]
    centroids = clustered.groupBy("cluster_no").agg(F.count("*").alias("users"), *means)
    write_table(centroids, output_dir, "centres")
    return clustered.drop("point")


def _log_feature_vector() -> Column:
    return F.array(*[F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS])


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to ``point``."""
    point = [F.col("point")[i] for i in range(len(FEATURE_COLUMNS))]
    distances = F.array(
        *[sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return centroids by descending cluster size; fewer than ``k`` only if there are fewer points."""
    num_points = points.count()
    if num_points < 2:
        return [[0.0] * len(FEATURE_COLUMNS)]
    repartitioned = repartition_deterministically(points, "point", num_points)
    num_clusters = min(k, num_points)
    with cached(
        repartitioned.withColumn("features", array_to_vector("point"))
    ) as training:
        for seed in range(_NUM_RESTARTS):
            kmeans = KMeans(
                k=num_clusters,
                weightCol="users",
                initSteps=2 + seed,
                maxIter=100,
                tol=1e-3,
                seed=seed,
            )
            model = kmeans.fit(training)
            cluster_sizes = (
                model.transform(training).groupBy("prediction").sum("users").collect()
            )
            if len(cluster_sizes) == num_clusters:
                centroids = model.clusterCenters()
                ranked = sorted(
                    (-size, centroids[cluster_id].tolist())
                    for cluster_id, size in cluster_sizes
                )
                return [centroid for _, centroid in ranked]
    raise RuntimeError(
        f"Each of {_NUM_RESTARTS} starts of k-means left a cluster empty"
    )
