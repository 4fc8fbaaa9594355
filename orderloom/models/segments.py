"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.analytics.customers import recency_frequency_money
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_sales

MEASURES = ("recency_days", "orders", "paid_money")

Centroid = list[float]


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed measures, each standardised over all customers."""
    logs = [F.log1p(F.greatest(measure, F.lit(0))) for measure in MEASURES]
    moments = customers.select(
        *(F.array(F.avg(log), F.stddev_pop(log)) for log in logs)
    ).first()
    scaled = (
        (log - mean) / stddev if stddev else F.lit(0.0)
        for log, (mean, stddev) in zip(logs, moments)
    )
    return customers.withColumn("point", F.array(*scaled))


def _assign_segments(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid, and the squared ``distance`` to it."""
    features = [F.col("point")[i] for i in range(len(MEASURES))]
    distances = (
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    )
    segment = F.array_position("distances", F.col("distance")).cast("int") - 1
    return (
        points.withColumn("distances", F.array(*distances))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("segment", segment)
    )


def _reseed_empty_segments(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Drop empty clusters and seed new ones at the point farthest from its centroid.

    K-means may return fewer than ``k`` clusters.
    """
    while True:
        clusters = _assign_segments(points, centroids).groupBy("segment")
        farthest = dict(clusters.agg(F.max(F.struct("distance", "point"))).collect())
        centroids = [centroids[segment] for segment in sorted(farthest)]
        distance, point = max(farthest.values())
        if len(centroids) == k or distance == 0:
            return centroids
        centroids = sorted([*centroids, point])


def segment_customers(
    customers: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add ``segment``, numbered from the most recent buyers to the least recent."""
    points = _with_scaled_features(checkpoint_frame(customers))
    centroids: list[Centroid] = [[0.0] * len(MEASURES)]
    if not points.isEmpty():
        features = points.select(array_to_vector(F.col("point")).alias("features"))
        model = KMeans(k=num_segments, seed=seed, maxIter=25, tol=0.01).fit(features)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        centroids = _reseed_empty_segments(points, centroids, num_segments)
    return _assign_segments(points, centroids).select(*customers.columns, "segment")


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute each customer's RFM measures and assign them to one of six segments."""
    return segment_customers(
        recency_frequency_money(read_sales(spark, data_dir), as_of)
    )
