"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.reports.customers import compute_rfm_metrics
from tillwise.sources.scratch import checkpoint

RFM_FEATURES = ("recency", "frequency", "spend")

# K-means has converged once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 1e-3


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and `segment`, numbered from 0 in ascending order of spend.

    Order count and spend are log-transformed and all three features are standardized, so that neither
    outliers nor feature scales dominate the clustering.
    """
    customers = checkpoint(compute_rfm_metrics(orders))
    scaled_df = customers.withColumns(_standardize_features(customers))
    points = checkpoint(
        scaled_df.groupBy(*RFM_FEATURES).agg(F.count("*").alias("customers"))
    )
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        return customers.withColumn("segment", F.lit(0))

    # One initialization step per cluster yields enough centroids even if each step samples only the next outlier.
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        weightCol="customers",
        tol=CONVERGENCE_TOLERANCE,
        maxIter=100,
        seed=0,
    )
    model = kmeans.fit(
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features").transform(
            points
        )
    )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    centroids_by_spend = sorted(centroids, key=lambda centroid: centroid[::-1])
    return scaled_df.select(
        *customers.columns,
        _nearest_centroid(centroids_by_spend)["segment"].alias("segment"),
    )


def _standardize_features(customers: DataFrame) -> dict[str, Column]:
    feature_exprs = (
        F.col("recency_days"),
        F.log("orders"),
        F.log1p(F.greatest("revenue_usd", F.lit(0))),
    )
    moments = customers.agg(
        *[
            F.array(F.avg(expr), F.when(F.min(expr) < F.max(expr), F.stddev_pop(expr)))
            for expr in feature_exprs
        ]
    ).first()
    return {
        name: (expr - mean) / stddev if stddev else F.lit(0.0)
        for name, expr, (mean, stddev) in zip(RFM_FEATURES, feature_exprs, moments)
    }


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a (distance, segment) struct for the nearest centroid by squared Euclidean distance."""
    distances = [
        sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(RFM_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(segment_id).alias("segment"))
        for segment_id, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Return converged centroids with no empty clusters, which k-means can produce, mostly on small inputs.

    An empty cluster is reseeded at the point farthest from its centroid. Usually none is empty and one pass suffices.
    """
    while True:
        clusters = (
            points.select("*", F.inline(F.array(_nearest_centroid(centroids))))
            .groupBy("segment")
            .agg(
                F.array(
                    *[
                        F.sum(F.col(name) * F.col("customers")) / F.sum("customers")
                        for name in RFM_FEATURES
                    ]
                ).alias("mean"),
                F.count("*").alias("points"),
                F.max("distance").alias("reach"),
                F.max_by(F.array(*RFM_FEATURES), "distance").alias("farthest"),
            )
            .take(num_segments)
        )
        max_shift = max(
            np.linalg.norm(np.subtract(cluster.mean, centroids[cluster.segment]))
            for cluster in clusters
        )
        splittable = (
            [cluster for cluster in clusters if cluster.points > 1]
            if len(clusters) < num_segments
            else []
        )
        if not splittable and max_shift <= CONVERGENCE_TOLERANCE:
            return [centroids[cluster.segment] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters]
        if splittable:
            centroids.append(
                max(splittable, key=lambda cluster: cluster.reach).farthest
            )
