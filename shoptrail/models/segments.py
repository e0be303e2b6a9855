"""K-means segmentation of clients by browsing and purchase behaviour.

Clients with identical counts are collapsed into one weighted point, so each iteration scans few rows. Spark ML's
k-means ignores weights during initialization and would place centroids on rare outliers. This module therefore
implements k-means++ over all weighted points, with several restarts sharing each pass over the data.
"""

import json
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    posexplode,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.operators.sessions import activity_measures, sessionize
from shoptrail.sources.scratch import materialize

COUNT_FEATURES = ("sessions", "page_views", "add_to_carts", "purchases")

NUM_RESTARTS = 16
CONVERGENCE_TOLERANCE = 1e-3


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _scaled_log_features(client_counts: DataFrame) -> list[Column]:
    """Return the log counts scaled to unit variance. Centring is skipped because it does not affect distances."""
    stddevs = client_counts.agg(
        *(stddev_pop(log1p(name)) for name in COUNT_FEATURES)
    ).first()
    return [
        log1p(name) / (stddev if stddev and stddev > 1e-9 else 1.0)
        for name, stddev in zip(COUNT_FEATURES, stddevs)
    ]


def _nearest_centroid(centroids: Column) -> Column:
    """Return the squared `distance` and `segment` of the centroid nearest to `point`, or null if there are none."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        return struct(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
                "distance"
            ),
            index.alias("segment"),
        )

    return array_min(transform(centroids, distance_with_index))


def _assign_clusters(points: DataFrame, centroids_by_run: list[list]) -> DataFrame:
    """Return one row per point and `run`, with that run's `nearest` centroid."""
    centroid_arrays = from_json(
        lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )
    points_per_run = points.select(
        "*", posexplode(centroid_arrays).alias("run", "centres")
    )
    return points_per_run.withColumn("nearest", _nearest_centroid(col("centres")))


def _seed_missing_centroids(
    points: DataFrame, centroids_by_run: list[list], k: int
) -> list[list]:
    """Sample centroids until every run has `k`, weighting each point by its count times its squared distance."""
    while min(map(len, centroids_by_run)) < k:
        uniform = (
            pmod(xxhash64("run", size("centres"), *COUNT_FEATURES), lit(2**50)) + 0.5
        ) / 2**50
        sampling_key = try_divide(
            -log(uniform), col("count") * coalesce("nearest.distance", lit(1.0))
        )
        sampled = dict(
            _assign_clusters(points, centroids_by_run)
            .groupBy("run")
            .agg(min_by("point", sampling_key))
            .collect()
        )
        centroids_by_run = [
            [*centroids, sampled[run]][:k]
            for run, centroids in enumerate(centroids_by_run)
        ]
    return centroids_by_run


def _fit_kmeans(points: DataFrame, k: int) -> list:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters, and return the centroids.

    Every third iteration, the half of the runs with the highest cost is pruned.
    """
    centroids_by_run = [[]] * NUM_RESTARTS
    for iteration in count(1):
        centroids_by_run = _seed_missing_centroids(points, centroids_by_run, k)
        mean = array(
            *(_weighted_mean(col("point")[axis]) for axis in range(len(COUNT_FEATURES)))
        )
        inertia = F.sum(col("count") * col("nearest.distance"))
        clusters = sorted(
            _assign_clusters(points, centroids_by_run)
            .groupBy("run", "nearest.segment")
            .agg(mean, inertia)
            .collect()
        )
        means = [
            [centroid for cluster_run, _, centroid, _ in clusters if cluster_run == run]
            for run in range(len(centroids_by_run))
        ]
        if (
            len(centroids_by_run) == 1
            and len(means[0]) == k
            and np.abs(np.subtract(means, centroids_by_run)).max()
            < CONVERGENCE_TOLERANCE
        ):
            return sorted(centroids_by_run[0], key=sum)
        costs = np.bincount(
            [cluster[0] for cluster in clusters], [cluster[3] for cluster in clusters]
        )
        num_runs_to_keep = (
            (len(centroids_by_run) + 1) // 2
            if iteration % 3 == 0
            else len(centroids_by_run)
        )
        centroids_by_run = [
            means[run]
            for run in np.argsort(costs.astype(np.float32), kind="stable")[
                :num_runs_to_keep
            ]
        ]


def client_segments(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each client's `COUNT_FEATURES` and `segment`. Segments are numbered from least to most active."""
    client_counts = materialize(
        sessionize(events, activity_measures())
        .groupBy(CLIENT_COLUMN)
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(name).alias(name) for name in COUNT_FEATURES[1:])
        ),
        "client-counts",
    )
    feature_vector = array(*_scaled_log_features(client_counts))
    points = materialize(
        client_counts.groupBy(*COUNT_FEATURES)
        .count()
        .withColumn("point", feature_vector),
        "client-points",
    )
    k = min(num_segments, points.count())
    centroids = _fit_kmeans(points, k) if k else []
    return _assign_clusters(
        client_counts.withColumn("point", feature_vector), [centroids]
    ).select(*client_counts.columns, "nearest.segment")
