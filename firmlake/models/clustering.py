"""K-means segmentation of companies by capital and partner count.

MLlib initializes k-means from a sample that depends on partitioning, so its clusters vary between
runs. This module initializes centroids from a fixed-size histogram that is independent of row
order, then runs Lloyd's algorithm over all points in Spark.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.errors import FirmlakeError
from firmlake.operators.companies import build_company_facts
from firmlake.sources.register import read_silver
from firmlake.sources.scratch import materialize

_FEATURES = ("log_capital", "log_partners")
_CELLS_PER_AXIS = 128
_RESTARTS = 8
# Convergence tolerance, in standard deviations.
_TOLERANCE = 0.02


def cluster_companies(
    companies: DataFrame,
    partners: DataFrame,
    segments: int = 8,
    max_unexplained_variance: float = 0.3,
) -> DataFrame:
    """Return each company with positive capital, its two features and its zero-based ``segment``.

    Both features are scaled to unit variance. No cluster is empty if there are enough distinct
    points. Raises if the within-cluster share of the variance exceeds ``max_unexplained_variance``.
    """
    points = materialize(
        build_company_facts(companies, partners)
        .filter("capital > 0")
        .selectExpr(
            "cnpj", "ln(capital) AS log_capital", "ln(1 + qtde_socios) AS log_partners"
        )
    )
    feature_stats = points.select(
        [F.struct(F.min(name), F.max(name), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    if feature_stats[0][0] is None:
        return points.withColumn("segment", F.lit(0))
    bins = []
    scaled = points
    for axis, name, (low, high, stddev) in zip("xy", _FEATURES, feature_stats):
        # Round to nine significant digits, since the low-order bits depend on summation order.
        scale = float(f"{stddev:.9g}") if high > low else 1.0
        scaled = scaled.withColumn(axis, (F.col(name) - low) / scale)
        bins.append(
            F.floor((F.col(name) - low) / (high - low or 1.0) * _CELLS_PER_AXIS)
        )
    centroids, within_variance = _refine_centroids(
        scaled, _init_centroids(scaled, bins, segments)
    )
    total_variance = sum(high > low for low, high, _ in feature_stats)
    if within_variance > max_unexplained_variance * total_variance:
        raise FirmlakeError(
            f"{segments} segments leave {within_variance / total_variance:.0%} of the variance; use more"
        )
    return scaled.select(*points.columns, _nearest_centroid(centroids).alias("segment"))


def _init_centroids(points: DataFrame, bins: list[Column], count: int) -> np.ndarray:
    """Select up to ``count`` distinct data points near the histogram's best k-means centroids."""
    histogram = points.groupBy(bins).agg(
        F.min(F.struct("x", "y")).alias("point"), F.count("*").alias("weight")
    )
    weight_by_point = {tuple(row.point): row.weight for row in histogram.collect()}
    if len(weight_by_point) < count:
        for point in (
            points.select("x", "y").distinct().orderBy("x", "y").limit(count).collect()
        ):
            weight_by_point.setdefault(tuple(point), 1)
    samples = np.array(sorted(weight_by_point))
    if len(samples) <= count:
        return samples
    weights = np.array(
        [weight_by_point[tuple(sample)] for sample in samples], dtype=float
    )
    rng = np.random.default_rng(0)
    trials = [_weighted_k_means(samples, weights, count, rng) for _ in range(_RESTARTS)]
    best_centroids = min(
        trials,
        key=lambda centroids: weights
        @ _squared_distances(samples, centroids).min(axis=1),
    )
    selected_indices = []
    for distances in _squared_distances(samples, best_centroids).T:
        distances[selected_indices] = np.inf
        selected_indices.append(distances.argmin())
    return samples[sorted(selected_indices)]


def _weighted_k_means(
    samples: np.ndarray, mass: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = samples[[rng.choice(len(samples), p=mass / mass.sum())]]
    while len(centroids) < count:
        costs = mass * _squared_distances(samples, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, samples[rng.choice(len(samples), p=costs / costs.sum())]]
        )
    previous = np.inf
    while np.abs(centroids - previous).max() > _TOLERANCE / 100:
        previous = centroids.copy()
        labels = _squared_distances(samples, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            in_cluster = labels == cluster
            centroids[cluster] = np.average(
                samples[in_cluster], axis=0, weights=mass[in_cluster]
            )
    return centroids


def _squared_distances(samples: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((samples[:, None] - centroids[None]) ** 2).sum(axis=2)


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm to convergence and return the centroids and within-cluster variance.

    An empty cluster's centroid is moved to the point farthest from its nearest centroid. Both this
    and the regular update reduce the sum of squared distances, so the loop terminates.
    """
    while True:
        cluster_stats = points.groupBy(_nearest_centroid(centroids)).agg(
            F.avg("x"), F.avg("y"), F.var_pop("x") + F.var_pop("y"), F.count("*")
        )
        cluster_ids, x, y, variances, sizes = np.array(
            sorted(cluster_stats.collect())
        ).T
        if len(cluster_ids) < len(centroids):
            farthest_point = F.max(
                F.struct(F.array_min(_centroid_distances(centroids)), "x", "y")
            )
            empty_cluster = np.setdiff1d(np.arange(len(centroids)), cluster_ids)[0]
            centroids = centroids.copy()
            centroids[empty_cluster] = points.select(farthest_point).first()[0][1:]
            continue
        means = np.column_stack([x, y]).round(9)
        if np.abs(means - centroids).max() < _TOLERANCE:
            return centroids, float(np.average(variances, weights=sizes))
        centroids = means


def _centroid_distances(centroids: np.ndarray) -> Column:
    distance_exprs = [
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)"
        for x, y in centroids.tolist()
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight segments, as an alternative to the fixed target rule."""
    return cluster_companies(*read_silver(spark, data_dir))
