"""Usage profiles: unsupervised k-means clustering of resource behaviour.

Lloyd's algorithm is sensitive to initialisation, so this uses k-means|| (Bahmani et al., VLDB
2012). Several passes over all points sample candidates, weighted by squared distance from earlier
ones, so a small, distant cluster almost certainly gets one. Points are then aggregated into the
Voronoi cell of their nearest candidate, and many initialisations are compared by their cost on
those cells. Unlike MLlib's k-means, the result doesn't depend on partitioning, and no cluster is
left empty.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    desc,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from billwright.cluster.scratch import materialise
from billwright.functions import exact
from billwright.operators.features import SHORT_FRAME_ROWS
from billwright.operators.filters import drop_null_rows
from billwright.schemas import columns_of_type

# The features that make up a profile, each with its largest possible value.
PROFILE_FEATURES = {
    "cpu_7d_avg": 100,
    "mem_7d_avg": 100,
    "zero_req_7d_sum": SHORT_FRAME_ROWS,
    "idle_ratio": 1,
    "zombie_signal": 1,
    "overprov_signal": 1,
    "reservation_gap": 1,
}

PROFILE_MEANS_SCHEMA = {
    "cluster_id": "int",
    **columns_of_type("double", *PROFILE_FEATURES),
}

_DRAWS, _CANDIDATES_PER_CLUSTER = 5, 8
_NUM_INITIALISATIONS = 64
_MAX_PASSES = 100
# Refinement stops once an iteration reassigns at most this fraction of the resources.
_CONVERGENCE_TOLERANCE = 0.002

Centroids = list[list[float]]


def usage_profiles(
    vectors: DataFrame, num_clusters: int = 6, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Return each resource's ``cluster_id`` and ``distance`` to its cluster mean, and the means.

    Clusters are numbered in order of their smallest resource id. Resources with a missing feature
    are excluded from clustering and get nulls.
    """
    coordinates = array(
        *(col(name) / max_value for name, max_value in PROFILE_FEATURES.items())
    )
    point = when(~exists(coordinates, isnull), coordinates)
    resources = materialise(
        vectors.select("resource_id", "waste_label", point.alias("point"))
    )
    points = drop_null_rows(resources, "point")

    centroids = _select_initial_centroids(points, num_clusters, seed)
    centroids, means = _refine_centroids(points, centroids) if centroids else ([], [])
    centroid_order = lit([index for index, _ in means]).cast("array<int>")
    cluster_id = (
        array_position(centroid_order, _nearest_centroid_index(centroids)).cast("int")
        - 1
    )
    cluster_means = lit([mean for _, mean in means]).cast("array<array<double>>")
    assignments_df = (
        resources.withColumn("cluster_id", when(isnotnull("point"), cluster_id))
        .withColumn(
            "distance", sqrt(_squared_distance(get(cluster_means, "cluster_id")))
        )
        .drop("point")
    )
    means_df = vectors.sparkSession.tvf.posexplode(cluster_means).select(
        col("pos").alias("cluster_id"),
        *(get("col", axis).alias(name) for axis, name in enumerate(PROFILE_FEATURES)),
    )
    return assignments_df, means_df


def _select_initial_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> Centroids:
    """Return the lowest-cost centroids from many k-means runs on the candidates' cells.

    The cost over all points is that of their cell means plus a constant, so comparing runs on the
    cells accounts for every point.
    """
    point_counts = materialise(points.groupBy("point").count())
    candidates: Centroids = []
    for draw in range(_DRAWS):
        weight = col("count") * (
            _nearest_centroid_with_distance(candidates)["squared"] if candidates else 1
        )
        uniform = (pmod(xxhash64("point", lit(seed), lit(draw)), 2**53) + 1) / 2**53
        priorities = point_counts.select((weight / uniform).alias("priority"), "point")
        sampled = priorities.orderBy(desc("priority"), "point").take(
            _CANDIDATES_PER_CLUSTER * num_clusters
        )
        candidates += [point for priority, point in sampled if priority > 0]
        if not candidates:
            return []
    cells = points.groupBy(
        _nearest_centroid_with_distance(candidates)["centre"].alias("cell")
    )
    _, sizes, means = map(
        np.array, zip(*sorted(cells.agg(count("*"), _mean_vector()).collect()))
    )
    rng = np.random.default_rng(seed)
    runs = (
        _fit_kmeans(means, sizes, num_clusters, rng)
        for _ in range(_NUM_INITIALISATIONS)
    )
    return min(runs, key=lambda run: run[1])[0].tolist()


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * np.square(points[:, None] - centroids).sum(
            axis=2
        ).min(axis=1)
    for _ in range(_MAX_PASSES):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        member_weights = (
            distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        if not member_weights.any(axis=1).all():
            return centroids, np.inf
        previous = centroids
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return centroids, float(weights @ distances.min(axis=1))


def _refine_centroids(
    points: DataFrame, centroids: Centroids
) -> tuple[Centroids, list[tuple[int, list[float]]]]:
    """Run Lloyd's algorithm and return the final centroids and (centroid index, mean) pairs.

    The pairs are ordered by each cluster's smallest resource id. The centroid of an empty cluster
    is reinitialised at the point farthest from the remaining centroids.
    """
    previous, num_clusters = None, len(centroids)
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            lit(True)
            if previous is None
            else _nearest_centroid_index(previous) != col("centre")
        )
        clusters = (
            points.withColumn("centre", _nearest_centroid_index(centroids))
            .groupBy("centre")
            .agg(
                F.min("resource_id").alias("first_id"),
                _mean_vector().alias("mean"),
                count("*").alias("members"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        means = [
            (cluster.centre, cluster.mean)
            for cluster in sorted(clusters, key=lambda c: c.first_id)
        ]
        if len(clusters) < len(centroids):
            centroids = [centroids[index] for index, _ in sorted(means)]
            distance_and_point = struct(
                _nearest_centroid_with_distance(centroids)["squared"].alias("squared"),
                "point",
            )
            sq_distance, farthest = (
                points.select(distance_and_point.alias("away"))
                .agg(F.max("away"))
                .first()[0]
            )
            previous, centroids = None, centroids + [farthest] * (sq_distance > 0) * (
                num_clusters - len(centroids)
            )
        elif sum(c.moved for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.members for c in clusters
        ):
            return centroids, means
        else:
            previous, centroids = centroids, [mean for _, mean in sorted(means)]
    raise RuntimeError(f"The usage profiles did not settle in {_MAX_PASSES} passes")


def _mean_vector() -> Column:
    return array(
        *(exact.mean(f"point[{axis}]") for axis in range(len(PROFILE_FEATURES)))
    )


def _nearest_centroid_with_distance(centroids: Centroids) -> Column:
    """Return the index (``centre``) and ``squared`` distance of the centroid nearest to ``point``.

    Uses a vectorised UDF to handle hundreds of centroids.
    """
    centroids_by_axis = np.array(centroids).T

    @pandas_udf("centre int, squared double")
    def find_nearest(points: pd.Series) -> pd.DataFrame:
        sq_distances = sum(
            map(
                np.square, map(np.subtract.outer, np.stack(points).T, centroids_by_axis)
            )
        )
        return pd.DataFrame(
            {"centre": sq_distances.argmin(axis=1), "squared": sq_distances.min(axis=1)}
        )

    return find_nearest("point")


def _nearest_centroid_index(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to ``point``."""
    distances = transform(
        lit(centroids).cast("array<array<double>>"), _squared_distance
    )
    return array_position(distances, array_min(distances)).cast("int") - 1


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("point", centre, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
