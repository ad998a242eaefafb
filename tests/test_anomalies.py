"""Tests for the anomaly models, using invariants and a recursive reference isolation forest."""

import hashlib
import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import col, lit, md5, when

from billwright import schemas
from billwright.cluster.session import run_concurrently
from billwright.operators.anomaly import forest, model, profiles, trees
from billwright.operators.anomaly.scaling import Scaler
from billwright.plans import datasets, stages
from tests.support import assert_same_rows, make_dataframe, values

FEATURES = list(schemas.ANOMALY_FEATURES)


def average_path_length(n_samples):
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def compute_reference_forest_scores(train, points):
    """Compute raw scores with an isolation forest independent of the library's code and RNG."""
    rng = random.Random(1)
    sample_size = min(256, len(train))
    path_lengths = np.zeros(len(points))

    def traverse(samples, point_indices, depth):
        varying_features = np.flatnonzero(np.ptp(samples, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[point_indices] += depth + average_path_length(len(samples))
            return
        feature = rng.choice(varying_features.tolist())
        threshold = rng.uniform(samples[:, feature].min(), samples[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[point_indices, feature], threshold)
            traverse(
                samples[compare(samples[:, feature], threshold)],
                point_indices[mask],
                depth + 1,
            )

    for _ in range(200):
        traverse(
            train[rng.sample(range(len(train)), sample_size)], np.arange(len(points)), 0
        )
    return -(2 ** (-path_lengths / 200 / average_path_length(sample_size)))


def compute_scores_from_nodes(nodes, points):
    """Compute raw scores for the points by traversing each tree in a node table."""
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes.itertuples()}
    path_lengths = np.zeros(len(points))

    def traverse(node, point_indices):
        if node.feature is None:
            path_lengths[point_indices] += node.depth + average_path_length(
                node.n_samples
            )
            return
        right_mask = (
            points[point_indices, FEATURES.index(node.feature)] > node.threshold
        )
        traverse(
            nodes_by_id[node.tree_id, 2 * node.node_id], point_indices[~right_mask]
        )
        traverse(
            nodes_by_id[node.tree_id, 2 * node.node_id + 1], point_indices[right_mask]
        )

    for tree_id in range(200):
        traverse(nodes_by_id[tree_id, 1], np.arange(len(points)))
    return -(
        2 ** (-path_lengths / 200 / average_path_length(nodes_by_id[0, 1].n_samples))
    )


def scale(vectors, train_vectors):
    q1, median, q3 = (train_vectors[FEATURES].quantile(q) for q in (0.25, 0.5, 0.75))
    iqr = (q3 - q1).mask(q3 - q1 < 1e-12, 1)
    return ((vectors[FEATURES] - median) / iqr).round(6).fillna(0).to_numpy()


def rank_correlation(left, right):
    return np.corrcoef(pd.Series(left).rank(), pd.Series(right).rank())[0, 1]


def make_resource_vectors(spark, points, **columns):
    rows = [
        {"resource_id": f"res-{n}", **dict(zip(FEATURES, point))} | columns
        for n, point in enumerate(np.asarray(points, dtype=float).tolist())
    ]
    return make_dataframe(spark, rows, schemas.RESOURCE_VECTORS)


def compute_window_means(features, group_keys):
    daily = features.assign(
        cpu_7d_avg=features.cpu_utilisation, mem_7d_avg=features.memory_utilisation
    )
    windows = daily.groupby(group_keys)
    means = windows[FEATURES].mean()
    return means.assign(
        window_rows=windows.size(), total_30d_cost=windows.cost_usd.sum()
    )


def assert_scored_by_current_model(runner, actual, windows):
    current_vectors = runner["detect_anomalies"]
    nodes = runner["anomaly_forest_fit"]
    actual = actual.set_index(["resource_id", "as_of"]).sort_index()
    assert actual.index.equals(windows.index)
    assert actual.window_rows.tolist() == windows.window_rows.tolist()
    np.testing.assert_allclose(actual.total_30d_cost, windows.total_30d_cost)
    train_scores, raw_scores = (
        compute_scores_from_nodes(nodes, scale(pdf, current_vectors))
        for pdf in (current_vectors, windows)
    )
    expected = (raw_scores - train_scores.max()) / (
        train_scores.min() - train_scores.max() + 1e-9
    )
    np.testing.assert_allclose(actual.anomaly_score, expected, atol=5.1e-5)


def assert_cluster_quality(assignments, vectors, n_clusters=6):
    assignments = assignments.set_index("resource_id").sort_index()
    vectors = vectors.set_index("resource_id").sort_index()
    points = (
        vectors[list(profiles.PROFILE_FEATURES)] / profiles.PROFILE_FEATURES
    ).dropna()
    assert assignments.index.equals(vectors.index)
    assignments = assignments.dropna(subset="cluster_id")
    assert assignments.index.equals(points.index)
    assert assignments.cluster_id.unique().tolist() == list(range(n_clusters))

    def compute_centroid_distances(labels):
        centroids = points.groupby(labels).mean().to_numpy()
        return np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

    cluster_ids = assignments.cluster_id.to_numpy(int)
    distances = compute_centroid_distances(cluster_ids)
    np.testing.assert_allclose(
        assignments.distance, distances[range(len(cluster_ids)), cluster_ids], atol=1e-8
    )
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.99
    for seed in range(20):
        initial_centroids = (
            points.drop_duplicates().sample(n_clusters, random_state=seed).to_numpy()
        )
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - initial_centroids, axis=2
        )
        for _ in range(15):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        assert (assignments.distance**2).sum() <= 1.1 * (
            distances.min(axis=1) ** 2
        ).sum() + 1e-12


def test_clustering_handles_many_duplicate_points(spark):
    points = np.random.default_rng(0).random((6_000, 10)) ** 4
    vectors = make_resource_vectors(spark, np.vstack([points, np.zeros((3_000, 10))]))
    assignments, centroids = profiles.usage_profiles(vectors)
    assert_cluster_quality(assignments.toPandas(), vectors.toPandas())
    assert values(centroids, "cluster_id") == list(range(6))


def cost_over_planted(spark, path, seed):
    """Return the ratio of fitted to ground-truth cost for five tight clusters and eight outliers."""
    rng = np.random.default_rng(seed)
    labels = np.append(rng.integers(5, size=100_000), [5] * 8)
    centroids = np.vstack([rng.uniform(0, 0.42, (5, 7)), np.full(7, 0.97)])
    points = pd.DataFrame(
        rng.normal(centroids[labels], 0.002), columns=profiles.PROFILE_FEATURES
    )
    ground_truth_cost = (
        np.square(points - points.groupby(labels).transform("mean")).to_numpy().sum()
    )
    vectors = (points * profiles.PROFILE_FEATURES).assign(waste_label="normal")
    vectors.assign(resource_id=points.index.astype(str)).to_parquet(path)
    assignments, _ = profiles.usage_profiles(
        spark.read.parquet(str(path)).repartition(1 + seed)
    )
    return (
        assignments.selectExpr("sum(distance * distance)").first()[0]
        / ground_truth_cost
    )


def test_small_outlier_group_in_large_dataset_gets_own_cluster(spark, tmp_path):
    trials = (
        partial(cost_over_planted, spark, tmp_path / str(seed), seed)
        for seed in range(10)
    )
    assert max(run_concurrently(spark, *trials)) <= 1.01


def test_empty_cluster_is_reseeded_and_non_convergence_raises(spark, monkeypatch):
    rows = [(f"res-{n}", [float(n)] * 7) for n in (0, 1, 10, 11, 30)]
    points = spark.createDataFrame(
        rows, "resource_id string, point array<double>"
    ).coalesce(1)
    initial_centroids = [[0.0] * 7, [10.0] * 7, [999.0] * 7]
    assert [
        centroid[0]
        for _, centroid in profiles._refine_centroids(points, initial_centroids)[1]
    ] == [0.5, 10.5, 30]
    monkeypatch.setattr(profiles, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        profiles._refine_centroids(points, initial_centroids)


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    vectors = make_resource_vectors(spark, np.repeat(np.eye(10)[:2], 5, axis=0))
    assert_cluster_quality(
        profiles.usage_profiles(vectors)[0].toPandas(), vectors.toPandas(), 2
    )


def test_classifier_is_saved_and_ignores_held_out_labels(spark, warehouse):
    vectors = make_resource_vectors(spark, np.random.default_rng(0).random((300, 10)))
    true_label = when(col("idle_ratio") > 0.5, "idle_storage").otherwise("dev_env_leak")
    stages.propose_labels(vectors.withColumn("waste_label", true_label), warehouse)
    baseline = warehouse[datasets.LABEL_PROPOSALS].read()
    report = warehouse[datasets.LABEL_ACCURACY].read().collect()
    assert len(report) == 2 and all(row.accuracy > 0.9 for row in report)
    assert RandomForestClassificationModel.load(report[0].model_path).numFeatures == 10

    corrupted_label = when(md5("resource_id") < "3", "normal").otherwise(true_label)
    stages.propose_labels(
        vectors.withColumn("waste_label", corrupted_label).repartition(5), warehouse
    )
    predictions = warehouse[datasets.LABEL_PROPOSALS].read()
    assert_same_rows(
        predictions.drop("waste_label"), baseline.drop("waste_label"), tolerance=0
    )


def test_injected_outlier_ranks_first_after_repartitioning_and_reloading(
    spark, warehouse
):
    points = np.random.default_rng(0).normal(size=(3_000, 10))
    points[0], points[1] = 9, points[2]
    vectors = make_resource_vectors(spark, points)
    scores, fitted_model = model.detect_anomalies(vectors)
    scores_by_id = dict(values(scores, "resource_id", "anomaly_score"))
    assert scores_by_id["res-0"] == 1 and scores_by_id["res-1"] == scores_by_id["res-2"]

    assert model.fit_model(vectors.repartition(7)).nodes.equals(fitted_model.nodes)
    warehouse[datasets.ANOMALY_MODEL].replace(fitted_model.to_frame(spark))
    subset_filter = col("idle_ratio") > 1
    reloaded_scores = stages.load_anomaly_model(warehouse).score(
        vectors.where(subset_filter)
    )
    assert_same_rows(reloaded_scores, scores.where(subset_filter), tolerance=0)


@pytest.mark.parametrize("resources", [1, 4])
def test_identical_resources_all_score_zero(spark, resources):
    vectors = make_resource_vectors(spark, np.ones((resources, 10)), waste_score=None)
    scores, _ = model.detect_anomalies(vectors)
    assert values(scores, "anomaly_score", "is_anomaly") == [(0.0, 0)] * resources


def test_anomaly_flag_uses_rounded_normalised_score(spark):
    raw_scores = make_dataframe(
        spark,
        [{"raw_score": s} for s in (-0.4, -0.499999, -0.6)],
        {"raw_score": "double"},
    )
    flagged = model.flag_anomalies(raw_scores, lit(-0.6), lit(-0.4))
    assert repr(values(flagged)) == "[(0.0, 0), (0.5, 1), (1.0, 1)]"


def test_scaler_interpolates_quartiles_and_handles_zero_iqr(spark):
    vectors = make_resource_vectors(
        spark, [[value] + [7] * 9 for value in (1, 2, 3, 10)]
    )
    statistics = Scaler.fit(vectors).statistics
    assert statistics["cpu_7d_avg"] == (2.5, 3.0) and statistics["idle_ratio"] == (
        7.0,
        1.0,
    )


def test_splits_are_uniform_over_non_constant_features_and_their_ranges():
    points = np.array([[0.0, 5, 0], [1, 5, 10]])
    random_draws = np.random.default_rng(0).random((4_000, 2, 2))
    fitted_trees = trees.Trees.grow(points, np.tile([0, 1], (4_000, 1)), random_draws)
    feature = fitted_trees.feature[:, 1]
    threshold = fitted_trees.threshold[:, 1]
    assert np.bincount(feature) / 4_000 == pytest.approx([0.5, 0, 0.5], abs=0.03)
    assert np.quantile(threshold[feature == 2], [0.1, 0.5, 0.9]) == pytest.approx(
        [1, 5, 9], abs=0.3
    )


def test_split_separates_adjacent_doubles():
    points = np.array([[1.0], [np.nextafter(1, 2)]])
    fitted_trees = trees.Trees.grow(
        points, np.array([[0, 1]]), np.full((1, 2, 2), 0.999)
    )
    assert fitted_trees.size.tolist() == [[0, 2, 1, 1]]
