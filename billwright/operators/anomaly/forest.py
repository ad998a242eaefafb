"""Isolation forests as Spark jobs: one for the whole fleet, or one for each company.

Each tree trains on the resources with the smallest sample keys (bottom-k sampling). A sample key is
a hash of the resource and the tree, so samples don't depend on partitioning or retries, and Spark
can filter down to a few sample candidates before the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from billwright.cluster.partitioning import repartition_by_hash
from billwright.operators.anomaly.trees import LEAF, Trees
from billwright.operators.skew import get_max_group_rows
from billwright.schemas import ANOMALY_FEATURES, FOREST_NODES, to_ddl

_SAMPLE_KEY_MODULUS = 2**31 - 1
_TREES_PER_TASK = 25


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters and random seed."""

    trees: int = 200
    sample_size: int = 256
    seed: int = 42


def fit_forest(
    points: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest on ``resource_id`` and ``point`` (a feature array); return one row per node."""

    def fit_tree_batch(candidates: pd.DataFrame) -> pd.DataFrame:
        first_id = candidates["first_tree"].iat[0]
        tree_ids = np.arange(first_id, min(first_id + _TREES_PER_TASK, settings.trees))
        return trees_to_nodes(_grow_trees(candidates, tree_ids, settings), tree_ids)

    first_tree = col("first_tree")
    batch_tree_ids = sequence(first_tree, first_tree + (_TREES_PER_TASK - 1))
    candidates = (
        points.select("point", *_sample_key_hashes(settings))
        .withColumn(
            "first_tree", explode(lit(list(range(0, settings.trees, _TREES_PER_TASK))))
        )
        .where(_is_sample_candidate(batch_tree_ids, lit(points.count()), settings))
    )
    batches = repartition_by_hash(candidates, "first_tree").groupBy("first_tree")
    return batches.applyInPandas(fit_tree_batch, to_ddl(FOREST_NODES))


def score_within_groups(
    points: DataFrame, key: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Replace ``point`` with its ``raw_score`` from a forest trained only on its group.

    ``peers`` holds the size of each row's group. Large groups are split into shards, and the
    group's sample candidates are replicated to every shard so that each fits the same forest.
    """
    passthrough_schema = points.drop("point").schema

    def fit_and_score(rows: pd.DataFrame) -> pd.DataFrame:
        trees = _grow_trees(rows, np.arange(settings.trees), settings)
        shard_rows = rows[rows["shard"] == rows["home"]]
        return shard_rows[passthrough_schema.names].assign(
            raw_score=trees.raw_scores(to_feature_matrix(shard_rows["point"]))
        )

    num_shards = ceil(col("peers") / get_max_group_rows(points.sparkSession))
    is_candidate = _is_sample_candidate(
        sequence(lit(0), lit(settings.trees - 1)), col("peers"), settings
    )
    target_shards = when(
        (num_shards > 1) & is_candidate, sequence(lit(0), num_shards - 1)
    )
    sharded = (
        points.select("*", *_sample_key_hashes(settings))
        .withColumn("home", pmod(xxhash64("resource_id"), num_shards))
        .withColumn("shard", explode(target_shards.otherwise(array("home"))))
    )
    groups = repartition_by_hash(sharded, key, "shard").groupBy(key, "shard")
    return groups.applyInPandas(
        fit_and_score, f"{passthrough_schema.toDDL()}, raw_score double"
    )


def trees_to_nodes(trees: Trees, tree_ids: np.ndarray) -> pd.DataFrame:
    """Convert trees to a table with one row per node."""
    tree, node = np.nonzero(trees.size)
    feature = pd.Series(trees.feature[tree, node]).map(
        dict(enumerate(ANOMALY_FEATURES))
    )
    return pd.DataFrame(
        {
            "tree_id": tree_ids[tree],
            "node_id": node,
            "depth": np.log2(node).astype(int),
            "feature": feature.astype(object),
            "threshold": trees.threshold[tree, node],
            "n_samples": trees.size[tree, node],
        }
    )


def nodes_to_trees(nodes: pd.DataFrame) -> Trees:
    """Rebuild the trees from a node table."""
    trees = Trees.bare(int(nodes["tree_id"].max()) + 1, int(nodes["n_samples"].max()))
    node_index = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
    feature_indices = {name: index for index, name in enumerate(ANOMALY_FEATURES)}
    trees.feature[node_index] = nodes["feature"].map(feature_indices).fillna(LEAF)
    trees.threshold[node_index] = nodes["threshold"]
    trees.size[node_index] = nodes["n_samples"]
    return trees


def to_feature_matrix(points: pd.Series) -> np.ndarray:
    """Convert a column of feature arrays to a matrix with one row per resource."""
    return np.array(points.tolist(), dtype=float).reshape(
        len(points), len(ANOMALY_FEATURES)
    )


def _sample_key_hashes(settings: ForestSettings) -> list[Column]:
    return [
        pmod(
            xxhash64("resource_id", lit(settings.seed), lit(name)), _SAMPLE_KEY_MODULUS
        ).alias(name)
        for name in ("ticket_base", "ticket_step")
    ]


def _compute_sample_key(base, step, tree_id):
    """Compute a resource's sample key in Spark or NumPy, pairwise independent across trees."""
    return (
        base + (tree_id * tree_id * tree_id % _SAMPLE_KEY_MODULUS) * step
    ) % _SAMPLE_KEY_MODULUS


def _is_sample_candidate(
    tree_ids: Column, population_size: Column, settings: ForestSettings
) -> Column:
    """Return whether a resource could be sampled for any of the given trees.

    On average, at least twice the sample size passes the key threshold. The probability that
    fewer than a full sample pass is below 1e-30.
    """
    max_key = try_divide(
        lit(_SAMPLE_KEY_MODULUS * max(2 * settings.sample_size, 512)), population_size
    )
    base = col("ticket_base")
    step = col("ticket_step")
    return exists(
        tree_ids,
        lambda tree_id: _compute_sample_key(base, step, tree_id.cast("bigint"))
        <= max_key,
    )


def _grow_trees(
    candidates: pd.DataFrame, tree_ids: np.ndarray, settings: ForestSettings
) -> Trees:
    base = candidates["ticket_base"].to_numpy()
    step = candidates["ticket_step"].to_numpy()
    sample_size = min(settings.sample_size, len(candidates))
    samples = [
        np.argpartition(
            _compute_sample_key(base, step, tree_id) * _SAMPLE_KEY_MODULUS + step,
            sample_size - 1,
        )[:sample_size]
        for tree_id in tree_ids.tolist()
    ]
    random_draws = np.random.default_rng(settings.seed).random(
        (settings.trees, 2 * sample_size, 2)
    )
    return Trees.grow(
        to_feature_matrix(candidates["point"]),
        np.array(samples),
        random_draws[tree_ids],
    )
