"""Tests that skewed keys are distributed across tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, input_file_name, spark_partition_id

from billwright.cluster.partitioning import sort_with_skew_handling
from billwright.operators import skew
from billwright.operators.catalogue import generate_resource_keys
from billwright.operators.percentiles import compute_exact_percentiles
from tests.support import make_dataframe, values


def test_only_keys_above_row_threshold_are_skewed(strained_spark):
    df = strained_spark.range(81).selectExpr("id < 41 AS key")
    non_skewed_df, skewed_df = skew.split_skewed_keys(df, ["key"])
    assert (non_skewed_df.count(), skewed_df.count()) == (40, 41)
    assert skew.split_skewed_keys(non_skewed_df, ["key"])[1] is None


def test_sort_distributes_duplicate_rows_across_partitions(strained_spark):
    duplicates_df = strained_spark.range(12_000, numPartitions=12).selectExpr(
        "id DIV 11900 AS key"
    )
    partition_ids = sort_with_skew_handling(duplicates_df, ["key"]).select(
        spark_partition_id().alias("task")
    )
    assert np.bincount(values(partition_ids, "task")).max() <= 5_000


def test_duplicate_rows_get_unique_positions_across_tasks(strained_spark):
    duplicates_df = strained_spark.range(8_000, numPartitions=1).selectExpr(
        "id DIV 8000 AS key"
    )
    indexed_df = skew.add_global_position(duplicates_df, ["key"])
    assert sorted(values(indexed_df, "position")) == list(range(8_000))
    assert max(values(indexed_df.groupBy(input_file_name()).count(), "count")) < 4_000


def test_blocks_have_bounded_size_and_overlap_preceding_rows(strained_spark):
    blocks = skew.split_into_overlapping_blocks(
        strained_spark.range(99, -1, -1), ["id"], overlap=3
    )
    block_stats = blocks.groupBy("block", "is_overlap").agg(
        F.min("id"), F.max("id"), count("*")
    )
    assert sorted(values(block_stats)) == [
        (0, False, 0, 39, 40),
        (1, False, 40, 79, 40),
        (1, True, 37, 39, 3),
        (2, False, 80, 99, 20),
        (2, True, 77, 79, 3),
    ]


@pytest.mark.parametrize("method", ["linear", "inverted_cdf"])
def test_percentiles_match_numpy_for_skewed_and_non_skewed_keys(strained_spark, method):
    rng = np.random.default_rng(0)
    quantiles = [0.25, 0.5, 0.95]
    groups = {size: rng.integers(50, size=size) / 7 for size in (1, 20, 60, 501)}
    rows = [
        {"key": key, "x": x}
        for key, group in groups.items()
        for x in [*group.tolist(), None]
    ]
    df = make_dataframe(
        strained_spark, rows, {"key": "int", "x": "double", "nothing": "double"}
    )
    actual = compute_exact_percentiles(
        df, ["key"], ["x", "nothing"], quantiles, interpolate=method == "linear"
    )
    for key, percentiles, null_percentile in values(
        actual, "key", "x", get("nothing", 0)
    ):
        assert percentiles == pytest.approx(
            np.quantile(groups.pop(key), quantiles, method=method)
        )
        assert null_percentile is None
    assert not groups


def test_short_key_collisions_are_flagged_for_skewed_company(strained_spark):
    catalogue = strained_spark.range(100).selectExpr(
        "string(id) AS resource_id",
        "'acme' AS company",
        "date_from_unix_date(int(id)) AS created_at",
    )
    keys = generate_resource_keys(catalogue, digits=2).toPandas()
    assert keys.idx.tolist() == keys.resource_id.astype(int).tolist()
    assert keys.is_collision.equals(keys.resource_key.duplicated(keep=False))
    assert keys.is_collision.any()
