"""Tests for the shared Spark job utilities."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from billwright.llm.jobs.components import connected_components
from billwright.llm.jobs.keys import salted_join
from billwright.llm.jobs.steps import result_only, materialise_step
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("task_links", [10_000, 250])
def test_connected_components_of_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(0)
    edges = [(n + 1, n) for n in range(300)] + [(1500, n) for n in range(1000, 1300)]
    edges += [(-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(200)]
    result_df = connected_components(
        spark.createDataFrame(edges, "id long, root long"), task_links
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.items())


def test_salted_join_spreads_hot_key_across_tasks(strained_spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_df = strained_spark.range(60_000).withColumn("key", key)
    counts_df = materialise_step(skewed_df.groupBy("key").agg(count("*").alias("size")))
    joined = salted_join(skewed_df, counts_df, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    joined = joined.toPandas()
    hot_rows = joined[joined.key == -1]
    assert sorted(joined.id) == list(range(60_000)) and set(hot_rows["size"]) == {
        20_000
    }
    assert hot_rows.task.value_counts(normalize=True).max() < 0.6


def test_result_only_removes_intermediate_files_and_preserves_config(spark):
    intermediate_files = []
    original_conf = spark.conf.getAll

    @result_only
    def job(df):
        step_df = materialise_step(df)
        intermediate_files.extend(step_df.inputFiles())
        return step_df.where("id > 6")

    assert job(spark.range(10)).count() == 3
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )
    assert spark.conf.getAll == original_conf
