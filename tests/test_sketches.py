"""Tests that approximate aggregates stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from billwright.operators import sketches
from billwright.schemas import ANOMALY_FEATURES
from tests.support import assert_same_rows

QUERIES = (
    "approx_active_resources",
    "approx_scaler_statistics",
    "approx_utilisation_percentiles",
)
parametrize_estates = pytest.mark.parametrize(
    "estate", ["sample", "awkward", "empty"], indirect=True
)


def assert_within_rank_error(estimate, values, quantile, error):
    sorted_values = np.sort(values)
    min_rank = math.floor((quantile - error) * len(values))
    max_rank = math.ceil((quantile + error) * len(values))
    lower_bound, upper_bound = sorted_values.take([min_rank - 1, max_rank], mode="clip")
    assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12


def test_high_cardinality_estimate_ignores_duplicates_and_partitioning(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "string(id) AS resource_id", "'acme' AS company", "DATE '2024-01-01' AS date"
    )
    baseline, with_duplicates = (
        sketches.approx_active_resources(input_df).drop("row_count")
        for input_df in (df, df.union(df).repartition(5))
    )
    assert baseline.first().approx_resources == pytest.approx(50_000, rel=0.03)
    assert_same_rows(baseline, with_duplicates)
