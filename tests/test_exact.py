"""Tests that sums, means and rounding match decimal arithmetic."""

import random
from fractions import Fraction

import numpy as np
from pyspark.sql.functions import col

from billwright.functions import exact
from tests.support import make_dataframe, values

NUMERIC_SCHEMA = {"group": "int", "x": "double"}


def test_sums_and_means_match_rational_arithmetic(spark):
    rng = random.Random(0)
    groups = [
        [Fraction(rng.randrange(-(10**9), 10**9), 10**decimals) for _ in range(size)]
        for decimals in (2, 4, 5, 10)
        for size in (1, 2, 4, 30)
        for _ in range(40)
    ]
    rows = [
        {"group": n, "x": float(x)} for n, group in enumerate(groups) for x in group
    ]
    results = (
        make_dataframe(spark, rows, NUMERIC_SCHEMA)
        .repartition(7)
        .groupBy("group")
        .agg(exact.rounded_sum("x"), exact.mean("x", 4), exact.mean("x", 2))
    )
    means = [sum(group) / len(group) for group in groups]
    assert sorted(values(results)) == [
        (
            n,
            float(round(sum(groups[n]), 4)),
            float(round(mean, 4)),
            float(round(mean, 2)),
        )
        for n, mean in enumerate(means)
    ]


def test_rounding_of_doubles_matches_numpy(spark):
    rounded = spark.range(20_000).select(
        exact.round_half_even(col("id") / 1e5, 4).alias("x")
    )
    assert values(rounded, "x") == np.round(np.arange(20_000) / 1e5, 4).tolist()


def test_nulls_are_skipped_and_huge_amounts_do_not_overflow(spark):
    cases = [[None], [0.1, 0.2, None], [1e30, 1e30], [float("inf"), 1.0]]
    rows = [{"group": n, "x": x} for n, case in enumerate(cases) for x in case]
    results = (
        make_dataframe(spark, rows, NUMERIC_SCHEMA)
        .groupBy("group")
        .agg(exact.exact_sum("x"), exact.mean("x"))
    )
    all_null, small, huge, infinite = (row[1:] for row in sorted(values(results)))
    assert (all_null, small, infinite) == (
        (0.0, None),
        (0.3, 0.15),
        (float("inf"),) * 2,
    )
    np.testing.assert_allclose(huge, [2e30, 1e30], rtol=1e-15)


def test_exceeds_mean_is_false_at_exact_threshold(spark):
    amounts = make_dataframe(
        spark, [{"x": x} for x in (3.5999, 3.6, 3.6001)], NUMERIC_SCHEMA
    )
    exceeds_threshold = exact.exceeds_mean("x", 1.2, "9.0", 3)
    assert 3.6 > 1.2 * (9.0 / 3)
    assert values(amounts.filter(exceeds_threshold), "x") == [3.6001]


def test_decimal_sum_is_exact_beyond_double_precision(spark):
    amounts = [4e12, *[0.0001] * 5_000, -4e12, None]
    for inputs, expected in (
        (amounts, 0.5),
        ([], 0.0),
        ([1.0, float("inf")], float("inf")),
    ):
        df = make_dataframe(spark, [{"x": x} for x in inputs], NUMERIC_SCHEMA).coalesce(
            1
        )
        assert values(df.agg(exact.decimal_sum("x"))) == [(expected,)]
