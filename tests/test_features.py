"""Tests for features and serving tables against hand-computed results."""

import pytest

from billwright.operators import marts
from billwright.operators.anomaly.vectors import build_current_vectors, resource_vectors
from billwright.operators.features import add_row_signals, build_features
from billwright.operators.quality import backfill_waste_score
from tests.support import assert_same_rows, bill, cleaned, values


def build_features_from_rows(spark, rows):
    return build_features(cleaned(spark, rows), ordered=True)


@pytest.mark.parametrize(
    ("signal", "inputs", "cases"),
    [
        (
            "cost_per_hour",
            "cost_usd usage_hours",
            {(10, 3): 3.333333, (10, 0): 0, (10, None): 0},
        ),
        (
            "idle_ratio",
            "cpu_utilisation usage_hours",
            {(25, 8): 0.75, (25, 0): 0, (None, 8): None},
        ),
        (
            "util_efficiency",
            "cpu_utilisation memory_utilisation",
            {(0, 0): 0.1, (20, 80): 32},
        ),
        (
            "reservation_gap",
            "is_reserved usage_hours",
            {(True, 9.99): 1, (True, 10): 0, (None, 1): 0},
        ),
        (
            "zombie_signal",
            "usage_hours cpu_utilisation",
            {(22, 4.99): 1, (21.99, 1): 0, (24, 5): 0},
        ),
        ("zero_request_flag", "get_requests", {(0,): 1, (1,): 0, (None,): 0}),
        ("weekend_cost", "date", {("2024-01-05",): 0, ("2024-01-06",): 10}),
        (
            "computed_score",
            "cpu_utilisation memory_utilisation usage_hours",
            {
                (0, 0, 20): 1,
                (0, 0, None): 0.75,
                (50, 50, 8): 0.2875,
                (50, None, 8): None,
            },
        ),
    ],
)
def test_row_level_signals(spark, signal, inputs, cases):
    billing = cleaned(
        spark, [bill(**dict(zip(inputs.split(), case))) for case in cases]
    )
    assert values(backfill_waste_score(add_row_signals(billing)), signal) == list(
        cases.values()
    )


def test_rolling_windows_are_row_based_and_skip_nulls(spark):
    costs = {0: 0.0, 1: 10.0, 60: 20.0, 61: None}
    features = build_features_from_rows(
        spark, [bill(n, cost_usd=cost) for n, cost in costs.items()]
    )
    assert values(features, "rolling_7d_cost", "cost_vs_30d_avg", "monthly_cost") == [
        (0, 1, 10),
        (5, 2, 10),
        (10, 2, 20),
        (10, None, 20),
    ]


def test_zero_request_count_includes_non_consecutive_rows(spark):
    rows = [
        bill(n, get_requests=requests)
        for n, requests in enumerate([0, 5, 0, 1, 1, 1, 1, 1])
    ]
    assert values(build_features_from_rows(spark, rows), "zero_req_7d_sum") == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        1,
    ]


def test_overprovisioning_signal_uses_rounded_mean(spark):
    rows = [
        bill(resource_id=str(cpu), cpu_utilisation=cpu, memory_utilisation=10.0)
        for cpu in (29.994, 29.996)
    ]
    assert values(build_features_from_rows(spark, rows), "overprov_signal") == [1, 0]


def test_estimated_savings_depend_on_waste_label(spark):
    expected_savings = {
        "zombie_instance": 285,
        "overprovisioned": 120,
        "idle_storage": 270,
        "reservation_waste": 90,
        "dev_env_leak": 520,
        "normal": 0,
        "under_review": 0,
    }
    rows = [bill(n, waste_label=label) for label in expected_savings for n in range(42)]
    summary = marts.waste_summary(build_features_from_rows(spark, rows))
    assert (
        dict(values(summary, "waste_label", "est_monthly_savings")) == expected_savings
    )


def test_unlabelled_spend_is_waste_and_denominator_is_floored_at_one_cent(spark):
    features = build_features_from_rows(spark, [bill(waste_label=None, cost_usd=0.005)])
    assert values(marts.monthly_summary(features), "total_waste_cost", "waste_pct") == [
        (0.005, 50)
    ]
    assert marts.waste_summary(features).isEmpty()


def test_dimension_uses_first_row_and_vectors_use_first_non_null_value(spark):
    features = build_features_from_rows(
        spark, [bill(0, team=None), bill(1, team="web"), bill(2, team="data")]
    )
    assert values(marts.resource_dimension(features), "team") == [None]
    assert values(resource_vectors(features), "team") == ["web"]


def test_current_vectors_span_31_days_and_rolling_windows_cross_date_gaps(spark):
    offsets = [*range(0, 400, 9), 969, 970, 1_000]
    billing = cleaned(spark, [bill(n, cost_usd=float(n)) for n in offsets])
    vectors = build_current_vectors(billing)
    assert values(vectors, "total_30d_cost") == [1_970]
    assert_same_rows(vectors, resource_vectors(build_features(billing)), tolerance=0)
