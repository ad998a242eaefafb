"""Tests that the reporting job shares scans of the feature stage without changing results."""

import logging

import pytest

from billwright import schemas
from billwright.cluster.scratch import materialise
from billwright.operators import marts
from billwright.operators.features import build_features
from billwright.plans import datasets, stages
from tests.support import assert_same_rows, bill, cleaned, count_rows_read

MART_BUILDERS = (
    marts.resource_dimension,
    marts.daily_costs,
    marts.monthly_summary,
    marts.waste_summary,
)

# Synthetic data: missing names and values, duplicates, mid-month changes and extreme costs.
EDGE_CASE_ROWS = [
    *(
        bill(n, team=[None, "a", "b"][n % 3], cost_usd=0.00005 + n / 7)
        for n in range(70)
    ),
    *(
        bill(n, resource_id="res-2", waste_label="dev_env_leak")
        for n in (5, 5, 6, 40, 400)
    ),
    *(bill(n, resource_id="res-3", cost_usd=9e7 + 0.0000499999) for n in range(25, 40)),
    bill(5, resource_id="res-2", waste_label=None, usage_hours=1.0),
    bill(
        resource_id="res-4", service="idle", cost_usd=None, cpu_utilisation=float("nan")
    ),
    bill(resource_id="res-5", company="other", cost_usd=float("inf")),
    bill(resource_id=None),
    dict.fromkeys(schemas.BILLING_RAW)
    | {"date": "2024-01-05", "resource_id": "res-blank"},
]


def assert_published_and_reported(features, warehouse, log_text):
    for mart, build_mart in zip(stages.MARTS, MART_BUILDERS):
        expected = build_mart(features).toArrow()
        assert_same_rows(warehouse[mart].read(), expected, tolerance=0)
        assert f"{mart.name} holds {expected.num_rows} rows" in log_text


def test_publishing_four_marts_scans_features_three_times(spark, warehouse):
    rows = [bill(n, resource_id=f"res-{r}") for r in range(20) for n in range(91)]
    features = materialise(build_features(cleaned(spark, rows)))
    rows_read = count_rows_read(
        spark, lambda: stages.publish_marts(features, warehouse)
    )
    assert len(rows) < rows_read < 3.5 * len(rows)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_marts_from_partial_aggregates_match_direct_aggregation(
    spark, warehouse, caplog, rows
):
    caplog.set_level(logging.INFO, "billwright")
    features = materialise(build_features(cleaned(spark, rows)))
    stages.publish_marts(features, warehouse)
    assert_published_and_reported(features, warehouse, caplog.text)


def test_resumed_job_writes_missing_marts_and_logs_all_row_counts(
    spark, warehouse, caplog
):
    features = materialise(build_features(cleaned(spark, EDGE_CASE_ROWS)))
    stages.publish_marts(features, warehouse, "run", only=[datasets.MONTHLY_SUMMARY])
    caplog.set_level(logging.INFO, "billwright")
    caplog.clear()
    stages.publish_marts(features, warehouse, "run")
    assert not warehouse[datasets.MONTHLY_SUMMARY].superseded()
    assert_published_and_reported(features, warehouse, caplog.text)
