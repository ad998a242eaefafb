"""Tests for batch job output, recovery and idempotency."""

import csv
import gzip
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billwright import schemas
from billwright.cluster.scratch import materialise
from billwright.operators import marts
from billwright.operators.features import build_features
from billwright.plans import datasets, stages
from billwright.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    bill,
    cleaned,
    day,
    make_dataframe,
    measure_shuffle_reads,
    update,
    values,
)

BILLING_ROWS = [
    bill(
        n,
        resource_id=f"res-{r}",
        company=[None, "b", "a"][r % 3],
        cost_usd=float(r + n % 7) - 1,
    )
    for n in range(0, 200, 2)
    for r in range(6)
]


def read_csv_rows(folder):
    files = sorted(Path(folder).glob("part-*"))
    texts = (gzip.decompress(file.read_bytes()).decode() for file in files)
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def get_compression_ratio(table):
    """Return the ratio of compressed to uncompressed size for a CSV table."""
    files = [
        file.read_bytes()
        for folder in table.folders()
        for file in Path(folder).glob("part-*")
    ]
    return sum(map(len, files)) / sum(len(gzip.decompress(file)) for file in files)


def assert_ordered(rows, *columns):
    sort_keys = [[(not row[name], row[name]) for name in columns] for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_daily_costs_lookups_can_skip_most_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    rows = [
        bill(n, resource_id=f"res-{r}", company=f"c{r}")
        for n in range(91)
        for r in range(10)
    ]
    table = Warehouse(session, str(tmp_path))[datasets.DAILY_COSTS]
    table.replace(marts.daily_costs(build_features(cleaned(session, rows))))
    footers = [pq.read_metadata(file) for file in Path(*table.folders()).glob("part-*")]

    def get_scan_fraction(column, value):
        column_index = list(schemas.DAILY_COSTS).index(column)
        column_stats = (
            footer.row_group(0).column(column_index).statistics for footer in footers
        )
        return sum(stats.min <= value <= stats.max for stats in column_stats) / len(
            footers
        )

    lookups = {"date": day(40), "company": "c4", "resource_id": "res-4"}
    assert all(0 < get_scan_fraction(*lookup) < 0.5 for lookup in lookups.items())


def test_writes_one_extract_per_provider_for_any_provider_name(spark, warehouse):
    providers = ["a/b", "a.b", "..", "облако", "x" * 500, None]
    rows = [
        row | {"cloud_provider": providers[n % 7 % 6]}
        for n, row in enumerate(BILLING_ROWS)
    ]
    warehouse[datasets.PROVIDER_EXTRACTS].replace(cleaned(spark, rows))
    extracts = [
        read_csv_rows(folder)
        for folder in warehouse[datasets.PROVIDER_EXTRACTS].folders()
    ]
    assert [
        len({row["cloud_provider"] for row in extract}) for extract in extracts
    ] == [1] * 6
    for extract in extracts:
        assert list(extract[0]) == list(schemas.BILLING_CLEAN)
        assert_ordered(extract, "company", "resource_id", "date")


def test_only_zero_request_flag_is_optional_in_feature_stage(spark, warehouse):
    features = build_features(cleaned(spark, [bill(get_requests=0)]))

    def round_trip_without(column):
        schema = {
            name: dtype
            for name, dtype in schemas.BILLING_FEATURES.items()
            if name != column
        }
        warehouse[replace(datasets.BILLING_FEATURES, schema=schema)].replace(features)
        return stages.read_stage(warehouse, datasets.BILLING_FEATURES)

    assert values(
        marts.waste_summary(round_trip_without("zero_request_flag")), "zero_req_days"
    ) == [1]
    with pytest.raises(schemas.MissingColumnsError, match="idle_ratio"):
        round_trip_without("idle_ratio")


def test_logs_mart_row_counts_and_triggered_alerts(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "billwright")
    stages.publish_marts(
        materialise(build_features(cleaned(spark, [bill(), bill(1)]))), warehouse
    )
    forecasts = [
        {"level": "company", "company": "acme", "date": day(n), "is_forecast": n > 0}
        | {"forecast_cost": 30.0}
        for n in (0, 1)
    ]
    stages.raise_alerts(make_dataframe(spark, forecasts, schemas.FORECASTS), warehouse)
    assert (
        "daily_costs holds 2 rows" in caplog.text
        and "resources holds 1 rows" in caplog.text
    )
    assert (
        "Budget alert for acme in 2024-01: $30.00 forecast, overage 200.0%"
        in caplog.text
    )


def test_feature_job_writes_compressed_csv_with_header(spark, warehouse):
    stages.derive_features(cleaned(spark, BILLING_ROWS), warehouse)
    table = warehouse[datasets.BILLING_FEATURES]
    rows = read_csv_rows(*table.folders())
    assert len(rows) == len(BILLING_ROWS) and list(rows[0]) == list(
        schemas.BILLING_FEATURES
    )
    assert get_compression_ratio(table) < 0.25


def test_cleaning_job_writes_compressed_csv_that_round_trips(spark, warehouse):
    stages.clean(make_dataframe(spark, BILLING_ROWS), warehouse)
    assert get_compression_ratio(warehouse[datasets.BILLING_CLEAN]) < 0.25
    assert_same_rows(
        warehouse[datasets.BILLING_CLEAN].read(), cleaned(spark, BILLING_ROWS)
    )


def test_provider_extracts_are_compressed(spark, warehouse):
    extracts = warehouse[datasets.PROVIDER_EXTRACTS]
    extracts.replace(cleaned(spark, BILLING_ROWS))
    assert get_compression_ratio(extracts) < 0.25
    assert_same_rows(extracts.read(), cleaned(spark, BILLING_ROWS))


def test_forecasts_are_published_without_shuffling_output_rows(spark, warehouse):
    billing = cleaned(
        spark, [bill(n, company=f"c{c}") for n in range(3) for c in range(10)]
    )
    shuffled_rows = sum(
        measure_shuffle_reads(spark, lambda: stages.forecast(billing, warehouse))
    )
    forecasts = warehouse[datasets.FORECASTS].read()
    assert forecasts.count() == 930 and 0 < shuffled_rows < 930 / 4
    assert_same_rows(warehouse[datasets.FORECASTS_CSV].read(), forecasts, tolerance=0)
