"""Tests for physical plans: scans, shuffles, broadcasts and Python UDF usage."""

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import array_repeat, col, count_if, explode, lit, month, year

from billwright import schemas
from billwright.cluster.scratch import materialise
from billwright.operators import cleaning, filters, history, marts, quality
from billwright.operators.anomaly.vectors import build_latest_vectors
from billwright.operators.features import (
    RESOURCE_MONTH_KEYS,
    build_features,
    compute_current_signals,
)
from billwright.operators.lookback import find_latest_frame_months, build_month_index
from billwright.plans import datasets, stages
from billwright.queries.common import cleaned
from billwright.queries.registry import discover_queries
from billwright.sources import csv_tables
from billwright.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    bill,
    day,
    make_dataframe,
    measure_shuffle_reads,
    update,
    values,
)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


def test_cleaning_uses_no_shuffle_or_python_udf(spark, tables, plan_of):
    plan = plan_of(cleaned(spark, tables))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("ordered", [False, True])
def test_features_use_one_shuffle_and_one_sort(spark, tables, plan_of, ordered):
    plan = plan_of(build_features(cleaned(spark, tables), ordered=ordered))
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert "Python" not in plan


def test_waste_summary_reuses_feature_shuffle(spark, tables, plan_of):
    summary = marts.waste_summary(build_features(cleaned(spark, tables)))
    assert count("Exchange", plan_of(summary)) == 1


def test_window_group_limit_applies_before_and_after_shuffle(spark, tables, plan_of):
    assert (
        count(
            "WindowGroupLimit",
            plan_of(marts.resource_dimension(cleaned(spark, tables))),
        )
        == 2
    )


def test_rate_cards_are_broadcast_only_when_small(
    spark, strained_spark, tables, plan_of
):
    broadcast_plan, shuffle_plan = (
        plan_of(discover_queries()["price_usage"](s, tables))
        for s in (spark, strained_spark)
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan and "SortMergeJoin" not in broadcast_plan
    )
    assert "Broadcast" not in shuffle_plan


@pytest.mark.parametrize(
    "name",
    ["recent_window", "rightsizing_candidates", "reservation_plan", "resource_vectors"],
)
def test_date_filters_are_pushed_down_to_billing_scan(spark, tables, plan_of, name):
    pushed_filters = re.findall(
        "PushedFilters: (.*)", plan_of(discover_queries()[name](spark, tables))
    )
    assert any(
        "GreaterThanOrEqual(date,20" in predicates for predicates in pushed_filters
    )


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_recent_vectors_shuffle_small_fraction_of_history(unaided):
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    query = discover_queries()["resource_vectors"]
    shuffled_rows = sum(
        measure_shuffle_reads(unaided, lambda: query(unaided, sample_dir).collect())
    )
    assert 0 < shuffled_rows < 0.25 * cleaned(unaided, sample_dir).count()


def test_skewed_resource_is_distributed_across_tasks(unaided, tables):
    unaided.conf.set("spark.billwright.maxGroupRows", "700")
    unaided.conf.set("spark.sql.shuffle.partitions", "32")
    billing = filters.drop_null_rows(cleaned(unaided, tables), "resource_id")
    num_copies = billing.count() // 2
    skewed_df = billing.limit(1).withColumn(
        "copy", explode(array_repeat(lit(0), num_copies))
    )
    billing = materialise(billing.union(skewed_df.drop("copy")))
    assert (
        max(
            measure_shuffle_reads(
                unaided, lambda: build_latest_vectors(billing).collect()
            )
        )
        < 0.6 * num_copies
    )


def test_forecast_calendar_skips_model_fitting(spark, tables, plan_of):
    assert "Python" not in plan_of(
        discover_queries()["forecast_calendar"](spark, tables)
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    bitmap_filter = filters.build_bitmap_filter(spark.range(1_000), ["id"])
    matched_ids = set(values(spark.range(50_000).filter(bitmap_filter), "id"))
    assert matched_ids >= set(range(1_000)) and len(matched_ids) < 1_000 + 49_000 / 50


@pytest.mark.parametrize("broadcast_keys", [0, 500])
def test_split_by_key_match_is_exact_regardless_of_broadcast_limit(
    unaided, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(filters, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = unaided.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    matched_df, unmatched_df = filters.split_by_key_match(
        df, unaided.range(500).toDF("key"), ["key"]
    )
    assert sorted(values(matched_df, "key")) == [0] * 3_000 + [
        n for n in range(500) if n % 3
    ]
    assert sorted(values(unmatched_df, "key")) == [
        n for n in range(500, 9_000) if n % 3
    ]


def test_stored_table_is_republished_without_shuffle(spark, tables, warehouse):
    table = warehouse[datasets.RESOURCES]
    df = marts.resource_dimension(cleaned(spark, tables))
    table.replace(df)
    original_folders = table.folders()
    output = (table.dataset, table.read())
    assert (
        sum(
            measure_shuffle_reads(
                spark, lambda: warehouse.publish(output, arranged=True)
            )
        )
        == 0
    )
    assert table.superseded() == original_folders
    assert_same_rows(table.read(), df)


def assert_jit_compilable(df, capsys):
    """Assert that generated methods fit the JVM's 8,000-byte limit for JIT compilation."""
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8_000


def test_csv_reader_codegen_is_jit_compilable(unaided, tables, tmp_path, capsys):
    path = str(tmp_path / "stage")
    billing = cleaned(unaided, tables)
    csv_tables.write_csv(billing, path)
    stage = csv_tables.read_csv(unaided, path, schemas.BILLING_CLEAN, multiline=True)
    assert_jit_compilable(stage, capsys)
    assert_same_rows(stage, billing)


def test_feature_shuffle_includes_only_billing_columns(spark, tables, plan_of):
    plan = plan_of(build_features(cleaned(spark, tables)))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == [
        str(len(schemas.BILLING_CLEAN))
    ]


def test_large_bitmap_filter_is_built_by_multiple_tasks(unaided):
    num_keys, counts = 300_000, []
    matched_df = unaided.range(2 * num_keys).filter(
        filters.build_bitmap_filter(unaided.range(num_keys), ["id"])
    )
    totals = matched_df.agg(
        count_if(col("id") < num_keys), count_if(col("id") >= num_keys)
    )
    assert (
        max(measure_shuffle_reads(unaided, lambda: counts.extend(totals.first())))
        < 0.7 * num_keys
    )
    assert counts[0] == num_keys and counts[1] < num_keys / 50


def test_vectors_for_non_skewed_resources_use_one_aggregation(spark, tables, plan_of):
    plan = plan_of(build_latest_vectors(cleaned(spark, tables)))
    assert (
        count("Exchange", plan),
        count("Sort", plan),
        count("HashAggregate", plan),
    ) == (1, 1, 2)


def test_reporting_job_publishes_daily_costs_without_shuffling_them(
    spark, tables, warehouse
):
    features = materialise(build_features(cleaned(spark, tables)))
    selected_marts = [datasets.DAILY_COSTS]
    shuffle_reads = measure_shuffle_reads(
        spark, lambda: stages.publish_marts(features, warehouse, only=selected_marts)
    )
    assert sum(shuffle_reads) < 0.01 * features.count()
    assert_same_rows(
        warehouse[datasets.DAILY_COSTS].read(), marts.daily_costs(features)
    )


def test_daily_costs_need_only_the_feature_shuffle(spark, tables):
    shuffle_reads = measure_shuffle_reads(
        spark, lambda: discover_queries()["daily_costs"](spark, tables)
    )
    assert 0 < sum(shuffle_reads) < 1.1 * cleaned(spark, tables).count()


def test_sorted_run_lookups_skip_most_rows(unaided, tmp_path):
    df = unaided.range(91 * 2_000, numPartitions=1).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 91)) AS date",
        "concat('res-', id DIV 91) AS resource_id",
        "concat('c', id DIV 91) AS company",
    )
    df = df.withColumns({"year": year("date"), "month": month("date")})
    dataset = replace(datasets.DAILY_COSTS, schema=dict(df.dtypes))
    table = Warehouse(unaided, str(tmp_path))[dataset]
    table.replace_in_runs(df)
    lookups = {
        "date = '2024-02-10'": 2_000,
        "company = 'c44'": 91,
        "resource_id = 'res-44'": 91,
    }
    for condition, expected_count in lookups.items():
        filtered_df = table.read().filter(condition)
        assert len(filtered_df.collect()) == expected_count
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() < 0.5 * 91 * 2_000


def test_current_signals_need_only_latest_months_and_no_sliding_window(
    spark, tables, plan_of
):
    billing = materialise(cleaned(spark, tables))
    month_index = build_month_index(billing)
    latest_df = materialise(
        billing.join(
            find_latest_frame_months(month_index), RESOURCE_MONTH_KEYS, "left_semi"
        )
    )
    assert latest_df.count() < 0.5 * billing.count()
    signals = compute_current_signals(
        latest_df, counts=month_index.selectExpr("resource_id", "rows AS rows_seen")
    )
    assert count("Window", plan_of(signals)) == 1
    assert_same_rows(
        signals.drop("tail"), compute_current_signals(billing).drop("tail"), tolerance=0
    )


def build_steady_billing(spark, *extra_rows):
    rows = [bill(n, resource_id=f"res-{r}") for r in range(10) for n in range(366)]
    return materialise(
        cleaning.clean_billing(make_dataframe(spark, [*rows, *extra_rows]))
    )


def test_duplicate_charge_check_shuffles_only_months_with_duplicates(unaided):
    billing = build_steady_billing(unaided, bill(30, cost_usd=4.0))
    actual = []
    shuffle_reads = measure_shuffle_reads(
        unaided, lambda: actual.extend(values(quality.find_duplicate_charges(billing)))
    )
    assert actual == [("res-1", day(30), 2, 2, 14.0, 4.0)]
    assert sum(shuffle_reads) < 0.25 * billing.count()


def test_resource_history_does_not_shuffle_unchanged_days(unaided):
    billing = build_steady_billing(unaided, bill(30, team="a"), bill(40, team="b"))
    actual = []
    versions = history.build_resource_history(billing).select(
        "resource_id", "valid_from", "team"
    )
    shuffle_reads = measure_shuffle_reads(
        unaided, lambda: actual.extend(values(versions))
    )
    version_starts = [(0, "core"), (30, "a"), (31, "core"), (40, "b"), (41, "core")]
    expected = [("res-1", day(n), team) for n, team in version_starts]
    assert (
        sorted(row for row in actual if row[0] == "res-1") == expected
        and len(actual) == 14
    )
    assert sum(shuffle_reads) < 0.25 * billing.count()
