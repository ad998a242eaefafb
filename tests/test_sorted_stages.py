"""Tests that sorted stages shuffle only required columns and use enough tasks to avoid spills."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_name,
    regexp_extract,
    spark_partition_id,
)

from billwright import schemas
from billwright.cluster.partitioning import repartition_by_key_range
from billwright.cluster.scratch import materialise
from billwright.cluster.session import SMALL_SPLIT_CONF, with_small_splits
from billwright.operators.features import build_features
from billwright.plans import datasets, stages
from billwright.queries.registry import discover_queries
from billwright.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    bill,
    cleaned,
    make_dataframe,
    count_rows_read,
    measure_shuffle_reads,
    update,
)
from tests.test_jobs import assert_ordered, read_csv_rows

ROWS_PER_TASK = 200
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

BILLING_ROWS = [
    bill(n, resource_id=f"res-{r}", cost_usd=float(r + n % 7))
    | {
        "company": [None, "b", "a"][r % 3],
        "cloud_provider": [None, "x", "y", "y"][r % 4],
    }
    for n in range(-20, 20)
    for r in range(60)
]

# Synthetic data: missing resource IDs, an invalid date, null values and duplicates.
EDGE_CASE_ROWS = [
    bill(resource_id=None),
    bill(resource_id=""),
    bill(date="soon"),
    dict.fromkeys(schemas.BILLING_RAW)
    | {"date": "2024-01-05", "resource_id": "res-blank"},
    *BILLING_ROWS[:5],
]


@pytest.fixture
def cramped(spark):
    """Return a session with too few shuffle partitions for the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.billwright.sortRowsPerTask", ROWS_PER_TASK)
    return session


def run_query(spark, name, folder, rows=BILLING_ROWS):
    """Run a query and return its output warehouse and the maximum shuffle rows read by any task."""
    pq.write_table(
        make_arrow_table(rows, schemas.BILLING_RAW), folder / "billing_raw.parquet"
    )
    query = discover_queries()[name]
    root = str(folder / "warehouse")
    shuffle_reads = measure_shuffle_reads(
        spark, lambda: query(spark, str(folder), root)
    )
    return Warehouse(spark, root), max(shuffle_reads)


def get_max_rows_per_task(table):
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    return table.read().groupBy(task_id).count().agg(F.max("count")).first()[0]


def get_shuffled_columns(plan):
    (columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", columns))


@pytest.mark.parametrize("size", [None, "16m", "1GB", "9000000"])
def test_with_small_splits_copies_conf_without_mutating_session(cramped, size):
    cramped.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    if size:
        cramped.conf.set(MAX_PARTITION_BYTES_KEY, size)
    original_conf = cramped.conf.getAll
    assert with_small_splits(cramped).conf.getAll == original_conf | SMALL_SPLIT_CONF
    assert cramped.conf.getAll == original_conf


def test_with_small_splits_preserves_smaller_split_size(cramped):
    cramped.conf.set(MAX_PARTITION_BYTES_KEY, "512k")
    assert with_small_splits(cramped).conf.get(MAX_PARTITION_BYTES_KEY) == "512k"


@pytest.mark.parametrize("heavy_days", [0, 250])
def test_feature_job_scales_tasks_with_row_count(cramped, tmp_path, heavy_days):
    rows = BILLING_ROWS + [
        bill(n, resource_id="res-3-heavy") for n in range(heavy_days)
    ]
    expected = build_features(cleaned(cramped, rows))
    cramped.conf.set("spark.billwright.maxGroupRows", "100")
    warehouse, max_task_rows = run_query(cramped, "build_features", tmp_path, rows)
    assert max_task_rows < 2 * ROWS_PER_TASK
    stage = warehouse[datasets.BILLING_FEATURES]
    assert_ordered(read_csv_rows(*stage.folders()), "resource_id", "date")
    assert_same_rows(stage.read(), expected, tolerance=0)


def test_ordered_features_exclude_calendar_columns_from_shuffle(spark, capsys):
    build_features(cleaned(spark, BILLING_ROWS), ordered=True).explain("formatted")
    assert get_shuffled_columns(capsys.readouterr().out) == set(schemas.BILLING_RAW)


def test_cleaning_job_scales_tasks_with_row_count(cramped, tmp_path):
    warehouse, max_task_rows = run_query(cramped, "clean_billing", tmp_path)
    assert max_task_rows < 2 * ROWS_PER_TASK
    stage = warehouse[datasets.BILLING_CLEAN]
    assert_ordered(read_csv_rows(*stage.folders()), "company", "resource_id", "date")
    assert_same_rows(stage.read(), cleaned(cramped, BILLING_ROWS), tolerance=0)


def test_cleaning_job_excludes_calendar_columns_from_shuffle(
    warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, _: writer._df.explain("formatted")
    )
    stages.clean(make_dataframe(warehouse.spark, BILLING_ROWS), warehouse)
    assert get_shuffled_columns(capsys.readouterr().out) == {
        *schemas.BILLING_RAW,
        "_from",
    }


def test_provider_extracts_scale_tasks_with_row_count(cramped, tmp_path):
    warehouse, max_task_rows = run_query(cramped, "provider_extracts", tmp_path)
    assert max_task_rows < 2 * ROWS_PER_TASK
    table = warehouse[datasets.PROVIDER_EXTRACTS]
    extracts = [read_csv_rows(folder) for folder in table.folders()]
    assert [{row["cloud_provider"] for row in rows} for rows in extracts] == [
        {""},
        {"x"},
        {"y"},
    ]
    for extract in extracts:
        assert_ordered(extract, "company", "resource_id", "date")
    assert_same_rows(table.read(), cleaned(cramped, BILLING_ROWS), tolerance=0)


def test_feature_job_scans_input_only_for_count_and_shuffle(cramped, tmp_path):
    warehouse = Warehouse(cramped, str(tmp_path))
    billing = materialise(cleaned(cramped, BILLING_ROWS))
    rows_read = count_rows_read(
        cramped, lambda: stages.derive_features(billing, warehouse)
    )
    assert len(BILLING_ROWS) < rows_read < 2.1 * len(BILLING_ROWS)


def test_count_based_range_partitioning_uses_one_pruned_shuffle_and_one_sort(
    cramped, capsys
):
    billing = cleaned(cramped, BILLING_ROWS)
    counts = billing.groupBy("resource_id").count()
    build_features(billing, counts, ordered=True, row_count=len(BILLING_ROWS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert get_shuffled_columns(plan) == {*schemas.BILLING_RAW, "_range"}
    assert plan.count(") Sort\n") == 1


def test_count_based_range_partitioning_balances_rows_not_keys(cramped):
    cramped.conf.set("spark.billwright.sortRowsPerTask", "2000")
    # Skew the data so that 1% of the keys account for half of the rows.
    df = cramped.range(60_000).selectExpr(
        "if(id % 2 = 0, 'a' || id, 'b' || id % 600) AS key"
    )
    partitioned_df = repartition_by_key_range(
        df, "key", 60_000, df.groupBy("key").count()
    )
    partition_stats = partitioned_df.groupBy(spark_partition_id()).agg(
        F.min("key"), F.max("key"), count("*")
    )
    _, min_keys, max_keys, row_counts = zip(*sorted(partition_stats.collect()))
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
    assert sum(row_counts) == 60_000 and max(row_counts) < 1.25 * 2_000


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [bill(resource_id=None)],
        [bill()],
        [bill(n // 2) for n in range(120)],
        EDGE_CASE_ROWS
        + [
            bill(n, resource_id=name) for name in "Za é\uff5e\U0001f600" for n in (1, 0)
        ],
    ],
    ids=["empty", "no resource", "one row", "only a heavy resource", "odd"],
)
def test_feature_stage_is_complete_and_sorted_for_edge_cases(cramped, tmp_path, rows):
    warehouse = Warehouse(cramped, str(tmp_path))
    billing = cleaned(cramped, rows)
    expected = build_features(billing).toArrow()
    cramped.conf.set("spark.billwright.maxGroupRows", "100")
    stages.derive_features(billing, warehouse)
    stage = warehouse[datasets.BILLING_FEATURES]
    assert_same_rows(stage.read(), expected, tolerance=0)
    if expected.num_rows:
        assert_ordered(read_csv_rows(*stage.folders()), "resource_id", "date")
