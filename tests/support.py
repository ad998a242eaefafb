"""Helpers for building rows and comparing results."""

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.cluster.filesystem import Folder
from billwright.operators.cleaning import clean_billing
from billwright.queries import sql
from billwright.queries.registry import discover_queries
from billwright.sources.inputs import INPUT_TABLES
from billwright.sources.warehouse import Table

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FIRST_DAY = dt.date(2024, 1, 1)


def day(offset: int) -> dt.date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return FIRST_DAY + dt.timedelta(days=offset)


def bill(offset: int = 0, **changes) -> dict:
    """Build a raw billing row, overriding the defaults with `changes`. All names are fictional."""
    return {
        "date": day(offset).isoformat(),
        "resource_id": "res-1",
        "company": "acme",
        "account_id": "acct-1",
        "cloud_provider": "stratus",
        "service": "compute",
        "instance_type": "m.large",
        "region": "north",
        "environment": "prod",
        "team": "core",
        "is_reserved": False,
        "storage_gb": None,
        "usage_hours": 24.0,
        "cpu_utilisation": 50.0,
        "memory_utilisation": 50.0,
        "get_requests": 100,
        "cost_usd": 10.0,
        "waste_score": 0.25,
        "waste_label": "normal",
    } | changes


def update(update_id: int, minute: int, offset: int = 0, **changes) -> dict:
    """Build an update message received `minute` minutes after 2024-06-01 00:00 UTC."""
    received_at = dt.datetime(2024, 6, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=minute)
    return {"update_id": update_id, "received_at": received_at} | bill(
        offset, **changes
    )


def make_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: schemas.Schema = schemas.BILLING_RAW,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def cleaned(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_billing(make_dataframe(spark, rows))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect values in DataFrame order: scalars if one column is given, otherwise tuples."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def fail_next_commit(monkeypatch, table: Table) -> None:
    """Make the table's next write fail after writing its data files but before committing."""
    create_text = Folder.create_text
    pending_failure = [True]

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if pending_failure and folder.path.startswith(f"{table.path}/"):
            pending_failure.clear()
            raise InterruptedError("stopped by the test")
        create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)


def measure_shuffle_reads(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the shuffle records read per task, from Spark's task metrics."""
    return [
        task.shuffleReadMetrics().recordsRead()
        for task in _collect_task_metrics(spark, action)
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows it reads from files."""
    return sum(
        task.inputMetrics().recordsRead()
        for task in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    task_lists = (status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids)
    task_metrics = (
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    )
    return [metrics.get() for metrics in task_metrics if metrics.isDefined()]


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type.id == right.type.id, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not left.equals(right):
            differences = [
                (a, b) for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
            ]
            assert not differences, f"{name}: {differences[:5]}"


def _sort_canonically(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        field.name
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def create_duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


class CachedQueryRunner:
    """Runs each query at most once against a directory of input tables and caches the result."""

    def __init__(self, spark: SparkSession, input_dir: str, pool: Executor) -> None:
        self.spark = spark
        self.folder = input_dir
        self._pool = pool
        self._results: dict[str, Future] = {}
        self._stated: dict[str, pa.Table] = {}

    def start(self, *names: str) -> None:
        """Submit queries asynchronously. Planning dominates their runtime and parallelises well."""
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(
                    self._run, discover_queries()[name]
                )

    def result(self, name: str) -> pa.Table:
        self.start(name)
        return self._results[name].result()

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.result(name).to_pandas(date_as_object=False)

    def stated(self, name: str) -> pa.Table:
        """Return the result of running the query's reference SQL in DuckDB."""
        if name not in self._stated:
            with create_duckdb_connection(self.folder) as connection:
                self._stated[name] = connection.sql(
                    sql.statement(name)
                ).to_arrow_table()
        return self._stated[name]

    def stated_frame(self, name: str) -> pd.DataFrame:
        return self.stated(name).to_pandas(date_as_object=False)

    def _run(self, query) -> pa.Table:
        return query(self.spark, self.folder).toArrow()
