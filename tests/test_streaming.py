"""Tests that streaming output is unaffected by micro-batch boundaries, failures and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billwright import schemas
from billwright.operators.anomaly.model import detect_anomalies
from billwright.operators.anomaly.vectors import (
    build_current_vectors,
    build_latest_vectors,
)
from billwright.plans import datasets
from billwright.streaming import billing, runner, updates, uploads
from tests.awkward_tables import to_csv
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    bill,
    cleaned,
    day,
    fail_next_commit,
    make_dataframe,
    update,
    values,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes a new landing file and restarts the job on all available data."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, rows, schema=schemas.BILLING_RAW):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, schema), landing_dir / file_name)
        runner.run_available_now(
            job(runner.watch_folder(spark, str(landing_dir), schema), warehouse)
        )

    return write_and_run


@pytest.fixture
def deliver_and_stop(warehouse, deliver, monkeypatch):
    """Like `deliver`, but fail the job after it writes a table's files and before it commits."""

    def run_with_failed_commit(dataset, *deliver_args):
        fail_next_commit(monkeypatch, warehouse[dataset])
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            deliver(*deliver_args)

    return run_with_failed_commit


def test_uploads_are_appended_exactly_once_after_partial_commit(
    warehouse, deliver, deliver_and_stop
):
    first_batch = [
        {"file_id": 1, "content": to_csv([bill(), bill(), bill(date="soon")])}
    ]
    deliver_and_stop(
        datasets.STREAMED_QUARANTINE,
        uploads.clean_uploads,
        first_batch,
        schemas.BILLING_FILES,
    )
    deliver(uploads.clean_uploads, [{"file_id": 2}], schemas.BILLING_FILES)
    assert values(warehouse[datasets.STREAMED_BILLING].read(), "file_id") == [1, 1]
    quarantined = values(
        warehouse[datasets.STREAMED_QUARANTINE].read(), "file_id", "reason"
    )
    assert sorted(quarantined) == [(1, "bad_date"), (2, "empty")]


def test_daily_spend_includes_row_arriving_a_year_late(
    warehouse, deliver, deliver_and_stop
):
    deliver_and_stop(
        datasets.DAILY_SPEND, billing.track_daily_spend, [bill(0), bill(400)]
    )
    deliver(billing.track_daily_spend, [bill(0, waste_label=None)])
    totals = values(
        warehouse[datasets.DAILY_SPEND].read(),
        "date",
        "row_count",
        "spend",
        "waste_spend",
    )
    assert sorted(totals) == [(day(0), 2, 20, 10), (day(400), 1, 10, 0)]


def test_late_rows_update_and_retract_budget_breach(warehouse, deliver):
    def ingest_and_get_breaches(*rows):
        deliver(billing.track_budget_breaches, rows)
        return values(
            warehouse[datasets.BUDGET_BREACHES].read(), "breach_date", "spend_at_breach"
        )

    assert ingest_and_get_breaches(*map(bill, (0, 31, 62, 100, 110))) == [
        (day(110), 20)
    ]
    assert ingest_and_get_breaches(bill(95, cost_usd=2.5)) == [(day(100), 12.5)]
    assert ingest_and_get_breaches(bill(1, cost_usd=26.25)) == []


def test_late_rows_are_merged_into_rolling_window_in_date_order(
    warehouse, deliver, deliver_and_stop
):
    rows = random.Random(0).sample(
        [bill(n, cost_usd=float(n)) for n in range(100)], 100
    )
    deliver_and_stop(
        datasets.RESOURCE_SIGNALS, billing.track_resource_signals, rows[:60]
    )
    deliver(billing.track_resource_signals, rows[60:])
    (signals,) = warehouse[datasets.RESOURCE_SIGNALS].read().collect()
    assert (signals.rows_seen, signals.rolling_7d_cost, signals.rolling_30d_cost) == (
        100,
        96,
        84.5,
    )
    assert len(signals.tail) == 30


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (billing.track_resource_signals, datasets.RESOURCE_SIGNALS),
        (billing.track_zombie_episodes, datasets.ZOMBIE_EPISODES),
        (billing.track_budget_breaches, datasets.COMPANY_SPEND),
    ],
)
def test_single_row_batch_rewrites_small_fraction_of_table(
    warehouse, deliver, job, dataset
):
    rows = [
        bill(resource_id=f"res-{n}", company=f"c{n}", cpu_utilisation=1.0)
        for n in range(400)
    ]
    deliver(job, rows)
    original_folders = warehouse[dataset].folders()
    deliver(job, rows[:1])
    (rewritten_folder,) = set(warehouse[dataset].folders()) - set(original_folders)
    assert warehouse.spark.read.parquet(rewritten_folder).count() < 50
    assert warehouse[dataset].read().count() == 400


def test_late_row_merges_two_zombie_episodes(warehouse, deliver):
    def ingest_and_get_episodes(*day_offsets):
        deliver(
            billing.track_zombie_episodes,
            [bill(n, cpu_utilisation=1.0) for n in day_offsets],
        )
        episodes = warehouse[datasets.ZOMBIE_EPISODES].read()
        return sorted(values(episodes, "episode_end", "zombie_days", "zombie_cost"))

    assert ingest_and_get_episodes(0, 3, 7) == [(day(3), 2, 20), (day(7), 1, 10)]
    assert ingest_and_get_episodes(4, 3) == [(day(7), 4, 50)]


def test_stale_and_redelivered_updates_do_not_overwrite_latest(
    warehouse, deliver, deliver_and_stop
):
    job = updates.track_latest_versions
    schema = schemas.BILLING_UPDATES
    first_batch = [update(1, 9, cost_usd=7.0), update(2, 9, date=None)]
    deliver_and_stop(datasets.STREAMED_UPDATE_QUARANTINE, job, first_batch, schema)
    deliver(job, [*first_batch, update(3, 0)], schema)
    latest_df = warehouse[datasets.LATEST_UPDATES].read()
    assert values(latest_df, "update_id", "cost_usd", "versions") == [(1, 7, 2)]
    assert values(warehouse[datasets.STREAMED_UPDATE_QUARANTINE].read(), "reason") == [
        "bad_date"
    ]


def test_message_redelivered_after_restart_is_priced_once(
    spark, warehouse, deliver, deliver_and_stop
):
    rate = {
        "cloud_provider": "Stratus",
        "is_default": True,
        "price": 0.1,
        "cost_multiplier": 1.05,
    }
    rate_cards = [
        make_dataframe(spark, [rate], schema)
        for schema in (schemas.INSTANCE_RATES, schemas.REGION_RATES)
    ]

    def job(messages, target_warehouse):
        return updates.track_deliveries(messages, *rate_cards, target_warehouse)

    message = update(1, 0, service="S3", storage_gb=300.0, is_reserved=True)
    deliver_and_stop(
        datasets.make_seen_messages_dataset("deliveries"),
        job,
        [message],
        schemas.BILLING_UPDATES,
    )
    second_batch = [message, update(2, 59, 145, usage_hours=None)]
    deliver_and_stop(
        datasets.HOURLY_DELIVERIES, job, second_batch, schemas.BILLING_UPDATES
    )
    deliver(job, second_batch, schemas.BILLING_UPDATES)
    hourly_df = warehouse[datasets.HOURLY_DELIVERIES].read().drop("hour_start")
    assert values(hourly_df) == [("stratus", 2, 1, 1, 20, 1.742)]


def test_rescoring_recovers_from_failure_between_table_commits(
    spark, warehouse, deliver, deliver_and_stop
):
    rows = [
        bill(n, resource_id=f"res-{r}", cpu_utilisation=r * 9.0)
        for r in range(8)
        for n in range(150)
    ]
    _, model = detect_anomalies(build_current_vectors(cleaned(spark, rows)))
    warehouse[datasets.ANOMALY_MODEL].replace(model.to_frame(spark))
    model_version = warehouse[datasets.ANOMALY_MODEL].version()
    updates.load_recent_billing(cleaned(spark, rows), warehouse)

    job = updates.track_anomaly_scores
    schema = schemas.BILLING_UPDATES
    deliver_and_stop(
        datasets.LIVE_ANOMALY_SCORES, job, [update(1, 9, 160, cost_usd=90.0)], schema
    )
    deliver(job, [update(2, 0, 160)], schema)
    merged_df = cleaned(spark, [*rows, bill(160, cost_usd=90.0)]).filter(
        "resource_id = 'res-1'"
    )
    expected = model.score(build_latest_vectors(merged_df)).select(
        *schemas.DATED_ANOMALY_SCORES
    )
    assert_same_rows(warehouse[datasets.LIVE_ANOMALY_SCORES].read(), expected)
    assert warehouse[datasets.ANOMALY_MODEL].version() == model_version
