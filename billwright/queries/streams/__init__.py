"""Streaming jobs, each run from scratch by replaying a stored table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.cluster.session import run_concurrently
from billwright.operators.anomaly.model import detect_anomalies
from billwright.operators.anomaly.vectors import build_current_vectors
from billwright.operators.cleaning import clean_billing
from billwright.plans import datasets
from billwright.queries.common import cleaned, read_raw_billing, open_warehouse
from billwright.sources.inputs import read_input, read_rate_cards
from billwright.streaming import billing, updates, uploads
from billwright.streaming.runner import run_available_now, replay_as_stream


def stream_clean_billing(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest and clean uploads as they arrive, appending each file's rows exactly once."""
    warehouse = open_warehouse(spark)
    run_available_now(
        uploads.clean_uploads(_replay_input(spark, tables, "billing_files"), warehouse)
    )
    return warehouse[datasets.STREAMED_BILLING].read()


def stream_daily_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain daily spend and waste per company and service, accepting arbitrarily late data."""
    warehouse = open_warehouse(spark)
    run_available_now(
        billing.track_daily_spend(
            _replay_input(spark, tables, "billing_raw"), warehouse
        )
    )
    return warehouse[datasets.DAILY_SPEND].read()


def stream_budget_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when a month's actual spend exceeds the previous three months' mean by over 20%."""
    warehouse = open_warehouse(spark)
    run_available_now(
        billing.track_budget_breaches(
            _replay_input(spark, tables, "billing_raw"), warehouse
        )
    )
    return warehouse[datasets.BUDGET_BREACHES].read()


def stream_resource_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the latest rolling costs and waste signals for each resource."""
    warehouse = open_warehouse(spark)
    run_available_now(
        billing.track_resource_signals(
            _replay_input(spark, tables, "billing_raw"), warehouse
        )
    )
    return warehouse[datasets.RESOURCE_SIGNALS].read().select(*schemas.RESOURCE_SIGNALS)


def stream_zombie_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Track episodes in which a resource runs all day at near-zero utilisation."""
    warehouse = open_warehouse(spark)
    run_available_now(
        billing.track_zombie_episodes(
            _replay_input(spark, tables, "billing_raw"), warehouse
        )
    )
    return warehouse[datasets.ZOMBIE_EPISODES].read().select(*schemas.ZOMBIE_EPISODES)


def stream_billing_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest version of each resource-day, tolerating redelivered updates."""
    warehouse = open_warehouse(spark)
    run_available_now(
        updates.track_latest_versions(
            _replay_input(spark, tables, "billing_updates"), warehouse
        )
    )
    return warehouse[datasets.LATEST_UPDATES].read()


def stream_priced_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor the update feed hourly per provider: volume, lateness, billed and list cost."""
    warehouse = open_warehouse(spark)
    update_stream = _replay_input(spark, tables, "billing_updates")
    run_available_now(
        updates.track_deliveries(
            update_stream, *read_rate_cards(spark, tables), warehouse
        )
    )
    return warehouse[datasets.HOURLY_DELIVERIES].read()


def stream_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the anomaly model, then rescore resources as their updates arrive."""
    warehouse = open_warehouse(spark)
    history = cleaned(spark, tables)

    def train_and_save_model() -> None:
        _, model = detect_anomalies(
            build_current_vectors(read_raw_billing(spark, tables), clean_billing)
        )
        warehouse[datasets.ANOMALY_MODEL].replace(model.to_frame(spark))

    update_stream, *_ = run_concurrently(
        spark,
        lambda: _replay_input(spark, tables, "billing_updates"),
        lambda: updates.load_recent_billing(history, warehouse),
        train_and_save_model,
    )
    run_available_now(updates.track_anomaly_scores(update_stream, warehouse))
    return warehouse[datasets.LIVE_ANOMALY_SCORES].read()


def _replay_input(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    return replay_as_stream(read_input(spark, tables, table_name))
