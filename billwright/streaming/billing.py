"""Streaming jobs over raw billing rows.

Totals are streaming aggregations backed by Spark's state store. Per-resource state is stored in
the published table instead and merged with each batch using DataFrame operators: unlike a per-key
state function, these reduce a hot key's rows before the shuffle and stay in the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from billwright.cluster.scratch import materialise
from billwright.operators import spend, waste
from billwright.operators.cleaning import clean_billing
from billwright.operators.features import RESOURCE_MONTH_KEYS, compute_current_signals
from billwright.operators.filters import build_bitmap_filter
from billwright.operators.forecast.budget import actual_breaches
from billwright.operators.forecast.series import build_company_series
from billwright.operators.lookback import find_latest_frame_months, build_month_index
from billwright.plans import datasets
from billwright.schemas import BILLING_RAW, require_columns
from billwright.sources.warehouse import Warehouse
from billwright.streaming.runner import build_batch_writer


def track_daily_spend(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain spend and waste totals per company, service and day."""

    def upsert_spend(batch_df: DataFrame, tag: str) -> None:
        warehouse[datasets.DAILY_SPEND].upsert(
            batch_df, ["company", "service", "date"], tag
        )

    return build_batch_writer(
        "daily_spend", spend.daily_spend(clean_billing(raw)), warehouse, upsert_spend
    )


def track_budget_breaches(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain monthly budget breach alerts. Late data may create, move or retract an alert."""
    spend_table = warehouse[datasets.COMPANY_SPEND]
    alerts_table = warehouse[datasets.BUDGET_BREACHES]

    def upsert_breaches(batch_df: DataFrame, tag: str) -> None:
        spend_table.upsert(batch_df, ["company", "date"], tag)
        affected_spend = spend_table.read(spend_table.partitions_of(batch_df)).join(
            batch_df, "company", "left_semi"
        )
        breaches = actual_breaches(affected_spend)
        alerts_table.upsert(batch_df, ["company"], tag, lambda _: breaches)

    return build_batch_writer(
        "budget_breaches",
        build_company_series(clean_billing(raw)),
        warehouse,
        upsert_breaches,
    )


def track_resource_signals(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each resource's latest rolling costs and waste signals."""

    def upsert_signals(batch_df: DataFrame, tag: str) -> None:
        billing = clean_billing(batch_df)
        index = materialise(build_month_index(billing))
        row_counts = index.selectExpr("resource_id", "rows AS rows_seen")
        # Earlier months only add to row counts, so their other columns are never cleaned or sorted.
        latest = billing.filter(
            build_bitmap_filter(
                find_latest_frame_months(index), RESOURCE_MONTH_KEYS, index.count()
            )
        )
        warehouse[datasets.RESOURCE_SIGNALS].upsert(
            row_counts,
            ["resource_id"],
            tag,
            lambda existing: compute_current_signals(latest, existing, row_counts),
        )

    validated = require_columns(raw, BILLING_RAW, "raw billing")
    return build_batch_writer("resource_signals", validated, warehouse, upsert_signals)


def track_zombie_episodes(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain zombie (running but idle) episodes. Late data may extend one or merge two."""

    def upsert_episodes(batch_df: DataFrame, tag: str) -> None:
        table = warehouse[datasets.ZOMBIE_EPISODES]
        table.upsert(
            batch_df,
            ["resource_id"],
            tag,
            lambda existing: waste.zombie_episodes(batch_df, existing),
        )

    return build_batch_writer(
        "zombie_episodes",
        waste.filter_zombie_rows(clean_billing(raw)),
        warehouse,
        upsert_episodes,
    )
