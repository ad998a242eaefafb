"""Streaming jobs over billing updates, which may be redelivered or arrive out of order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from billwright.cluster.scratch import materialise, scratch_scope
from billwright.cluster.session import run_concurrently
from billwright.operators import updates
from billwright.operators.anomaly.vectors import (
    select_latest_history,
    build_latest_vectors,
)
from billwright.operators.cleaning import clean_billing
from billwright.operators.filters import semi_join, build_bitmap_filter
from billwright.operators.pricing import price_usage
from billwright.plans import datasets
from billwright.plans.stages import load_anomaly_model
from billwright.sources.warehouse import Table, Warehouse
from billwright.streaming.runner import build_batch_writer


def track_latest_versions(
    messages: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the latest version and the version count of each resource-day."""
    table = warehouse[datasets.LATEST_UPDATES]
    quarantine_table = warehouse[datasets.STREAMED_UPDATE_QUARANTINE]

    def upsert_versions(new_messages: DataFrame, tag: str) -> None:
        accepted = updates.accepted_updates(new_messages)
        merge_fn = partial(updates.count_versions, accepted)
        run_concurrently(
            warehouse.spark,
            lambda: table.upsert(accepted, updates.RESOURCE_DAY, tag, merge_fn),
            lambda: quarantine_table.append(
                updates.rejected_updates(new_messages), tag
            ),
        )

    return _build_deduplicating_writer(
        "latest_versions", messages, warehouse, upsert_versions
    )


def track_deliveries(
    messages: DataFrame,
    instance_rates: DataFrame,
    region_rates: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Maintain hourly message volume, lateness, billed cost and list cost per provider."""
    table = warehouse[datasets.HOURLY_DELIVERIES]

    def update_deliveries(new_messages: DataFrame, tag: str) -> None:
        priced = price_usage(clean_billing(new_messages), instance_rates, region_rates)
        table.replace(updates.hourly_deliveries(priced, table.read_or_empty()), tag)

    return _build_deduplicating_writer(
        "deliveries", messages, warehouse, update_deliveries
    )


@scratch_scope()
def load_recent_billing(
    billing: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Store each resource's recent months for rescoring, unless already written with ``tag``."""
    billing_table = warehouse[datasets.RECENT_BILLING]
    if not billing_table.has_tag(tag):
        billing_table.replace(select_latest_history(billing), tag)


def track_anomaly_scores(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Rescore each updated resource with the published anomaly model, without retraining it.

    Requires that model and a prior :func:`load_recent_billing`. A resource's window only moves
    forward, so older history is never needed. The recent billing table is not rewritten: the latest
    updates are stored separately and merged on read for the resources in each batch.
    """
    model = load_anomaly_model(warehouse)
    billing_table = warehouse[datasets.RECENT_BILLING]
    billing_table.require_published()
    updates_table = warehouse[datasets.RECENT_UPDATES]
    scores_table = warehouse[datasets.LIVE_ANOMALY_SCORES]

    def rescore(accepted: DataFrame, tag: str) -> None:
        def merge_latest_versions(existing: DataFrame) -> DataFrame:
            return updates.latest_versions(existing.unionByName(accepted))

        updated_ids = accepted.select("resource_id").distinct()
        candidate_filter = build_bitmap_filter(updated_ids, ["resource_id"])

        def read_candidate_rows(table: Table) -> DataFrame:
            return table.read(table.partitions_of(accepted)).filter(candidate_filter)

        updates_table.upsert(accepted, updates.RESOURCE_DAY, tag, merge_latest_versions)
        latest_updates = materialise(read_candidate_rows(updates_table))
        history = materialise(
            updates.apply_updates(read_candidate_rows(billing_table), latest_updates)
        )
        vectors = semi_join(
            materialise(build_latest_vectors(history)), updated_ids, ["resource_id"]
        )
        new_scores = model.score(vectors)
        scores_table.upsert(accepted, ["resource_id"], tag, lambda _: new_scores)

    return build_batch_writer(
        "anomaly_scores", updates.accepted_updates(messages), warehouse, rescore
    )


def _build_deduplicating_writer(
    job_name: str,
    messages: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Like ``build_batch_writer``, but deduplicate messages, however late they are redelivered.

    Seen ids are stored in a table rather than in ``dropDuplicates`` state, which would never expire
    and would send all duplicates of a message to one task. Duplicates share their first-received
    timestamp, so a batch reads only the weekly partitions that its messages fall into.
    """
    seen_table = warehouse[datasets.make_seen_messages_dataset(job_name)]

    def deduplicate(batch_df: DataFrame, tag: str) -> None:
        seen_messages = seen_table.read_or_empty(seen_table.partitions_of(batch_df))
        new_messages = materialise(
            batch_df.distinct().join(seen_messages, "update_id", "left_anti")
        )
        apply_batch(new_messages, tag)
        # Record the ids last, so a batch interrupted earlier reprocesses the same messages.
        seen_table.append(new_messages, tag)

    return build_batch_writer(job_name, messages, warehouse, deduplicate)
