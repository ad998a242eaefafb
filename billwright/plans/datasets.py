"""Definitions of all published tables, with storage layouts suited to their read patterns."""

from dataclasses import replace

from billwright import schemas
from billwright.operators.anomaly.profiles import PROFILE_MEANS_SCHEMA
from billwright.operators.cleaning import add_calendar
from billwright.schemas import to_ddl, select_columns, columns_of_type
from billwright.sources.billing_csv import REJECTED_EXPORT_LINES, REJECTED_LINES
from billwright.sources.warehouse import Dataset

_BY_MONTH = "year * 100 + month"
_BY_MONTH_OF_DATE = "year(date) * 100 + month(date)"
_BY_WEEK_RECEIVED = "unix_seconds(received_at) DIV (7 * 24 * 60 * 60)"

# Provider names can contain any character, so partition directories use a sanitised name and a hash.
_BY_PROVIDER = """coalesce(
    regexp_replace(left(cloud_provider, 40), '[^a-z0-9]', '_')
        || '-' || hex(xxhash64(cloud_provider)),
    'no-provider'
)"""


def _make_csv_dataset(dataset: Dataset) -> Dataset:
    return Dataset(f"{dataset.name}_csv", dataset.schema, "csv")


def make_intermediate_dataset(stage: Dataset) -> Dataset:
    """Define a stage as unsorted Parquet, which is much faster when only downstream jobs read it.

    Features are partitioned by month because the anomaly job reads only the latest months.
    """
    partition_by = _BY_MONTH if stage.name == BILLING_FEATURES.name else None
    return replace(
        stage, format="parquet", order_by=(), partition_by=partition_by, gather=False
    )


def make_seen_messages_dataset(job_name: str) -> Dataset:
    """Define the table of update messages that a streaming job has already consumed."""
    return Dataset(
        f"{job_name}_seen", schemas.UPDATE_METADATA, partition_by=_BY_WEEK_RECEIVED
    )


# Uploads

_FILE_ID = select_columns(schemas.BILLING_FILES, "file_id")
UPLOADED_BILLING = Dataset("uploaded_billing", _FILE_ID | schemas.BILLING_RAW)
UPLOAD_QUARANTINE = Dataset("upload_quarantine", REJECTED_LINES)
EXPORT_QUARANTINE = Dataset("export_quarantine", REJECTED_EXPORT_LINES)

# Stages and extracts

BILLING_CLEAN = Dataset(
    "billing_clean",
    schemas.BILLING_CLEAN,
    "csv",
    order_by=("company", "resource_id", "date"),
    derive=add_calendar,
)
# The job orders rows by resource and date itself, as its windows already require that sort.
BILLING_FEATURES = Dataset("billing_features", schemas.BILLING_FEATURES, "csv")
PROVIDER_EXTRACTS = replace(
    BILLING_CLEAN, name="provider_extracts", partition_by=_BY_PROVIDER
)

# Serving tables. These are sorted instead of partitioned by company, which would produce
# one heavily skewed partition and many small files.

RESOURCES = Dataset("resources", schemas.RESOURCES, order_by=("company", "waste_label"))
DAILY_COSTS = Dataset(
    "daily_costs",
    schemas.DAILY_COSTS,
    order_by=("year", "month", "company", "resource_id", "date"),
    bloom_filters=("resource_id",),
)
MONTHLY_SUMMARY = Dataset(
    "monthly_summary", schemas.MONTHLY_SUMMARY, partition_by=_BY_MONTH
)
WASTE_SUMMARY = Dataset("waste_summary", schemas.WASTE_SUMMARY)

# Models and their results

ANOMALY_MODEL = Dataset("anomaly_model", schemas.ANOMALY_MODEL)
ANOMALY_SCALER = Dataset("anomaly_scaler", schemas.SCALER)
ANOMALY_SCORES = Dataset(
    "anomaly_scores", schemas.ANOMALY_SCORES, order_by=("company", "anomaly_score")
)
ANOMALY_SCORES_CSV = _make_csv_dataset(ANOMALY_SCORES)
ANOMALY_SUMMARY = Dataset("anomaly_summary", schemas.ANOMALY_SUMMARY)
USAGE_PROFILES = Dataset("usage_profiles", PROFILE_MEANS_SCHEMA)
LABEL_PROPOSALS = Dataset("label_proposals", schemas.LABEL_PROPOSALS)
LABEL_ACCURACY = Dataset("label_accuracy", schemas.LABEL_ACCURACY)

FORECAST_MODELS = Dataset("forecast_models", schemas.FORECAST_MODELS)
FORECAST_FAILURES = Dataset(
    "forecast_failures",
    schemas.SERIES_KEY | {"n_points": "bigint", "failure": "string"},
)
FORECASTS = Dataset("forecasts", schemas.FORECASTS, order_by=("company", "date"))
FORECASTS_CSV = _make_csv_dataset(FORECASTS)
FORECAST_TOTALS = Dataset(
    "forecast_totals", {"company": "string", "horizon_total": "double"}
)
BUDGET_ALERTS = Dataset("budget_alerts", schemas.BUDGET_ALERTS)
BUDGET_ALERTS_CSV = _make_csv_dataset(BUDGET_ALERTS)

# Incremental versions of both stages, partitioned by month. They reuse the table names so no job
# can read a stale copy. Per-row update metadata stops an older update overwriting a newer one.

BILLING_LEDGER = Dataset(
    BILLING_CLEAN.name,
    BILLING_CLEAN.schema | schemas.UPDATE_METADATA,
    partition_by=_BY_MONTH,
)
# Written without repartitioning, which would triple the shuffle size for these wide rows.
FEATURE_LEDGER = replace(
    make_intermediate_dataset(BILLING_FEATURES),
    schema=BILLING_FEATURES.schema | schemas.UPDATE_METADATA,
)
FEATURE_MONTHS = Dataset(
    "feature_months",
    select_columns(schemas.BILLING_CLEAN, "resource_id", "year", "month")
    | columns_of_type("bigint", "rows", "day_bits"),
    partition_by=_BY_MONTH,
)
PENDING_UPDATES = Dataset("pending_updates", schemas.BILLING_UPDATES)
UPDATE_QUARANTINE = Dataset(
    "update_quarantine",
    schemas.BILLING_UPDATES | {"reason": "string"},
    partition_by=_BY_WEEK_RECEIVED,
)

# Tables maintained by streaming jobs. A micro-batch rewrites only the affected months or buckets.

STREAMED_BILLING = Dataset("streamed_billing", _FILE_ID | schemas.BILLING_CLEAN)
STREAMED_QUARANTINE = Dataset("streamed_quarantine", REJECTED_LINES)
DAILY_SPEND = Dataset(
    "daily_spend", schemas.DAILY_SPEND, partition_by=_BY_MONTH_OF_DATE
)
COMPANY_SPEND = Dataset(
    "company_spend",
    select_columns(schemas.DAILY_SPEND, "company", "date", "spend"),
    bucket_by="company",
)
BUDGET_BREACHES = Dataset(
    "budget_breaches", schemas.BUDGET_BREACHES, bucket_by="company"
)
RESOURCE_SIGNALS = Dataset(
    "resource_signals",
    schemas.RESOURCE_SIGNALS
    | {"tail": f"array<struct<{to_ddl(schemas.BILLING_CLEAN)}>>"},
    bucket_by="resource_id",
)
ZOMBIE_EPISODES = Dataset(
    "zombie_episodes",
    schemas.ZOMBIE_EPISODES | {"dates": "array<date>"},
    bucket_by="resource_id",
)
LATEST_UPDATES = Dataset(
    "latest_updates",
    BILLING_LEDGER.schema | {"versions": "bigint"},
    partition_by=_BY_MONTH,
)
STREAMED_UPDATE_QUARANTINE = Dataset(
    "streamed_update_quarantine", UPDATE_QUARANTINE.schema
)
HOURLY_DELIVERIES = Dataset("hourly_deliveries", schemas.HOURLY_DELIVERIES)
RECENT_BILLING = Dataset(
    "recent_billing", schemas.BILLING_CLEAN, bucket_by="resource_id"
)
RECENT_UPDATES = Dataset(
    "recent_updates", BILLING_LEDGER.schema, bucket_by="resource_id"
)
LIVE_ANOMALY_SCORES = Dataset(
    "live_anomaly_scores", schemas.DATED_ANOMALY_SCORES, bucket_by="resource_id"
)
