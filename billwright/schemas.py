"""Schemas of the tables the library reads and publishes.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and UDFs."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Build a schema in which every named column has the same data type."""
    return dict.fromkeys(names, data_type)


def select_columns(schema: Schema, *names: str) -> dict[str, str]:
    """Select the named columns from a schema, in the order given."""
    return {name: schema[name] for name in names}


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return ``df``, failing fast if any of ``columns`` is missing."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


# Inputs

_RESOURCE_ATTRIBUTES = {
    **columns_of_type(
        "string", "resource_id", "company", "account_id", "cloud_provider", "service"
    ),
    **columns_of_type("string", "instance_type", "region", "environment", "team"),
    "is_reserved": "boolean",
    "storage_gb": "double",
}

BILLING_RAW = {
    "date": "string",
    **_RESOURCE_ATTRIBUTES,
    **columns_of_type("double", "usage_hours", "cpu_utilisation", "memory_utilisation"),
    "get_requests": "bigint",
    **columns_of_type("double", "cost_usd", "waste_score"),
    "waste_label": "string",
}

UPDATE_METADATA = {"update_id": "bigint", "received_at": "timestamp"}

BILLING_UPDATES = UPDATE_METADATA | BILLING_RAW

BILLING_FILES = {"file_id": "bigint", "file_name": "string", "content": "string"}

RESOURCE_CATALOGUE = _RESOURCE_ATTRIBUTES | {
    "waste_label": "string",
    "created_at": "date",
}

INSTANCE_RATES = {
    **columns_of_type("string", "cloud_provider", "instance_type"),
    **columns_of_type("int", "vcpu", "ram"),
    "price": "double",
    "is_default": "boolean",
}

REGION_RATES = {
    **columns_of_type("string", "cloud_provider", "region", "region_name"),
    "cost_multiplier": "double",
    "is_default": "boolean",
}

# Stages

CALENDAR = {
    **columns_of_type("int", "year", "month", "day_of_week"),
    "is_weekend": "boolean",
    **columns_of_type("int", "week_num", "quarter"),
}

BILLING_CLEAN = BILLING_RAW | {"date": "date"} | CALENDAR

BILLING_FEATURES = {
    **BILLING_CLEAN,
    **columns_of_type(
        "double",
        "cost_per_hour",
        "rolling_7d_cost",
        "rolling_30d_cost",
        "cost_vs_30d_avg",
    ),
    **columns_of_type("double", "idle_ratio", "cpu_7d_avg", "mem_7d_avg"),
    "overprov_signal": "int",
    **columns_of_type("double", "util_efficiency", "weekend_cost"),
    **columns_of_type(
        "int",
        "reservation_gap",
        "zombie_signal",
        "zero_request_flag",
        "zero_req_7d_sum",
    ),
    "monthly_cost": "double",
}

# Serving tables

RESOURCES = _RESOURCE_ATTRIBUTES | {"waste_label": "string"}

RESOURCE_DIMENSIONS = columns_of_type(
    "string",
    "company",
    "cloud_provider",
    "service",
    "environment",
    "team",
    "waste_label",
)

DAILY_COSTS = {
    **select_columns(
        BILLING_CLEAN, "date", "resource_id", "company", "cloud_provider", "service"
    ),
    **select_columns(BILLING_CLEAN, "region", "environment", "team"),
    **select_columns(
        BILLING_CLEAN, "usage_hours", "cpu_utilisation", "memory_utilisation"
    ),
    **select_columns(
        BILLING_CLEAN, "get_requests", "cost_usd", "waste_score", "waste_label"
    ),
    **select_columns(
        BILLING_FEATURES, "cost_per_hour", "rolling_7d_cost", "rolling_30d_cost"
    ),
    **select_columns(
        BILLING_FEATURES, "cost_vs_30d_avg", "idle_ratio", "cpu_7d_avg", "mem_7d_avg"
    ),
    **select_columns(
        BILLING_FEATURES, "overprov_signal", "util_efficiency", "weekend_cost"
    ),
    **select_columns(
        BILLING_FEATURES, "reservation_gap", "zombie_signal", "zero_req_7d_sum"
    ),
    **select_columns(CALENDAR, "year", "month", "day_of_week", "is_weekend", "quarter"),
}

MONTHLY_SUMMARY = {
    **select_columns(
        BILLING_CLEAN, "company", "cloud_provider", "service", "year", "month"
    ),
    **columns_of_type(
        "double", "total_cost", "total_waste_cost", "avg_cpu", "avg_memory"
    ),
    "active_resources": "bigint",
    "waste_pct": "double",
}

WASTE_SUMMARY = {
    "resource_id": "string",
    **RESOURCE_DIMENSIONS,
    **columns_of_type(
        "double",
        "total_cost",
        "avg_daily_cost",
        "avg_cpu",
        "avg_memory",
        "avg_waste_score",
    ),
    **columns_of_type(
        "bigint", "days_active", "zombie_days", "overprov_days", "zero_req_days"
    ),
    "weekend_cost": "double",
    "last_seen": "date",
    "est_monthly_savings": "double",
}

# Streaming output tables

DAILY_SPEND = {
    **select_columns(BILLING_CLEAN, "company", "service", "date"),
    "row_count": "bigint",
    **columns_of_type("double", "spend", "waste_spend"),
}

BUDGET_BREACHES = {
    **columns_of_type("string", "company", "billing_month"),
    "baseline_monthly": "double",
    "breach_date": "date",
    **columns_of_type("double", "spend_at_breach", "month_spend"),
}

RESOURCE_SIGNALS = {
    "resource_id": "string",
    "rows_seen": "bigint",
    **select_columns(
        BILLING_FEATURES, "date", "cost_usd", "rolling_7d_cost", "rolling_30d_cost"
    ),
    **select_columns(
        BILLING_FEATURES,
        "cost_vs_30d_avg",
        "cpu_7d_avg",
        "mem_7d_avg",
        "overprov_signal",
    ),
    **select_columns(
        BILLING_FEATURES, "zombie_signal", "reservation_gap", "zero_req_7d_sum"
    ),
}

ZOMBIE_EPISODES = {
    "resource_id": "string",
    **columns_of_type("date", "episode_start", "episode_end"),
    "zombie_days": "bigint",
    "zombie_cost": "double",
}

HOURLY_DELIVERIES = {
    "hour_start": "timestamp",
    "cloud_provider": "string",
    **columns_of_type("bigint", "updates", "backdated", "unpriced"),
    **columns_of_type("double", "billed_cost", "list_cost"),
}

# Anomaly detection

# The ten behavioural features used to compare a resource with the rest of the fleet.
ANOMALY_FEATURES = (
    "cpu_7d_avg",
    "mem_7d_avg",
    "cost_vs_30d_avg",
    "idle_ratio",
    "zombie_signal",
    "zero_req_7d_sum",
    "overprov_signal",
    "util_efficiency",
    "reservation_gap",
    "waste_score",
)

RESOURCE_VECTORS = {
    "resource_id": "string",
    **columns_of_type("double", *ANOMALY_FEATURES, "avg_daily_cost", "total_30d_cost"),
    **RESOURCE_DIMENSIONS,
}

ANOMALY_RESULT = {"anomaly_score": "double", "is_anomaly": "int"}

ANOMALY_SCORES = RESOURCE_VECTORS | ANOMALY_RESULT

DATED_ANOMALY_SCORES = {
    "resource_id": "string",
    "as_of": "date",
    "window_rows": "bigint",
    "total_30d_cost": "double",
    **ANOMALY_RESULT,
}

ANOMALY_SUMMARY = {
    "waste_label": "string",
    **columns_of_type("bigint", "resources", "flagged"),
    **columns_of_type("double", "flagged_pct", "avg_score"),
}

SCALER = {"feature": "string", "median": "double", "scale": "double"}

FOREST_NODES = {
    **columns_of_type("int", "tree_id", "node_id", "depth"),
    "feature": "string",
    "threshold": "double",
    "n_samples": "int",
}

ANOMALY_MODEL = {
    "scaler": f"array<struct<{to_ddl(SCALER)}>>",
    "nodes": f"array<struct<{to_ddl(FOREST_NODES)}>>",
    **columns_of_type("double", "lowest_raw_score", "highest_raw_score"),
}

LABEL_PROPOSALS = {
    **columns_of_type(
        "string", "resource_id", "waste_label", "subset", "predicted_label"
    ),
    "confidence": "double",
}

LABEL_ACCURACY = {
    "waste_label": "string",
    "resources": "bigint",
    "accuracy": "double",
    "model_path": "string",
}

# Forecasting

SERIES_KEY = columns_of_type("string", "level", "company", "service")

FORECAST_MODELS = {
    **SERIES_KEY,
    "n_points": "bigint",
    **columns_of_type("date", "first_date", "last_date"),
    "y_scale": "double",
    "changepoints": "array<date>",
    **columns_of_type("double", "intercept", "slope"),
    **columns_of_type("array<double>", "slope_changes", "seasonal"),
    "noise_sd": "double",
}

FORECASTS = {
    "date": "date",
    **columns_of_type("double", "forecast_cost", "forecast_lower", "forecast_upper"),
    **columns_of_type("double", "trend", "weekly_seasonality", "yearly_seasonality"),
    "key": "string",
    "is_forecast": "boolean",
    **SERIES_KEY,
}

BUDGET_ALERTS = {
    **columns_of_type("string", "company", "alert_month"),
    **columns_of_type("double", "forecast_cost", "baseline_monthly", "overage_pct"),
}
