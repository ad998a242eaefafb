"""Individual pipeline steps, for inspecting one rule without running and publishing a whole job.

Most select a few columns from a larger result, so Spark's column pruning skips computing the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwright.cluster.partitioning import sort_with_skew_handling
from billwright.cluster.scratch import materialise
from billwright.functions.ordering import ascending
from billwright.functions.values import ALL
from billwright.operators import cleaning, filters, marts
from billwright.operators.anomaly import model as anomaly_model
from billwright.operators.anomaly.vectors import WINDOW_DAYS
from billwright.operators.features import add_row_signals
from billwright.operators.forecast import model, series
from billwright.plans import datasets
from billwright.queries import anomalies, forecasts
from billwright.queries.common import (
    cleaned,
    load_recent_clean_billing,
    load_billing_features,
)
from billwright.schemas import ANOMALY_RESULT, CALENDAR, RESOURCE_DIMENSIONS, SERIES_KEY

_ROW_KEY = ("date", "resource_id")


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Parse billing dates, dropping rows without a valid date."""
    return cleaned(spark, tables).select(*_ROW_KEY)


def clip_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Clip CPU utilisation, memory utilisation and usage hours to their valid ranges."""
    return cleaned(spark, tables).select(*_ROW_KEY, *cleaning.USAGE_LIMITS)


def floor_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Set negative costs (credits) to 0."""
    return cleaned(spark, tables).select(*_ROW_KEY, "cost_usd")


def impute_storage(spark: SparkSession, tables: str) -> DataFrame:
    """Return storage size, imputing 0 for non-storage services."""
    return cleaned(spark, tables).select(*_ROW_KEY, "service", "storage_gb")


def normalise_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Trim and lowercase dimension values and remove placeholders."""
    return cleaned(spark, tables).select(*_ROW_KEY, *cleaning.NAME_COLUMNS)


def calendar_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Derive calendar columns from each row's date."""
    return cleaned(spark, tables).select(*_ROW_KEY, *CALENDAR)


def sort_billing(spark: SparkSession, tables: str) -> DataFrame:
    """Sort cleaned billing in export order: by company, resource and date, nulls last."""
    return sort_with_skew_handling(
        cleaned(spark, tables), ascending(datasets.BILLING_CLEAN.order_by)
    )


def recent_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned billing for the last 31 days."""
    return load_recent_clean_billing(spark, tables, WINDOW_DAYS)


def cost_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cost per usage hour."""
    return _compute_row_signal(spark, tables, "cost_per_hour")


def idle_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of CPU left unused while a resource is running."""
    return _compute_row_signal(spark, tables, "idle_ratio")


def util_efficiency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the harmonic mean of CPU and memory utilisation."""
    return _compute_row_signal(spark, tables, "util_efficiency")


def weekend_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cost incurred on Saturdays and Sundays."""
    return _compute_row_signal(spark, tables, "weekend_cost")


def reservation_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Flag rows where reserved capacity ran for under 10 hours."""
    return _compute_row_signal(spark, tables, "reservation_gap")


def zombie_signal(spark: SparkSession, tables: str) -> DataFrame:
    """Flag rows where a resource ran for at least 22 hours at under 5% CPU."""
    return _compute_row_signal(spark, tables, "zombie_signal")


def zero_request_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Flag rows where a resource served no requests."""
    return _compute_row_signal(spark, tables, "zero_request_flag")


def rolling_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each resource's rolling mean cost over 7-row and 30-row windows."""
    return load_billing_features(spark, tables).select(
        *_ROW_KEY, "rolling_7d_cost", "rolling_30d_cost"
    )


def rolling_utilisation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each resource's rolling mean CPU and memory utilisation over a 7-row window."""
    return load_billing_features(spark, tables).select(
        *_ROW_KEY, "cpu_7d_avg", "mem_7d_avg"
    )


def rolling_zero_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Count each resource's zero-request rows over a rolling 7-row window."""
    return load_billing_features(spark, tables).select(*_ROW_KEY, "zero_req_7d_sum")


def cost_vs_30d_avg(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ratio of each row's cost to the resource's 30-row rolling mean."""
    return load_billing_features(spark, tables).select(*_ROW_KEY, "cost_vs_30d_avg")


def overprov_signal(spark: SparkSession, tables: str) -> DataFrame:
    """Flag running resources averaging under 30% CPU and 40% memory over a 7-row window."""
    return load_billing_features(spark, tables).select(*_ROW_KEY, "overprov_signal")


def monthly_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Return the resource's total monthly cost on each of its rows."""
    return load_billing_features(spark, tables).select(*_ROW_KEY, "monthly_cost")


def waste_pct(spark: SparkSession, tables: str) -> DataFrame:
    """Compute waste as a percentage of monthly spend per company, provider and service."""
    summary = marts.monthly_summary(cleaned(spark, tables))
    return summary.select(
        "company", "cloud_provider", "service", "year", "month", "waste_pct"
    )


def est_monthly_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the monthly savings from remediating each resource's labelled waste."""
    summary = marts.estimate_savings(cleaned(spark, tables))
    return summary.select("resource_id", *RESOURCE_DIMENSIONS, "est_monthly_savings")


def isolation_forest_score(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each active resource's raw score in [-1, 0); lower is more anomalous."""
    vectors = materialise(anomalies.resource_vectors(spark, tables))
    scores = anomaly_model.fit_model(vectors).with_raw_score(vectors)
    return scores.select("resource_id", "raw_score")


def flag_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each active resource's anomaly score (0 to 1) and anomaly flag."""
    scores, _ = anomaly_model.detect_anomalies(
        anomalies.resource_vectors(spark, tables)
    )
    return scores.select("resource_id", *ANOMALY_RESULT)


def daily_spend_company(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily spend per company."""
    return series.build_company_series(cleaned(spark, tables)).select(
        "company", "date", "spend"
    )


def daily_spend_service(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily spend for each company-service pair billed on at least 30 dates."""
    all_series = forecasts.daily_spend_series(spark, tables)
    return all_series.filter(col("level") == series.SERVICE_LEVEL).drop("level")


def forecast_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Return prediction dates per series: all observed dates plus the 90 days after the last."""
    return model.forecast_calendar(series.build_all_histories(cleaned(spark, tables)))


def forecast_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Predict trend, seasonality and their sum per prediction date, with no flooring or rounding."""
    predictions = model.predict(model.explode_all_dates(_fit_models(spark, tables)))
    return predictions.select(
        *SERIES_KEY, "date", *model.PREDICTION_COMPONENTS, "predicted"
    )


def forecast_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 90% prediction interval for each date in the forecast calendar."""
    forecast_table = model.build_forecast_table(_fit_models(spark, tables))
    return forecast_table.select(
        *SERIES_KEY, "date", "forecast_lower", "forecast_upper"
    )


def _compute_row_signal(
    spark: SparkSession, tables: str, signal_column: str
) -> DataFrame:
    billing = filters.drop_null_rows(cleaned(spark, tables), "resource_id")
    return add_row_signals(billing).select(*_ROW_KEY, signal_column)


def _fit_models(spark: SparkSession, tables: str) -> DataFrame:
    return model.fit_all_models(cleaned(spark, tables))
