"""Combine key metrics from the other reports into one row per company."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from billwright.functions import exact
from billwright.operators.filters import drop_null_rows
from billwright.operators.forecast.budget import horizon_totals

_ZERO_FILL_COLUMNS = [
    "total_cost",
    "waste_cost",
    "est_monthly_savings",
    "active_resources",
    "anomalies",
    "anomalous_cost",
]


def build_company_scorecard(
    companies: DataFrame,
    monthly_summary: DataFrame,
    savings: DataFrame,
    anomaly_scores: DataFrame,
    forecasts: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Summarise spend, savings, anomalies, forecast and alert for each company in ``companies``.

    Each source is aggregated to one row per company first to prevent join fan-out.
    """
    company_metrics = [
        monthly_summary.groupBy("company").agg(
            exact.exact_sum("total_cost").alias("total_cost"),
            exact.exact_sum("total_waste_cost").alias("waste_cost"),
        ),
        savings.groupBy("company").agg(
            exact.exact_sum("est_monthly_savings").alias("est_monthly_savings")
        ),
        anomaly_scores.groupBy("company").agg(
            count("*").alias("active_resources"),
            F.sum("is_anomaly").alias("anomalies"),
            exact.exact_sum("if(is_anomaly = 1, total_30d_cost, 0)").alias(
                "anomalous_cost"
            ),
        ),
        horizon_totals(forecasts).withColumnRenamed("horizon_total", "forecast_90d"),
        alerts.select("company", "alert_month"),
    ]
    company_keys = drop_null_rows(companies, "company").select("company").distinct()
    scorecard = reduce(
        lambda left, right: left.join(right, "company", "left"),
        company_metrics,
        company_keys,
    )
    return scorecard.fillna(0, _ZERO_FILL_COLUMNS)
