"""Reconcile service forecasts so they sum to the separately fitted company forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from billwright.functions import exact
from billwright.operators.forecast.series import SERVICE_LEVEL


def reconcile_forecasts(forecasts: DataFrame) -> DataFrame:
    """Allocate each company's future daily forecast in proportion to its service forecasts.

    If all service forecasts are zero, split equally. A window partition holds one row per service.
    """
    company_date_window = Window.partitionBy("company", "date")
    is_service = col("is_service")
    cost = col("forecast_cost")
    return (
        forecasts.filter("is_forecast")
        .withColumn("is_service", col("level") == SERVICE_LEVEL)
        .withColumns(
            {
                "services": count_if(is_service).over(company_date_window),
                "service_total": exact.exact_sum(
                    "if(is_service, forecast_cost, 0)", company_date_window
                ),
                "company_forecast": F.max(when(~is_service, cost)).over(
                    company_date_window
                ),
            }
        )
        .filter(is_service & isnotnull("company_forecast"))
        .selectExpr(
            "company",
            "service",
            "date",
            "services",
            "forecast_cost AS service_forecast",
            "company_forecast",
            """coalesce(
                try_divide(company_forecast * forecast_cost, service_total),
                company_forecast / services
            ) AS reconciled_cost""",
        )
    )
