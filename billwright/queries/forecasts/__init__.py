"""Spend time series, forecasts and budget alerts."""

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.scratch import materialise
from billwright.operators.forecast import (
    evaluation,
    model,
    reconciliation,
    series,
    shifts,
)
from billwright.plans import datasets, stages
from billwright.queries.common import cleaned, materialise_clean_stage, open_warehouse
from billwright.schemas import SERIES_KEY


def daily_spend_series(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate daily spend at company and company-service level, in long format."""
    return series.build_daily_spend_series(cleaned(spark, tables))


def spend_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect level shifts by segmenting each spend series into periods of stable spend."""
    return shifts.detect_level_shifts(
        series.build_all_histories(cleaned(spark, tables))
    )


def forecast_status(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each spend series can be forecast, is too short or cannot be fitted."""
    return series.get_forecast_status(cleaned(spark, tables))


def forecast_model_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit trend and seasonality to every spend series and save the coefficients."""
    warehouse = open_warehouse(spark, output)
    stages.fit_forecasts(cleaned(spark, tables), warehouse)
    return warehouse[datasets.FORECAST_MODELS].read()


def forecast_from_saved_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Forecast the next 90 days, with a component breakdown, using only saved coefficients."""
    predictions = model.predict(
        model.explode_future_dates(forecast_model_fit(spark, tables, output))
    )
    return predictions.select(
        *SERIES_KEY, "date", "days_ahead", *model.PREDICTION_COMPONENTS, "predicted"
    )


def forecast_spend(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish a 90-day spend forecast with prediction intervals, built from the cleaned stage."""
    warehouse = open_warehouse(spark, output)
    stages.forecast(materialise_clean_stage(tables, warehouse), warehouse)
    return warehouse[datasets.FORECASTS].read()


def reconciled_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile service forecasts so they sum to the company forecast on every future date."""
    return reconciliation.reconcile_forecasts(
        model.compute_point_forecasts(model.fit_all_models(cleaned(spark, tables)))
    )


def unexpected_spend_days(spark: SparkSession, tables: str) -> DataFrame:
    """Flag historical days whose spend falls outside the model's 90% prediction interval."""
    return evaluation.compute_interval_deviations(
        model.fit_all_models(cleaned(spark, tables))
    )


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate accuracy and interval coverage per series, holding out its last 90 days."""
    return evaluation.backtest(series.build_all_histories(cleaned(spark, tables)))


def forecast_prior_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Find the trend flexibility prior that best predicts each company's held-out spend."""
    histories = series.build_company_histories(cleaned(spark, tables))
    return evaluation.tune_priors(histories).drop("level", "service")


def budget_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the first month each company's forecast exceeds its recent baseline by over 20%."""
    warehouse = open_warehouse(spark, output)
    stages.raise_alerts(_build_company_forecasts(spark, tables), warehouse)
    return warehouse[datasets.BUDGET_ALERTS].read()


def _build_company_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return model.compute_point_forecasts(
        model.fit_company_models(cleaned(spark, tables))
    )
