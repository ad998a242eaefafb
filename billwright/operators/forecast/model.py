"""Fit all series in parallel and generate predictions from the fitted coefficients.

Each model is stored as one row. Prediction is a native Spark expression over that row, so stored
models can score any dates without a UDF; only fitting and simulation run in Python workers.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pandas_udf,
    shiftrightunsigned,
    size,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
    zip_with,
)

from billwright.functions.exact import round_half_even
from billwright.operators.forecast import curve
from billwright.operators.forecast.series import (
    COMPANY_LEVEL,
    HORIZON_DAYS,
    MIN_FIT_POINTS,
    build_all_histories,
    build_company_histories,
)
from billwright.schemas import (
    FORECASTS,
    FORECAST_MODELS,
    SERIES_KEY,
    to_ddl,
    select_columns,
)

INTERVAL_WIDTH = 0.90
INTERVAL_PATHS = 1_000
KEY_SEPARATOR = "__"

PREDICTION_COMPONENTS = ("trend", *curve.SEASONALITIES)

_FIT_RESULT_SCHEMA = {
    **select_columns(FORECAST_MODELS, "y_scale", "intercept", "slope"),
    **select_columns(FORECAST_MODELS, "slope_changes", "seasonal", "noise_sd"),
    "changepoint_days": "array<int>",
    "failure": "string",
}


def fit_models(
    packed: DataFrame, changepoint_prior: float | Column = curve.CHANGEPOINT_PRIOR
) -> DataFrame:
    """Fit a model to each series' ``history`` array and add the model columns.

    A series that can't be fitted gets null coefficients and the reason in ``failure``, without
    affecting other series. A larger ``changepoint_prior`` makes the trend more flexible.
    """

    @pandas_udf(to_ddl(_FIT_RESULT_SCHEMA))
    def fit(days: pd.Series, spend: pd.Series, prior: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_try_fit_curve, days, spend, prior), columns=list(_FIT_RESULT_SCHEMA)
        )

    days = transform("history.date", lambda date: unix_date(date))
    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    fit_result = fit.asNondeterministic()(days, "history.spend", lit(changepoint_prior))
    return (
        packed.withColumn("fit", fit_result)
        .select("*", "fit.*")
        .withColumns(
            {
                "n_points": size("history").cast("bigint"),
                "first_date": array_min("history.date"),
                "last_date": array_max("history.date"),
                "changepoints": expr(
                    "transform(changepoint_days, d -> date_from_unix_date(d))"
                ),
            }
        )
        .drop("fit", "changepoint_days")
    )


def fit_company_models(billing: DataFrame) -> DataFrame:
    """Fit only the company-level models, which are sufficient for budgets."""
    return filter_successful_fits(fit_models(build_company_histories(billing)))


def fit_all_models(billing: DataFrame) -> DataFrame:
    """Fit company- and service-level models from cleaned billing data."""
    return filter_successful_fits(fit_models(build_all_histories(billing)))


def filter_successful_fits(fit_results: DataFrame) -> DataFrame:
    """Return the series that were fitted successfully."""
    return fit_results.where("failure IS NULL").drop("failure")


def failed(fit_results: DataFrame) -> DataFrame:
    """Return the series that could not be fitted, with the failure reason."""
    return fit_results.where("failure IS NOT NULL").select(
        *SERIES_KEY, "n_points", "failure"
    )


def explode_observed_dates(
    models: DataFrame, points_column: str = "history"
) -> DataFrame:
    """Explode each model into one row per (``date``, ``spend``) entry in ``points_column``."""
    return models.select("*", inline(points_column))


def explode_future_dates(models: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each model into one row per ``date`` in the horizon after its ``last_date``."""
    return models.withColumn("date", explode(_horizon_dates(horizon)))


def explode_all_dates(models: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each model over observed and future dates; ``is_forecast`` flags the latter."""
    model_dates = models.withColumn(
        "date", explode(concat("history.date", _horizon_dates(horizon)))
    )
    return model_dates.withColumn("is_forecast", expr("date > last_date"))


def forecast_calendar(packed: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the prediction dates for each fittable series, without fitting a model."""
    spend = col("history.spend")
    fittable = packed.where(
        (size(spend) >= MIN_FIT_POINTS) & (array_max(spend) < math.inf)
    )
    series_dates = explode_all_dates(
        fittable.withColumn("last_date", array_max("history.date")), horizon
    )
    return series_dates.select(*SERIES_KEY, "date", "is_forecast")


def predict(model_dates: DataFrame) -> DataFrame:
    """Add ``trend``, seasonal components and their sum ``predicted`` (USD) per model and date."""
    components = {"trend": _build_trend_expr()}
    coefficient_offset = 0
    for name, (period, harmonics) in curve.SEASONALITIES.items():
        components[name] = _build_seasonality_expr(
            period, harmonics, coefficient_offset
        )
        coefficient_offset += 2 * harmonics
    return (
        model_dates.withColumns(
            {name: component * col("y_scale") for name, component in components.items()}
        )
        .withColumn("predicted", expr(" + ".join(components)))
        .withColumns(
            {
                "days_ahead": datediff("date", "last_date"),
                "forecast_cost": _clip_and_round_cost("predicted"),
            }
        )
    )


def compute_point_forecasts(
    models: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute fitted and forecast cost for each model, skipping interval simulation."""
    predictions = predict(explode_all_dates(models, horizon))
    return predictions.select(*SERIES_KEY, "date", "is_forecast", "forecast_cost")


def add_interval_margins(
    models: DataFrame,
    horizon: int | Column = HORIZON_DAYS,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Add ``margins``, an array of prediction interval half-widths in USD.

    The first element applies to observed dates and reflects observation noise only. The rest, one
    per future day, are simulated with a seed from the series key. The horizon may vary by model.
    """
    noise_margin = (
        NormalDist().inv_cdf((1 + width) / 2) * col("noise_sd") * col("y_scale")
    )
    rank = math.ceil(width * INTERVAL_PATHS) - 1

    def compute_margins(params: tuple, days: int) -> np.ndarray:
        abs_deviations = np.abs(simulate_deviations(params, days, INTERVAL_PATHS))
        return np.partition(abs_deviations, rank, axis=1)[:, rank].copy()

    @pandas_udf("array<double>")
    def simulate(batch: pd.DataFrame, days: pd.Series) -> pd.Series:
        return pd.Series(map(compute_margins, batch.itertuples(), days), dtype=object)

    has_horizon = isinstance(horizon, Column) or horizon > 0
    future_margins = (
        [simulate(build_uncertainty_params(), lit(horizon))] if has_horizon else []
    )
    return models.withColumn("margins", concat(array(noise_margin), *future_margins))


def add_interval_bounds(predictions: DataFrame) -> DataFrame:
    """Add ``forecast_lower`` and ``forecast_upper`` to predictions that include ``margins``."""
    margin = expr("get(margins, greatest(days_ahead, 0))")
    predicted = col("predicted")
    return predictions.withColumns(
        {
            "forecast_lower": _clip_and_round_cost(predicted - margin),
            "forecast_upper": _clip_and_round_cost(predicted + margin),
        }
    )


def build_forecast_table(
    models: DataFrame, horizon: int = HORIZON_DAYS, width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Build the published table of fitted and forecast spend, with prediction intervals.

    Monthly seasonality is included in the cost but has no column, so the components don't add up.
    """
    key = when(col("level") == COMPANY_LEVEL, col("company")).otherwise(
        concat_ws(KEY_SEPARATOR, "company", "service")
    )
    return (
        add_interval_bounds(
            predict(
                explode_all_dates(add_interval_margins(models, horizon, width), horizon)
            )
        )
        .withColumnsRenamed(
            {"weekly": "weekly_seasonality", "yearly": "yearly_seasonality"}
        )
        .withColumn("key", key)
        .select(*FORECASTS)
    )


def build_uncertainty_params() -> Column:
    """Build a struct of the model parameters required by :func:`simulate_deviations`."""
    return struct(
        "slope_changes",
        "noise_sd",
        "y_scale",
        datediff("last_date", "first_date").alias("span_days"),
        shiftrightunsigned(xxhash64(*SERIES_KEY), 1).alias("seed"),
    )


def simulate_deviations(params: tuple, horizon: int, num_paths: int) -> np.ndarray:
    """Simulate deviations from the forecast in USD, with shape (horizon, num_paths).

    ``params`` holds one model's fields from :func:`build_uncertainty_params`.
    """
    return params.y_scale * curve.simulate_forecast_deviations(
        params.slope_changes,
        params.noise_sd,
        params.span_days,
        horizon,
        num_paths,
        params.seed,
    )


def _try_fit_curve(days: np.ndarray, spend: np.ndarray, prior: float) -> dict:
    empty_result = dict.fromkeys(_FIT_RESULT_SCHEMA)
    if len(days) < MIN_FIT_POINTS:
        return empty_result | {"failure": f"fewer than {MIN_FIT_POINTS} dates"}
    try:
        return empty_result | curve.fit_curve(days, spend, prior)
    except (ValueError, np.linalg.LinAlgError) as error:
        return empty_result | {"failure": str(error)}


def _horizon_dates(horizon: int) -> Column:
    return expr(
        f"transform(sequence(1, {horizon}), ahead -> date_add(last_date, ahead))"
    )


def _build_trend_expr() -> Column:
    changepoint_terms = zip_with(
        "slope_changes",
        "changepoints",
        lambda delta, changepoint: delta
        * greatest(datediff("date", changepoint), lit(0)),
    )
    linear_term = col("slope") * datediff("date", "first_date")
    growth = aggregate(changepoint_terms, linear_term, lambda acc, term: acc + term)
    return col("intercept") + growth / datediff("last_date", "first_date")


def _build_seasonality_expr(
    period: float, harmonics: int, coefficient_offset: int
) -> Column:
    angle = f"pmod(unix_date(date), {period}D) * {2 * math.pi / period}D"
    fourier_basis = [
        f"{func}({angle} * {k})"
        for k in range(1, harmonics + 1)
        for func in ("sin", "cos")
    ]
    terms = (
        f"seasonal[{i}] * {basis}"
        for i, basis in enumerate(fourier_basis, coefficient_offset)
    )
    return expr(" + ".join(terms))


def _clip_and_round_cost(amount: Column | str) -> Column:
    return round_half_even(greatest(amount, lit(0.0)), 4)
