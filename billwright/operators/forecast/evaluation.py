"""Evaluate forecasts against actual spend."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    when,
)

from billwright.functions import exact
from billwright.operators.forecast import model
from billwright.operators.forecast.curve import CHANGEPOINT_PRIOR
from billwright.operators.forecast.series import HORIZON_DAYS
from billwright.schemas import SERIES_KEY

MIN_TRAINING_POINTS = 30
NAIVE_BASELINE_POINTS = 30

# The changepoint prior scales compared during tuning. Larger values allow a more flexible trend.
PRIOR_SETTINGS = {
    "stiff": 0.01,
    "firm": 0.05,
    "standard": CHANGEPOINT_PRIOR,
    "loose": 0.5,
}

_ABS_ERROR_SQL = "abs(spend - forecast_cost)"


def backtest(packed: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Hold out each series' last ``horizon`` days, fit on the rest and score the holdout forecast.

    ``naive_mae`` is the error of always predicting the mean of the last 30 training dates.
    """
    recent_spend = F.slice(
        "history.spend", -NAIVE_BASELINE_POINTS, NAIVE_BASELINE_POINTS
    )
    naive_forecast = (
        aggregate(recent_spend, lit(0.0), lambda acc, spend: acc + spend)
        / NAIVE_BASELINE_POINTS
    )
    models = model.filter_successful_fits(
        model.fit_models(_split_holdout(packed, horizon))
    )
    # If a gap precedes the cutoff, the holdout ends more than one horizon after the training data.
    effective_horizon = datediff(array_max("held_out.date"), "last_date")
    models = model.add_interval_margins(models, effective_horizon).withColumn(
        "naive", naive_forecast
    )
    is_covered = expr("spend BETWEEN forecast_lower AND forecast_upper")
    return (
        model.add_interval_bounds(
            model.predict(model.explode_observed_dates(models, "held_out"))
        )
        .groupBy(*SERIES_KEY, "cutoff", "train_points")
        .agg(
            count("*").alias("test_points"),
            exact.exact_sum("spend").alias("actual_total"),
            exact.round_half_even(exact.mean("abs(spend - naive)"), 6).alias(
                "naive_mae"
            ),
            exact.exact_sum("forecast_cost").alias("forecast_total"),
            exact.mean(_ABS_ERROR_SQL).alias("mae"),
            (count_if(is_covered) / count("*")).alias("coverage"),
        )
    )


def tune_priors(
    packed: DataFrame,
    settings: Mapping[str, float] = PRIOR_SETTINGS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest each series with each named changepoint prior and flag the one with lowest MAE."""
    grid = create_map(*(lit(part) for setting in settings.items() for part in setting))
    trials = _split_holdout(packed, horizon)
    trials = trials.select("*", explode(grid).alias("setting", "changepoint_prior"))
    models = model.filter_successful_fits(
        model.fit_models(trials, col("changepoint_prior"))
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy("mae", "changepoint_prior")
    return (
        model.predict(model.explode_observed_dates(models, "held_out"))
        .groupBy(*SERIES_KEY, "setting", "changepoint_prior", "train_points")
        .agg(
            count("*").alias("test_points"), exact.mean(_ABS_ERROR_SQL, 4).alias("mae")
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def compute_interval_deviations(models: DataFrame) -> DataFrame:
    """Return how far spend lies ``above`` or ``below`` the prediction interval per observed date."""
    spend = exact.round_amount("spend", 4)
    lower = col("forecast_lower")
    upper = col("forecast_upper")
    direction = (
        when(spend > upper, "above").when(spend < lower, "below").otherwise("within")
    )
    excess = spend - greatest(lower, least(spend, upper))
    observations = model.explode_observed_dates(
        model.add_interval_margins(models, horizon=0)
    )
    return model.add_interval_bounds(model.predict(observations)).select(
        *SERIES_KEY,
        "date",
        "spend",
        "forecast_cost",
        lower,
        upper,
        direction.alias("direction"),
        exact.round_half_even(excess, 4).alias("excess"),
    )


def _split_holdout(packed: DataFrame, horizon: int) -> DataFrame:
    """Move each series' last ``horizon`` days from ``history`` to ``held_out``.

    Series left with too few training points are dropped.
    """
    cutoff = col("cutoff")
    return (
        packed.withColumn("cutoff", date_sub(array_max("history.date"), horizon))
        .filter(get("history.date", MIN_TRAINING_POINTS - 1) <= cutoff)
        .withColumns(
            {
                "held_out": F.filter("history", lambda point: point["date"] > cutoff),
                "history": F.filter("history", lambda point: point["date"] <= cutoff),
            }
        )
        .withColumn("train_points", size("history").cast("bigint"))
    )
