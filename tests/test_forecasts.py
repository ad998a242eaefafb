"""Tests for forecasts, using invariants, a reference solver and spend with a known pattern."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright import schemas
from billwright.operators.forecast import curve, evaluation, model, series
from billwright.operators.forecast.reconciliation import reconcile_forecasts
from billwright.plans import datasets, stages
from tests.support import assert_same_rows, bill, cleaned, day, make_dataframe, values

SERIES_KEY_COLUMNS = list(schemas.SERIES_KEY)


def to_epoch_days(dates):
    return np.array(dates, dtype="datetime64[D]").astype(int)


def build_design_matrix(days, first_day, last_day, changepoints):
    """Build the full design matrix: intercept, slope, changepoint terms, then Fourier terms."""
    terms = [
        np.ones(len(days)),
        *(
            np.maximum(days - c, 0) / (last_day - first_day)
            for c in (first_day, *changepoints)
        ),
    ]
    for period, harmonics in ((7, 3), (365.25, 10), (30.5, 5)):
        for k in range(1, harmonics + 1):
            terms += [
                np.sin(2 * np.pi * k * days / period),
                np.cos(2 * np.pi * k * days / period),
            ]
    return np.column_stack(terms)


def predicted(fit, dates):
    first_day, last_day = to_epoch_days([fit.first_date, fit.last_date])
    design_matrix = build_design_matrix(
        to_epoch_days(dates), first_day, last_day, to_epoch_days(fit.changepoints)
    )
    return (
        fit.y_scale
        * design_matrix
        @ [fit.intercept, fit.slope, *fit.slope_changes, *fit.seasonal]
    )


def fit_reweighted_ridge(design_matrix, target, changepoint_prior_scale=0.15):
    """Estimate coefficients and noise standard deviation by iteratively reweighted ridge regression."""
    changepoint_slice = slice(2, design_matrix.shape[1] - 36)
    prior_scales = np.array([5.0, 5.0] + [10.0] * (design_matrix.shape[1] - 2))
    variance = 0.1
    gram = design_matrix.T @ design_matrix
    rhs = design_matrix.T @ target
    for _ in range(300):
        system = gram * np.outer(prior_scales, prior_scales) + variance * np.eye(
            len(prior_scales)
        )
        coefficients = prior_scales * np.linalg.solve(system, prior_scales * rhs)
        prior_scales[changepoint_slice] = np.sqrt(
            changepoint_prior_scale * np.abs(coefficients[changepoint_slice]) + 1e-12
        )
        sse = np.square(target - design_matrix @ coefficients).sum()
        variance = max((np.sqrt(len(target) ** 2 + 16 * sse) - len(target)) / 8, 1e-9)
    return coefficients, np.sqrt(variance)


def generate_synthetic_spend(offsets, noise):
    signal = (
        100
        + 0.1 * offsets
        + 0.3 * np.maximum(offsets - 400, 0)
        - 20 * (offsets % 7 >= 5)
    )
    return signal + np.random.default_rng(0).normal(0, noise, len(offsets))


def test_forecast_recovers_trend_and_weekly_seasonality_within_noise(spark):
    spend = generate_synthetic_spend(np.arange(1_000), noise=2)
    billing = cleaned(
        spark, (bill(n, cost_usd=cost) for n, cost in enumerate(spend.tolist()))
    )
    result = evaluation.backtest(series.build_company_histories(billing)).first()
    assert result.mae < 2.2 and result.naive_mae > 20 and result.coverage > 0.85
    assert_same_rows(
        model.build_forecast_table(model.fit_all_models(billing)),
        model.build_forecast_table(model.fit_all_models(billing.repartition(5))),
        tolerance=0,
    )


def test_failed_series_are_reported_without_blocking_others(spark, warehouse):
    rows = [bill(0, company="brief"), bill(0), bill(1), bill(0, company="endless")]
    billing = cleaned(spark, [*rows, bill(1, company="endless", cost_usd=float("inf"))])
    stages.forecast(billing, warehouse)
    assert values(warehouse[datasets.FORECASTS].read(), "company") == ["acme"] * 92
    assert sorted(
        values(warehouse[datasets.FORECAST_FAILURES].read(), "company", "failure")
    ) == [
        ("brief", "fewer than 2 dates"),
        ("endless", "spend is not finite"),
    ]
    failed_series = series.get_forecast_status(billing).where("status = 'failed'")
    assert sorted(values(failed_series, "company")) == ["brief", "endless"]


def test_non_convergence_is_reported_as_failure(spark, monkeypatch):
    monkeypatch.setattr(curve, "_MAX_STEPS", 2)
    spend = generate_synthetic_spend(np.arange(500), noise=2).tolist()
    billing = cleaned(spark, (bill(n, cost_usd=cost) for n, cost in enumerate(spend)))
    fitted_models = model.fit_models(series.build_company_histories(billing))
    (failure,) = values(model.failed(fitted_models), "failure")
    assert "did not converge" in failure


def forecast_rows(spark, *rows):
    columns = ("company", "service", "date", "forecast_cost")
    records = [dict(zip(columns, row)) for row in rows]
    for record in records:
        record["level"] = "company" if record["service"] == "ALL" else "service"
        record["is_forecast"] = record["date"] >= day(0)
    return make_dataframe(spark, records, schemas.FORECASTS)


def test_company_forecast_is_split_evenly_when_all_service_forecasts_are_zero(spark):
    rows = [
        ("acme", "ALL", day(0), 9.0),
        *(("acme", service, day(0), 0.0) for service in "abc"),
    ]
    assert (
        values(reconcile_forecasts(forecast_rows(spark, *rows)), "reconciled_cost")
        == [3.0] * 3
    )


@pytest.mark.parametrize("points", [60, 120])
def test_exact_fit_is_preferred_to_a_less_probable_noisy_mode(points):
    days = np.arange(points)
    changepoints = curve.fit_curve(days, np.ones(points), 0.15)["changepoint_days"]
    spend = np.interp(days, changepoints[10:12], [0, 1])
    assert curve.fit_curve(days, spend, 0.15)["noise_sd"] < 1e-5


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 30_000), st.floats(0, 1e12), min_size=2, max_size=120
    )
)
def test_coefficients_are_finite_for_any_series(spend_by_day):
    days, spend = map(np.array, zip(*sorted(spend_by_day.items())))
    assert all(
        np.isfinite(param).all()
        for param in curve.fit_curve(days, spend, 0.15).values()
    )
