"""Per-series numerical routines that run inside a task: curve fitting and forecast simulation.

The model follows Taylor and Letham, "Forecasting at Scale" (The American Statistician, 2018):
a piecewise linear trend plus Fourier seasonality plus Gaussian noise. Time is scaled to [0, 1] over
the history, and spend is scaled so that its peak is 1.
"""

from dataclasses import dataclass

import numpy as np

# Each seasonality's period in days and its number of harmonics, in coefficient order.
SEASONALITIES = {"weekly": (7.0, 3), "yearly": (365.25, 10), "monthly": (30.5, 5)}

# The number of potential trend changepoints, and the leading fraction of the history they span.
NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Scales of the priors: Laplace for slope changes, half-Normal for noise, Normal for the others.
CHANGEPOINT_PRIOR = 0.15
LINE_PRIOR = 5.0
SEASONAL_PRIOR = 10.0
NOISE_PRIOR = 0.5

# Without a floor, a perfectly fitted series would drive the noise variance to zero.
_MIN_VARIANCE = 1e-12
_CONVERGENCE_RATIO = 0.1
_TOLERANCE = 1e-6
_MAX_STEPS = 10_000


class NotConvergedError(ValueError):
    """Raised when the search for a series' posterior mode reaches the iteration limit."""


def fit_curve(days: np.ndarray, spend: np.ndarray, changepoint_prior: float) -> dict:
    """Fit a spend series and return the model parameters at the posterior mode (MAP estimate).

    ``days`` must hold at least two ascending dates, as days since the Unix epoch.
    """
    if not np.isfinite(spend).all():
        raise ValueError("spend is not finite")
    y_scale = float(np.abs(spend).max()) or 1.0
    time = (days - days[0]) / (days[-1] - days[0])
    num_eligible = int(CHANGEPOINT_RANGE * len(days))
    changepoint_indices = (
        np.linspace(0, num_eligible - 1, min(NUM_CHANGEPOINTS, num_eligible - 1) + 1)
        .round()
        .astype(int)[1:]
    )

    seasonal_features = _fourier_terms(days)
    prior_scales = np.repeat(
        [LINE_PRIOR, SEASONAL_PRIOR], [2, seasonal_features.shape[1]]
    )
    regression = _Regression(
        smooth=np.column_stack([np.ones(len(days)), time, seasonal_features])
        * prior_scales,
        hinges=np.maximum(time[:, None] - time[changepoint_indices], 0),
        target=spend / y_scale,
        penalty=1 / changepoint_prior,
    )
    mode = regression.mode()
    intercept, slope, *seasonal = mode.smooth * prior_scales
    return {
        "y_scale": y_scale,
        "changepoint_days": days[changepoint_indices],
        "intercept": intercept,
        "slope": slope,
        "slope_changes": mode.changes,
        "seasonal": seasonal,
        "noise_sd": np.sqrt(mode.variance),
    }


def simulate_forecast_deviations(
    slope_changes: np.ndarray,
    noise_sd: float,
    span_days: int,
    horizon: int,
    num_paths: int,
    seed: int,
) -> np.ndarray:
    """Simulate deviations from the forecast, in scaled spend with shape (horizon, num_paths).

    Future changepoints have the same frequency and mean magnitude as those in the history.
    """
    rng = np.random.default_rng(seed)
    deviations = rng.normal(0, noise_sd, (horizon, num_paths))
    if not slope_changes.any():
        return deviations
    num_changepoints = rng.poisson(len(slope_changes) / span_days * horizon * num_paths)
    changepoint_times = rng.uniform(0, horizon, num_changepoints)
    deltas = rng.laplace(0, np.abs(slope_changes).mean() / span_days, num_changepoints)
    flat_indices = changepoint_times.astype(int) * num_paths + rng.integers(
        num_paths, size=num_changepoints
    )

    def accumulate_by_path(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(flat_indices, weights, horizon * num_paths)
            .reshape(horizon, num_paths)
            .cumsum(axis=0)
        )

    days_ahead = np.arange(1, horizon + 1)[:, None]
    return (
        deviations
        + accumulate_by_path(deltas) * days_ahead
        - accumulate_by_path(deltas * changepoint_times)
    )


def _fourier_terms(days: np.ndarray) -> np.ndarray:
    """Return a sine column followed by a cosine column for each harmonic of each seasonality."""
    angles = np.hstack(
        [
            np.outer(days % period * (2 * np.pi / period), np.arange(1, harmonics + 1))
            for period, harmonics in SEASONALITIES.values()
        ]
    )
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(len(days), -1)


@dataclass(frozen=True)
class _PosteriorMode:
    smooth: np.ndarray
    changes: np.ndarray
    variance: float
    loss: float


class _Regression:
    """Fit ``target = smooth @ a + hinges @ b + noise``, with priors a ~ N(0, 1) and b ~ Laplace.

    For a fixed noise variance, a has a closed form, which leaves a small lasso problem in b. For
    fixed coefficients the variance also has a closed form, so the solver alternates between the
    two. Working in the SVD basis of ``smooth`` keeps this numerically stable when a short history
    makes the seasonal terms collinear.
    """

    def __init__(self, smooth, hinges, target, penalty: float) -> None:
        basis, self.strength, self.directions = np.linalg.svd(
            smooth, full_matrices=False
        )
        augmented = np.column_stack([hinges, target])
        self.inside = basis.T @ augmented
        self.outside = np.linalg.qr(augmented - basis @ self.inside, mode="r")
        self.points, self.penalty = len(target), penalty

    def mode(self) -> _PosteriorMode:
        """Return the mode found from a high initial variance, or a near-exact fit with lower loss."""
        modes = [self._climb(1.0)]
        least_squares_variance = self.outside[-1, -1] ** 2 / self.points
        if least_squares_variance < _CONVERGENCE_RATIO * modes[0].variance:
            modes.append(self._climb(max(least_squares_variance, _MIN_VARIANCE)))
        return min(modes, key=lambda mode: mode.loss)

    def _climb(self, variance: float) -> _PosteriorMode:
        slope_changes = np.zeros(self.inside.shape[1] - 1)
        for _ in range(_MAX_STEPS):
            ridge_weights = 1 / (self.strength**2 + variance)
            gram = (
                self.outside.T @ self.outside / variance
                + self.inside.T * ridge_weights @ self.inside
            )
            slope_changes = _solve_lasso(
                gram[:-1, :-1], gram[:-1, -1], self.penalty, slope_changes
            )
            residual_coefs = np.append(-slope_changes, 1)
            weighted_residual = ridge_weights * (self.inside @ residual_coefs)
            rss = (
                np.square(self.outside @ residual_coefs).sum()
                + np.square(variance * weighted_residual).sum()
            )
            sqrt_discriminant = np.sqrt(self.points**2 + 4 * rss / NOISE_PRIOR**2)
            previous_variance = variance
            variance = max(2 * rss / (self.points + sqrt_discriminant), _MIN_VARIANCE)
            if abs(variance - previous_variance) <= _TOLERANCE * previous_variance:
                break
        else:
            raise NotConvergedError("the noise did not converge")
        smooth_coefs = self.directions.T @ (self.strength * weighted_residual)
        loss = (
            self.points * np.log(variance) + rss / variance + variance / NOISE_PRIOR**2
        )
        loss += (
            smooth_coefs @ smooth_coefs + 2 * self.penalty * np.abs(slope_changes).sum()
        )
        return _PosteriorMode(smooth_coefs, slope_changes, variance, loss)


def _solve_lasso(
    gram: np.ndarray, linear_term: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ gram @ x / 2 - linear_term @ x + penalty * sum(|x|)`` by active-set search."""
    x, signs = start.copy(), np.sign(start)
    if not len(x):
        return x
    for _ in range(_MAX_STEPS):
        active = signs.nonzero()[0]
        candidate = np.zeros(len(x))
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (linear_term - penalty * signs)[active]
        )
        sign_flips = (candidate * signs < 0).nonzero()[0]
        if len(sign_flips):
            # Step towards the candidate until a coefficient is zero, and drop it from the active set.
            step_sizes = x[sign_flips] / (x - candidate)[sign_flips]
            x += step_sizes.min() * (candidate - x)
            x[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        neg_gradient = np.where(signs == 0, linear_term - gram @ x, 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= penalty * (1 + _TOLERANCE):
            return x
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise NotConvergedError("the slope changes did not converge")
