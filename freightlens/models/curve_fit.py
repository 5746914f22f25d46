"""Numerical fitting of a single demand series, run inside a Spark task.

The model follows Taylor and Letham, "Forecasting at Scale" (2018):

    demand(t) = trend(t) * (1 + features(t) . effects) + noise

The trend is piecewise linear with fixed changepoints. Slope changes have a sparsity-inducing
Laplace prior, and all other coefficients have normal priors. The fit is the MAP estimate, found
by Gauss-Newton iteration with the Laplace term reweighted at each step.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

#: Number of changepoints, evenly spaced over the first ``CHANGEPOINT_RANGE`` of the history.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
#: Noise grows with the level of demand, so its variance is estimated from recent days only.
NOISE_DAYS = 90

LINE_PRIOR_SCALE = 5.0
HOLIDAY_PRIOR_SCALE = 10.0

MAX_STEPS = 60
MAX_HALVINGS = 12
#: Convergence tolerance: stop when a step improves the log posterior by less than this.
MIN_GAIN = 0.01
#: Floors that keep the equations solvable for flat series and for vanishing slope changes.
MIN_VARIANCE = 1e-10
MIN_SLOPE_CHANGE = 1e-7

#: Schema of a fitted model, in units of orders and days. ``trend_drift`` times the cube of the
#: days ahead is the trend variance added by future slope changes, assuming they resemble past ones.
MODEL_COLUMNS = """
    first_date date, last_date date, history_days long, history_orders long,
    level double, slope double, changepoint_days array<long>, slope_changes array<double>,
    weekly_weights array<double>, yearly_weights array<double>,
    holiday_terms array<string>, holiday_effects array<double>,
    noise_variance double, trend_drift double
"""


def fit_series(
    history: pa.Table,
    weekly_scales: Mapping[str, float],
    yearly_scales: Mapping[str, float],
    changepoint_scale: float,
) -> dict[str, object]:
    """Fit one gap-free daily series and return its ``MODEL_COLUMNS`` values.

    ``weekly_scales`` and ``yearly_scales`` map seasonal feature columns to their prior scales.
    """
    seasonal_scales = {**weekly_scales, **yearly_scales}
    history = history.sort_by("order_date")
    orders = history["actual_orders"].to_numpy()
    peak = max(orders.max(), 1)
    span = max(len(orders) - 1, 1)
    knots = (
        np.linspace(0, CHANGEPOINT_RANGE * span, CHANGEPOINTS + 1)[1:]
        .round()
        .astype(int)
    )
    encoded = history["holiday_term"].combine_chunks().dictionary_encode()
    holiday_terms = encoded.dictionary.to_pylist()
    holidays = encoded.indices.fill_null(-1).to_numpy()[:, None] == np.arange(
        len(holiday_terms)
    )
    trend_coef, effects, fitted = fit_curve(
        _discount_endpoints(orders) / peak,
        np.column_stack(
            [*(history[name].to_numpy() for name in seasonal_scales), holidays]
        ),
        np.array(
            [*seasonal_scales.values(), *[HOLIDAY_PRIOR_SCALE] * len(holiday_terms)]
        ),
        knots / span,
        changepoint_scale,
    )
    slopes = trend_coef[1:] * peak / span
    return {
        "first_date": history["order_date"][0].as_py(),
        "last_date": history["order_date"][-1].as_py(),
        "history_days": len(orders),
        "history_orders": orders.sum(),
        "level": trend_coef[0] * peak,
        "slope": slopes[0],
        "changepoint_days": knots,
        "slope_changes": slopes[1:],
        "weekly_weights": effects[: len(weekly_scales)],
        "yearly_weights": effects[len(weekly_scales) : len(seasonal_scales)],
        "holiday_terms": holiday_terms,
        "holiday_effects": effects[len(seasonal_scales) :],
        "noise_variance": np.mean((orders - fitted * peak)[-NOISE_DAYS:] ** 2),
        "trend_drift": 2 * np.abs(slopes[1:]).mean() ** 2 * CHANGEPOINTS / span / 3,
    }


def _discount_endpoints(orders: np.ndarray) -> np.ndarray:
    """Subtract the fraction of zero-order days from the first and last observations.

    A series begins and ends with a sale by construction, which would bias the trend of a sparse
    series upwards at its end. Series with sales on every day are unchanged.
    """
    demand = orders.astype(float)
    demand[[0, -1]] = np.maximum(demand[[0, -1]] - np.mean(orders == 0), 0)
    return demand


def fit_curve(
    demand: np.ndarray,
    features: np.ndarray,
    effect_scales: np.ndarray,
    changepoints: np.ndarray,
    changepoint_scale: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a series with demand scaled to a peak of 1 and time scaled to [0, 1].

    Returns the trend's coefficients (level, slope, then the change at each changepoint), the
    effect of each feature, and the fitted values.
    """
    n_days = len(demand)
    time = np.linspace(0, 1, n_days)
    basis = np.column_stack(
        [np.ones(n_days), time, np.maximum(time[:, None] - changepoints, 0)]
    )
    trend_size = basis.shape[1]
    change_slice = slice(2, trend_size)
    precision = np.r_[
        [LINE_PRIOR_SCALE**-2] * 2, np.zeros(len(changepoints)), effect_scales**-2.0
    ]

    def evaluate(coefficients: np.ndarray):
        trend = basis @ coefficients[:trend_size]
        lift = 1 + features @ coefficients[trend_size:]
        variance = max(np.mean((demand - trend * lift) ** 2), MIN_VARIANCE)
        cost = (n_days * np.log(variance) + precision @ coefficients**2) / 2
        return (
            cost + np.abs(coefficients[change_slice]).sum() / changepoint_scale,
            trend,
            lift,
            variance,
        )

    best_coef = np.r_[demand.mean(), np.zeros(len(precision) - 1)]
    cost, trend, lift, variance = evaluate(best_coef)
    change_sizes = np.full(len(changepoints), changepoint_scale)
    for _ in range(MAX_STEPS):
        ridge = precision.copy()
        ridge[change_slice] = 1 / (changepoint_scale * change_sizes)
        jacobian = np.hstack([basis * lift[:, None], features * trend[:, None]])
        step = np.linalg.solve(
            jacobian.T @ jacobian + variance * np.diag(ridge),
            jacobian.T @ (demand - trend * lift) - variance * ridge * best_coef,
        )
        for _ in range(MAX_HALVINGS):
            candidate = evaluate(best_coef + step)
            if candidate[0] < cost:
                break
            step /= 2
        else:
            break
        gain = cost - candidate[0]
        best_coef = best_coef + step
        cost, trend, lift, variance = candidate
        if gain < MIN_GAIN:
            break
        change_sizes = np.maximum(np.abs(best_coef[change_slice]), MIN_SLOPE_CHANGE)
    return best_coef[:trend_size], best_coef[trend_size:], trend * lift
