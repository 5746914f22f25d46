"""Tests for demand forecasting on synthetic series and holdout periods."""

from datetime import date, timedelta

import numpy as np
import pytest

from freightlens.models import forecast
from freightlens.models.forecast import ForecastSettings
from freightlens.plans import export
from freightlens.queries import dashboards, forecasts
from freightlens.queries.plain_sql import expand_subqueries
from tests.builders import make_daily_series
from tests.comparison import connect_duckdb

KEYS = ["category"]
START = date(2016, 9, 1)
WEEKLY_SEASONALITY = np.array([0.2, 0.1, -0.3, -0.2, 0.1, 0.1, 0.0])
BLACK_FRIDAY_OFFSETS = [
    (day - START).days for day in (date(2016, 11, 25), date(2017, 11, 24))
]


def generate_synthetic_demand(days=730, seed=0):
    """Return daily orders (weekly seasonality, Black Friday spikes, noise) and their trend.

    The trend flattens after the first year.
    """
    t = np.arange(days)
    trend = 100 + 0.4 * t - 0.3 * np.maximum(t - 365, 0)
    multiplier = 1 + WEEKLY_SEASONALITY[t % 7] + 1.5 * np.isin(t, BLACK_FRIDAY_OFFSETS)
    return np.random.default_rng(seed).poisson(trend * multiplier), trend


def assert_ordered_bounds(pdf):
    assert (0 <= pdf.lower_bound).all()
    assert (pdf.lower_bound <= pdf.forecast).all() and (
        pdf.forecast <= pdf.upper_bound
    ).all()
    assert np.isfinite(pdf.upper_bound).all()


def test_fourier_terms_use_days_since_epoch(spark, messy_dir):
    features = forecasts.seasonality_features(spark, messy_dir).toPandas()
    epoch_days = np.array(
        [(day - date(1970, 1, 1)).days for day in features.order_date]
    )
    for name, period, harmonics in (("weekly", 7, 3), ("yearly", 365.25, 10)):
        for harmonic in range(1, harmonics + 1):
            angle = 2 * np.pi * harmonic * epoch_days / period
            assert np.allclose(features[f"{name}_sin_{harmonic}"], np.sin(angle))
            assert np.allclose(features[f"{name}_cos_{harmonic}"], np.cos(angle))


def test_decomposition_recovers_known_components(spark):
    orders, trend = generate_synthetic_demand()
    components = forecast.decompose(
        make_daily_series(spark, {"a": orders}), KEYS
    ).toPandas()
    components = components.sort_values("order_date", ignore_index=True)

    assert np.allclose(components.trend, trend, rtol=0.06)
    assert np.allclose(components.weekly_effect[:7], WEEKLY_SEASONALITY, atol=0.02)
    assert np.allclose(components.weekly_effect.rolling(7).sum().dropna(), 0)
    assert np.allclose(components.holiday_effect[BLACK_FRIDAY_OFFSETS], 1.5, atol=0.2)
    assert components.holiday_effect.iloc[-100:].eq(0).all()
    effects = (
        components.weekly_effect + components.yearly_effect + components.holiday_effect
    )
    assert np.allclose(components.fitted, components.trend * (1 + effects))


def test_backtest_excludes_holdout_from_training(spark):
    orders, _ = generate_synthetic_demand()
    (result,) = forecast.backtest(
        make_daily_series(spark, {"a": orders}), KEYS
    ).collect()

    train, holdout = orders[:-90], orders[-90:]
    predictions = forecast.forecast_series(
        make_daily_series(spark, {"a": train}), KEYS
    ).toPandas()
    predictions = predictions.sort_values("order_date")
    in_interval = (predictions.lower_bound <= holdout) & (
        holdout <= predictions.upper_bound
    )
    assert (result.train_days, result.holdout_orders) == (640, holdout.sum())
    assert result.model_mae == pytest.approx(
        np.abs(predictions.forecast - holdout).mean()
    )
    assert result.naive_mae == pytest.approx(
        np.abs(np.resize(train[-7:], 90) - holdout).mean()
    )
    assert result.coverage_pct == pytest.approx(100 * in_interval.mean())
    assert result.model_mae < result.naive_mae and 65 <= result.coverage_pct <= 95


def test_forecast_handles_flat_declining_sparse_and_short_series(spark):
    series = {
        "flat": [7] * 200,
        "falling": range(200, 0, -1),
        "sparse": [1, *[0] * 300, 1],
        "short": np.random.default_rng(1).poisson(20, 180),
        "too_short": [5, *[0] * 177, 5],
    }
    predictions = forecast.forecast_series(
        make_daily_series(spark, series), KEYS
    ).toPandas()
    assert_ordered_bounds(predictions)
    by_series = dict(list(predictions.sort_values("order_date").groupby("category")))
    assert by_series.keys() == series.keys() - {"too_short"}
    for name, group in by_series.items():
        horizon = [START + timedelta(len(series[name]) + day) for day in range(90)]
        assert list(group.order_date) == horizon
    assert (
        by_series["flat"][["forecast", "lower_bound", "upper_bound"]]
        .eq(7)
        .all(axis=None)
    )
    assert by_series["falling"].forecast.iloc[5:].eq(0).all()
    assert by_series["sparse"].forecast.max() <= 0.01
    assert by_series["short"].forecast.between(12, 30).all()


def test_forecast_is_independent_of_other_series_and_row_order(spark):
    orders, _ = generate_synthetic_demand(400)
    expected_df = forecast.forecast_series(
        make_daily_series(spark, {"a": orders}), KEYS
    )
    mixed_df = make_daily_series(spark, {"b": orders[::-1], "a": orders}).orderBy(
        "daily_orders"
    )
    actual_df = forecast.forecast_series(mixed_df.repartition(7), KEYS).where(
        "category = 'a'"
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


def test_saved_models_predict_holidays_from_custom_calendar(spark, tmp_path):
    fair_days = [100, 200, 300]
    holidays_df = spark.createDataFrame(
        [("Fair", START + timedelta(day), -1, 0) for day in fair_days],
        "holiday string, ds date, lower_window int, upper_window int",
    )
    settings = ForecastSettings(horizon_days=60, holidays=holidays_df)
    orders = [
        30 if day in fair_days else 20 if day + 1 in fair_days else 10
        for day in range(250)
    ]
    history_df = forecast.series_history(
        make_daily_series(spark, {"a": orders}), KEYS, settings
    )
    forecast.fit_models(history_df, KEYS, settings).write.parquet(
        str(tmp_path / "models")
    )

    forecast_df = forecast.predict(
        spark.read.parquet(str(tmp_path / "models")), KEYS, settings
    )
    assert [row.forecast for row in sorted(forecast_df.collect())] == [10] * 49 + [
        20,
        30,
    ] + [10] * 9


def test_export_logs_and_skips_short_top_category_without_replacing_it(
    spark, tmp_path, caplog
):
    series = {
        "brief": [90] * 179,
        "steady": [3, *[0] * 178, 3],
        "quiet": [1, *[0] * 200, 1],
    }
    exported = export.export_forecast(
        make_daily_series(spark, series), str(tmp_path), top=2
    ).toPandas()
    assert "Skipped brief: only 179 days" in caplog.text
    assert set(exported.category) == {"steady"}
    history = exported[~exported.is_forecast]
    assert (len(history), len(exported)) == (180, 270)
    assert all(
        history[name].eq(history.actual_orders).all()
        for name in forecast.BOUNDED_COLUMNS
    )
    assert (
        export.read_export(spark, str(tmp_path), export.FORECAST_EXPORT).count() == 270
    )


def test_backtest_beats_naive_baseline_for_high_volume_categories(spark, medium_dir):
    results = forecasts.forecast_backtest(spark, medium_dir).toPandas()
    high_volume = results[(results.train_days >= 540) & (results.holdout_orders >= 450)]
    assert len(high_volume) >= 3
    assert high_volume.model_mae.sum() < high_volume.naive_mae.sum()
    assert 60 <= high_volume.coverage_pct.mean() <= 95


def test_backtest_beats_naive_baseline_for_varied_synthetic_series(spark):
    rng, series = np.random.default_rng(2024), {}
    for i in range(24):
        t = np.arange(rng.integers(560, 900))
        trend = rng.uniform(8, 200) * (1 + rng.uniform(-0.4, 1.5) * t / len(t))
        weekly = rng.uniform(0.7, 1.3, 7)[t % 7]
        yearly = 1 + rng.uniform(0, 0.25) * np.sin(
            2 * np.pi * (t / 365.25 + rng.random())
        )
        series[f"s{i}"] = rng.poisson(
            trend * weekly * yearly * rng.lognormal(0, 0.1, len(t))
        )
    results = forecast.backtest(make_daily_series(spark, series), KEYS).toPandas()
    assert len(results) == 24 and (results.model_mae < results.naive_mae).mean() >= 0.75
    assert 60 <= results.coverage_pct.mean() <= 95


def assert_within_a_factor_of_two(predicted, recent):
    ratios = [
        predicted[key] / level for key, level in recent.items() if key in predicted
    ]
    assert ratios and all(0.5 <= ratio <= 2 for ratio in ratios)


RECENT_LEVELS_SQL = """
    SELECT series, count(DISTINCT order_id) FILTER (order_date > last_day - 90) / 90 AS level
    FROM (
        SELECT *, %s AS series, max(order_date) OVER (PARTITION BY series) AS last_day
        FROM {order_rows}
        JOIN {category_item_rows} USING (order_id)
        LEFT JOIN customers USING (customer_id)
        WHERE active
    )
    GROUP BY 1
    HAVING level >= 2 AND max(order_date) - min(order_date) + 1 >= 540
"""


def test_category_forecasts_stay_within_a_factor_of_two_of_recent_demand(
    spark, medium_dir
):
    predictions = (
        forecasts.demand_forecast(spark, medium_dir).where("is_forecast").toPandas()
    )
    recent = (
        connect_duckdb(medium_dir)
        .execute(expand_subqueries(RECENT_LEVELS_SQL % "category"))
        .fetchall()
    )
    assert_within_a_factor_of_two(
        predictions.groupby("category").forecast.mean(), dict(recent)
    )


def test_state_forecasts_stay_within_a_factor_of_two_of_recent_demand(
    spark, medium_dir
):
    predictions = forecasts.forecast_by_state_category(spark, medium_dir).toPandas()
    recent = connect_duckdb(medium_dir).execute(
        expand_subqueries(RECENT_LEVELS_SQL % "customer_state || category")
    )
    mean_forecasts = predictions.groupby(
        predictions.state + predictions.category
    ).forecast.mean()
    assert_within_a_factor_of_two(mean_forecasts, dict(recent.fetchall()))


def test_fitted_values_track_actuals_for_high_volume_categories(spark, medium_dir):
    components = forecasts.forecast_fit(spark, medium_dir).toPandas()
    assert np.isfinite(components.fitted).all()
    high_volume = [
        pdf
        for _, pdf in components.groupby("category")
        if pdf.actual_orders.mean() >= 2
    ]
    assert high_volume
    for pdf in high_volume:
        assert pdf.fitted.sum() == pytest.approx(pdf.actual_orders.sum(), rel=0.05)
        assert ((pdf.fitted - pdf.actual_orders) ** 2).mean() <= pdf.actual_orders.var(
            ddof=0
        )


def test_forecasts_every_state_category_pair_with_enough_history(spark, messy_dir):
    predictions = forecasts.forecast_by_state_category(spark, messy_dir).toPandas()
    assert_ordered_bounds(predictions)
    pairs_sql = """
        SELECT customer_state, category, max(order_date) - min(order_date) + 1 AS days,
            count(DISTINCT order_id)
        FROM {order_rows}
        JOIN {category_item_rows} USING (order_id)
        JOIN customers USING (customer_id)
        WHERE active AND order_date IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY 1, 2
        HAVING days >= 180
    """
    expected = dict.fromkeys(
        connect_duckdb(messy_dir).execute(expand_subqueries(pairs_sql)).fetchall(), 90
    )
    row_counts = predictions.groupby(
        ["state", "category", "history_days", "history_orders"]
    ).size()
    assert expected and row_counts.to_dict() == expected


def test_anomaly_join_preserves_forecast_rows(spark, messy_dir):
    joined_df = dashboards.forecast_with_anomalies(spark, messy_dir, "tools")
    forecast_df = forecasts.demand_forecast(spark, messy_dir).where(
        "category = 'tools'"
    )
    rows = joined_df.collect()
    assert sorted(
        tuple(row[name] for name in forecast_df.columns) for row in rows
    ) == sorted(forecast_df.collect())
    history = [row for row in rows if not row.is_forecast]
    assert {row.last_actual_date for row in rows} == {
        max(row.order_date for row in history)
    }
    assert all(row.daily_orders >= row.actual_orders for row in history)
    assert max(rows, key=lambda row: row.order_date).anomaly_type is None
