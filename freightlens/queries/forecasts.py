"""Queries for demand forecasts, their intermediate steps, and late delivery risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.functions.calendars import holiday_calendar
from freightlens.models import forecast, late_risk
from freightlens.operators import marts, timeseries
from freightlens.plans import export
from freightlens.plans.publish import CATEGORY_DAILY, build_mart
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables

BY_CATEGORY = ["category"]


def _category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(CATEGORY_DAILY, Tables(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the history and a 90-day forecast for the top five categories by order volume."""
    export_dir = output_dir or new_work_dir(spark, "exports")
    return export.export_forecast(_category_daily(spark, data_dir), export_dir)


def top_demand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five categories by order volume for forecasting."""
    return forecast.top_demand_categories(_category_daily(spark, data_dir))


def densify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue per category, zero-filling days without sales."""
    value_cols = ["daily_orders", "daily_revenue"]
    return normalize_numeric_types(
        timeseries.densify_series(
            _category_daily(spark, data_dir), BY_CATEGORY, value_cols
        )
    )


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily orders for the categories with enough history to forecast."""
    return forecast.series_history(_category_daily(spark, data_dir), BY_CATEGORY)


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart with the holiday, if any, that affects each day."""
    return normalize_numeric_types(
        timeseries.holiday_features(
            _category_daily(spark, data_dir), holiday_calendar(spark)
        )
    )


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart with weekly and yearly Fourier terms."""
    return normalize_numeric_types(
        timeseries.seasonality_features(_category_daily(spark, data_dir))
    )


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90 dates following each category's last sale."""
    spans = timeseries.compute_series_spans(
        _category_daily(spark, data_dir), BY_CATEGORY
    )
    future_dates = timeseries.future_calendar(
        spans, forecast.DEFAULT_SETTINGS.horizon_days
    )
    return future_dates.select("category", "order_date")


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible category's history and forecast horizon with holiday features."""
    return normalize_numeric_types(
        forecast.forecast_inputs(_category_daily(spark, data_dir), BY_CATEGORY)
    )


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's past demand into trend, weekly, yearly and holiday components."""
    return forecast.decompose(_category_daily(spark, data_dir), BY_CATEGORY)


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days with an 80% prediction interval for each category with enough history."""
    return forecast.forecast_series(_category_daily(spark, data_dir), BY_CATEGORY)


def forecast_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90-day forecast by state and category, for regional inventory planning."""
    t = Tables(spark, data_dir)
    daily = marts.state_category_daily(
        t.orders, t.items, t.products, t.categories, t.customers
    )
    return forecast.forecast_series(daily, ["state", "category"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's forecast, using its last 90 days as the holdout period."""
    return forecast.backtest(_category_daily(spark, data_dir), BY_CATEGORY)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent order's late delivery probability, training on earlier deliveries."""
    t = Tables(spark, data_dir)
    return late_risk.late_delivery_risk(
        t.orders, t.items, t.customers, t.sellers, t.products
    )
