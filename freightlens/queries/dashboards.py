"""Dashboard metrics computed directly from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.models import anomalies, forecast
from freightlens.operators import dashboards
from freightlens.operators.marts import with_state_names
from freightlens.operators.sellers import seller_order_counts
from freightlens.plans.publish import (
    CATEGORY_DAILY,
    EXEC_KPIS,
    REGIONAL_DEMAND,
    SELLER_SCORECARD,
    build_mart,
)
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import materialize
from freightlens.sources.tables import Tables


def monthly_volume_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's order volume with the monthly average."""
    mart = build_mart(EXEC_KPIS, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.monthly_volume_vs_average(mart))


def on_time_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a health rating to each month's on-time rate."""
    mart = build_mart(EXEC_KPIS, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.on_time_health(mart))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs aggregated across all months."""
    mart = build_mart(EXEC_KPIS, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.kpi_tiles(mart))


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 sellers with their tiers and mean score."""
    mart = build_mart(SELLER_SCORECARD, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.seller_leaderboard(mart))


def seller_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment scored sellers into quadrants by review score and on-time rate."""
    mart = build_mart(SELLER_SCORECARD, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.seller_quadrants(mart))


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored sellers in each state."""
    t = Tables(spark, data_dir)
    scored_sellers = seller_order_counts(t.sellers, t.items, t.orders)
    return normalize_numeric_types(dashboards.sellers_by_state(scored_sellers))


def sellers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of scored sellers in each volume tier."""
    t = Tables(spark, data_dir)
    scored_sellers = seller_order_counts(t.sellers, t.items, t.orders)
    return normalize_numeric_types(dashboards.sellers_by_tier(scored_sellers))


def state_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by revenue."""
    mart = build_mart(REGIONAL_DEMAND, Tables(spark, data_dir))
    return normalize_numeric_types(
        dashboards.state_revenue_ranking(with_state_names(mart))
    )


def late_rate_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's late delivery rate with the mean across all states."""
    mart = build_mart(REGIONAL_DEMAND, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.late_rate_vs_national(mart))


def region_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value for each region."""
    mart = build_mart(REGIONAL_DEMAND, Tables(spark, data_dir))
    return normalize_numeric_types(dashboards.region_average_order_value(mart))


def forecast_with_anomalies(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return forecasts with daily anomaly flags for the top categories, or for one of them."""
    daily = materialize(build_mart(CATEGORY_DAILY, Tables(spark, data_dir)))
    top_category_daily = daily.join(
        forecast.top_demand_categories(daily), "category", "left_semi"
    )
    forecasts = forecast.history_and_forecast(top_category_daily, ["category"])
    flags = anomalies.anomaly_flags(daily)
    return normalize_numeric_types(
        dashboards.forecast_with_anomalies(forecasts, flags, category)
    )
