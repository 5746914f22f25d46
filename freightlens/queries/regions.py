"""Regional demand queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import regions
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.tables import Tables


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, customers, revenue and typical order value per state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        regions.state_revenue(t.orders, t.customers, t.payments)
    )


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, revenue and order growth per state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        regions.state_monthly_growth(t.orders, t.customers, t.payments)
    )


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer demand with seller supply in each state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        regions.supply_demand_gap(t.orders, t.customers, t.payments, t.sellers, t.items)
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by order volume."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        regions.top_cities(t.orders, t.customers, t.payments)
    )


def region_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state order value and revenue, grouped by region."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        regions.region_order_value(t.orders, t.customers, t.payments)
    )
