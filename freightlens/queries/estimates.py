"""Approximate queries that trade a small, known error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import estimates
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse


def approx_unique_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per state and month, then roll them up to estimate distinct buyers."""
    t = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "buyer-sketches"))
    sketches = estimates.buyer_sketches(t.orders, t.customers, t.payments)
    return estimates.unique_buyers(warehouse.replace("buyer_sketches", sketches))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order value by state."""
    t = Tables(spark, data_dir)
    return estimates.order_value_quantiles(t.orders, t.customers, t.payments)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lead time percentiles per seller, for setting promised delivery dates."""
    t = Tables(spark, data_dir)
    return estimates.lead_time_percentiles(t.orders, t.items)
