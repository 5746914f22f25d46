"""Queries on the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators.changes import status_history
from freightlens.plans.incremental import CategoryDailyMart, OrderStore
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the orders snapshot, upsert the change feed in batches, and return the table."""
    t = Tables(spark, data_dir)
    base_dir = output_dir or new_work_dir(spark, "orders")
    order_store = OrderStore(spark, f"{base_dir}/orders")
    order_store.load_snapshot(t.orders)
    order_store.catch_up(t.order_updates)
    return order_store.read()


def incremental_category_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily mart, refresh the months affected by the change feed, and return the mart."""
    t = Tables(spark, data_dir)
    base_dir = output_dir or new_work_dir(spark, "category-daily")
    order_store = OrderStore(spark, f"{base_dir}/orders")
    mart = CategoryDailyMart(order_store, f"{base_dir}/category_daily")
    order_store.load_snapshot(t.orders)
    mart.build(t.items, t.products, t.categories)
    order_store.merge(t.order_updates)
    mart.refresh()
    return normalize_numeric_types(mart.read())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with the time spent in each status."""
    return normalize_numeric_types(
        status_history(Tables(spark, data_dir).order_updates)
    )
