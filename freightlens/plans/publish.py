"""Publish the reporting marts so downstream jobs can read them by name without recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlens.operators import facts, marts
from freightlens.operators.frames import count_rows_per_table
from freightlens.runtime import run_concurrently
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse

EXEC_KPIS = "vw_exec_kpis"
SELLER_SCORECARD = "vw_seller_scorecard"
REGIONAL_DEMAND = "vw_regional_demand"
CATEGORY_DAILY = "vw_category_daily_orders"

MARTS = {
    EXEC_KPIS: lambda t: marts.exec_kpis(t.orders, t.payments, t.reviews),
    SELLER_SCORECARD: lambda t: marts.seller_scorecard(
        t.sellers, t.items, t.orders, t.reviews
    ),
    REGIONAL_DEMAND: lambda t: marts.regional_demand(
        t.orders, t.customers, t.payments, t.reviews
    ),
    CATEGORY_DAILY: lambda t: marts.category_daily(
        t.orders, t.items, t.products, t.categories
    ),
}


def build_mart(name: str, tables: Tables) -> DataFrame:
    return MARTS[name](tables)


def publish_mart(name: str, tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write a mart to the warehouse and register it as a temp view under its unqualified name."""
    mart = warehouse.replace(name, build_mart(name, tables))
    mart.createOrReplaceTempView(name)
    return mart


def publish_marts(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Publish all four marts and return the row count of each."""
    published = run_concurrently(
        warehouse.spark, lambda name: publish_mart(name, tables, warehouse), MARTS
    )
    return count_rows_per_table(published, "view_name", "rows")


def publish_order_facts(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the denormalized fact table (one row per order) and return the stored table."""
    order_facts = facts.order_facts(
        tables.orders, tables.customers, tables.items, tables.payments, tables.reviews
    )
    return warehouse.replace("order_facts", order_facts)
