"""Queries that build the reporting marts and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from freightlens.operators import facts, marts
from freightlens.operators.frames import count_rows_per_table
from freightlens.plans import publish
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse


def mart_exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive mart: monthly order, service, revenue, review and customer KPIs."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        marts.exec_kpis(t.orders, t.payments, t.reviews).orderBy("order_month")
    )


def mart_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller mart: sales, service metrics, score, tier and rank per seller."""
    t = Tables(spark, data_dir)
    mart_df = marts.seller_scorecard(t.sellers, t.items, t.orders, t.reviews)
    return normalize_numeric_types(mart_df.orderBy("performance_rank", "seller_id"))


def mart_regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regional mart: demand, revenue, late deliveries and reviews per state."""
    t = Tables(spark, data_dir)
    mart_df = marts.regional_demand(t.orders, t.customers, t.payments, t.reviews)
    return normalize_numeric_types(
        mart_df.orderBy(desc_nulls_first("total_revenue"), "state")
    )


def mart_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart used by both models: orders and revenue per day and category."""
    t = Tables(spark, data_dir)
    mart_df = marts.category_daily(t.orders, t.items, t.products, t.categories)
    return normalize_numeric_types(mart_df.orderBy("order_date", "category"))


def regional_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional mart enriched with full state names."""
    return marts.with_state_names(mart_regional_demand(spark, data_dir))


def build_reporting_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four marts as named tables and return their row counts."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "marts"))
    return publish.publish_marts(Tables(spark, data_dir), warehouse)


def view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each mart without publishing it."""
    t = Tables(spark, data_dir)
    marts_by_name = {name: publish.build_mart(name, t) for name in publish.MARTS}
    return count_rows_per_table(marts_by_name, "view_name", "rows")


def view_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the daily mart and read back the forecast input columns by table name."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "marts"))
    publish.publish_mart(publish.CATEGORY_DAILY, Tables(spark, data_dir), warehouse)
    return warehouse.read(
        publish.CATEGORY_DAILY, "order_date", "category", "daily_orders"
    )


def order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a denormalized fact table with one row per order."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "order-facts"))
    return normalize_numeric_types(
        publish.publish_order_facts(Tables(spark, data_dir), warehouse)
    )


def exec_kpis_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs counting each order once, plus the mart's revenue overstatement."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        facts.exec_kpis_per_order(t.orders, t.payments, t.reviews)
    )


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by month, state and category, with all subtotals."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        facts.demand_rollup(t.orders, t.items, t.products, t.categories, t.customers)
    )
