"""Data quality queries for the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import constraints, outliers, quality
from freightlens.plans import audit
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full audit, write its five result tables and return the one-row summary."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "audit"))
    return normalize_numeric_types(
        audit.run_audit(Tables(spark, data_dir), warehouse)[audit.SUMMARY_TABLE]
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, NOT NULL and review score constraint."""
    return constraints.constraint_violations(Tables(spark, data_dir).source_tables())


def order_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each order date column."""
    return normalize_numeric_types(
        quality.order_null_profile(Tables(spark, data_dir).orders)
    )


def product_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with a missing category, weight or dimensions."""
    return quality.product_null_profile(Tables(spark, data_dir).products)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the most duplicate rows."""
    return quality.duplicate_orders(Tables(spark, data_dir).orders)


def multi_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the most reviews, which cause fan-out in joins to reviews."""
    return quality.multi_review_orders(Tables(spark, data_dir).reviews)


def order_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase dates and the number of months with purchases."""
    return quality.order_date_coverage(Tables(spark, data_dir).orders)


def impossible_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose delivery timestamp precedes the purchase."""
    t = Tables(spark, data_dir)
    return quality.count_timestamp_violations(t.orders).select("impossible_deliveries")


def impossible_carrier_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose delivery timestamp precedes the carrier handoff."""
    t = Tables(spark, data_dir)
    return quality.count_timestamp_violations(t.orders).select(
        "impossible_carrier_timing"
    )


def orphaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items with no matching order."""
    t = Tables(spark, data_dir)
    return quality.orphaned_items(t.items, t.orders)


def items_missing_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items with no matching product."""
    t = Tables(spark, data_dir)
    return quality.items_missing_product(t.items, t.products)


def items_missing_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items with no matching seller."""
    t = Tables(spark, data_dir)
    return quality.items_missing_seller(t.items, t.sellers)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders by status."""
    return normalize_numeric_types(
        quality.status_distribution(Tables(spark, data_dir).orders)
    )


def price_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items with a zero price, a negative price or a negative freight charge."""
    return quality.price_sanity(Tables(spark, data_dir).items)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items priced more than three standard deviations from the mean."""
    return normalize_numeric_types(
        outliers.price_outliers(Tables(spark, data_dir).items)
    )


def price_outliers_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's expected price range after iteratively removing all outliers."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        outliers.price_outliers_iterated(t.items, t.products, t.categories)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total differs from their item total plus freight."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(quality.payment_reconciliation(t.items, t.payments))
