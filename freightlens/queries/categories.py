"""Queries on products and their categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import categories, products
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.tables import Tables


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue, with product range, prices and revenue share."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.category_revenue(t.orders, t.items, t.products, t.categories)
    )


def category_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 categories with the lowest on-time rate, excluding low-volume categories."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.category_fulfillment(
            t.orders, t.items, t.products, t.categories, t.reviews
        )
    )


def category_review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review scores (1-5 stars) for each category."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.category_review_distribution(
            t.orders, t.items, t.products, t.categories, t.reviews
        )
    )


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and revenue by category and price band."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.category_price_bands(t.items, t.products, t.categories)
    )


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders and revenue for the five best-selling categories."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.top_category_trend(t.orders, t.items, t.products, t.categories)
    )


def category_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's supply is among its largest sellers."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        categories.seller_concentration(t.orders, t.items, t.products, t.categories)
    )


def product_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sold product by revenue contribution (ABC) and demand variability (XYZ)."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        products.classify_abc_xyz(t.orders, t.items, t.products)
    )
