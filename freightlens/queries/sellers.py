"""Seller performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import sellers
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.tables import Tables


def seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, products, revenue and average prices per seller."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(sellers.seller_sales(t.sellers, t.items))


def seller_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate and lead time per seller."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(sellers.seller_delivery(t.items, t.orders))


def seller_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score and review count per seller."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(sellers.seller_reviews(t.items, t.reviews))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers with at least five orders by on-time delivery, reviews and revenue."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.seller_scorecard(t.sellers, t.items, t.orders, t.reviews)
    )


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring sellers."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.top_sellers(t.sellers, t.items, t.orders, t.reviews)
    )


def bottom_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring sellers and the primary issue for each."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.bottom_sellers(t.sellers, t.items, t.orders, t.reviews)
    )


def seller_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, review and on-time delivery metrics by seller state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.seller_state_performance(t.sellers, t.items, t.orders, t.reviews)
    )


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly seller scores and ranks to show performance trends."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.seller_monthly_scorecard(t.sellers, t.items, t.orders, t.reviews)
    )


def seller_dispatch_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missed dispatch deadlines and subsequent late deliveries per seller."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        sellers.seller_dispatch_compliance(t.items, t.orders)
    )
