"""Queries on order fulfillment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import fulfillment
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.tables import Tables


def fulfillment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time rate, lead time, approval lag and days early for delivered orders."""
    return normalize_numeric_types(
        fulfillment.fulfillment_kpis(Tables(spark, data_dir).orders)
    )


def monthly_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, on-time rate and lead time by month."""
    return normalize_numeric_types(
        fulfillment.monthly_fulfillment(Tables(spark, data_dir).orders)
    )


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per funnel stage, with approval and delivery durations."""
    return normalize_numeric_types(
        fulfillment.status_funnel(Tables(spark, data_dir).orders)
    )


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delivered orders across lead time buckets."""
    return normalize_numeric_types(
        fulfillment.lead_time_distribution(Tables(spark, data_dir).orders)
    )


def weekend_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fulfillment performance for weekend and weekday purchases."""
    return normalize_numeric_types(
        fulfillment.weekend_fulfillment(Tables(spark, data_dir).orders)
    )
