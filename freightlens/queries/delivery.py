"""Queries on delivery delays, shipping lanes and backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import delivery, logistics
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.tables import Tables


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late delivery rate and how many days late or early orders arrive."""
    return normalize_numeric_types(
        delivery.delivery_performance(Tables(spark, data_dir).orders)
    )


def delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time and delay metrics by customer state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(delivery.delay_by_state(t.orders, t.customers))


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 categories with the highest late delivery rate."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        delivery.delay_by_category(t.orders, t.items, t.products, t.categories)
    )


def seasonal_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time and delay metrics by purchase month."""
    return normalize_numeric_types(
        delivery.seasonal_delay(Tables(spark, data_dir).orders)
    )


def delay_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time, delay and freight cost metrics by product weight band."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        delivery.delay_by_weight(t.orders, t.items, t.products)
    )


def carrier_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lead time into seller handling time and carrier transit time."""
    return normalize_numeric_types(
        delivery.carrier_handoff(Tables(spark, data_dir).orders)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by days of delivery delay."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(delivery.review_score_by_delay(t.orders, t.reviews))


def repeat_rate_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 180-day repeat purchase rates after late and on-time first deliveries."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        delivery.repeat_rate_by_first_delivery(t.orders, t.customers)
    )


def delivery_promise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment in days to each state's promised dates for a 95% on-time rate."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(delivery.promise_calibration(t.orders, t.customers))


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative delivery probability by elapsed days, accounting for open orders."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(delivery.delivery_time_curve(t.orders, t.customers))


def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, delay metrics and lead time percentiles by seller state and customer state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        logistics.shipping_lane_performance(t.orders, t.items, t.sellers, t.customers)
    )


def delay_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time, delay and freight metrics by 250 km seller-to-customer distance band."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(
        logistics.delay_by_distance(
            t.orders, t.items, t.sellers, t.customers, t.geolocation
        )
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, unshipped and overdue orders by day and customer state."""
    t = Tables(spark, data_dir)
    return normalize_numeric_types(logistics.open_order_backlog(t.orders, t.customers))
