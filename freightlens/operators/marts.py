"""Reporting marts that feed the dashboards and models.

The executive, seller and regional marts count an order's revenue once per review.
To count it once, pass ``grain.get_latest_reviews(reviews)``, or see ``facts.exec_kpis_per_order``.
Marts are unsorted; sorting is left to the named queries and exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from freightlens.functions.arithmetic import percentage, rounded_mean, weighted_sum
from freightlens.functions.geography import state_to_region, state_name
from freightlens.functions.orders import is_active, has_purchase_timestamp, mean_days
from freightlens.operators.grain import (
    categorize_items,
    aggregate_items_per_order,
    to_order_grain,
    get_active_paid_orders,
    aggregate_payments_per_order,
    pooled_mean,
    with_review_totals,
)
from freightlens.operators.scoring import DEFAULT_SCORING_CONFIG, ScoringConfig
from freightlens.operators.sellers import rank_sellers


def exec_kpis(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute monthly KPIs over paid orders of any status.

    Customers are counted by account (``customer_id``), not by buyer (``customer_unique_id``).
    """
    dated_orders = to_order_grain(
        orders.filter(has_purchase_timestamp()),
        "customer_id",
        "order_month",
        "is_delivered",
        "is_canceled",
        "is_on_time",
        "lead_seconds",
    )
    fanout = col("copies") * col("review_fanout")
    delivered_count = count_if("is_delivered")
    return (
        with_review_totals(
            dated_orders.join(aggregate_payments_per_order(payments), "order_id"),
            reviews,
        )
        .groupBy("order_month")
        .agg(
            count("*").alias("total_orders"),
            delivered_count.alias("delivered_orders"),
            count_if("is_canceled").alias("canceled_orders"),
            percentage(delivered_count, count("*")).alias("fulfillment_rate_pct"),
            percentage(count_if("is_on_time"), delivered_count).alias(
                "on_time_delivery_rate_pct"
            ),
            mean_days("lead_seconds", fanout).alias("avg_lead_time_days"),
            weighted_sum("order_value", fanout).alias("total_revenue"),
            rounded_mean("order_value", 2, fanout).alias("avg_order_value"),
            pooled_mean("score", 2, "copies").alias("avg_review_score"),
            count_distinct("customer_id").alias("unique_customers"),
        )
    )


def seller_scorecard(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Compute sales, service metrics, score, tier and rank for sellers with enough matched orders."""
    return rank_sellers(sellers, items, orders, reviews, scoring)


def regional_demand(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute demand, revenue, late delivery rate, lead time and review score per customer state."""
    paid_orders = get_active_paid_orders(
        orders, customers, payments, "is_delivered", "is_late", "lead_seconds"
    )
    fanout = col("copies") * col("review_fanout")
    late_rate = percentage(count_if("is_late"), count_if("is_delivered"))
    return (
        with_review_totals(paid_orders, reviews)
        .withColumnRenamed("customer_state", "state")
        .groupBy("state")
        .agg(
            state_to_region(col("state")).alias("region"),
            count("*").alias("total_orders"),
            count_distinct("customer_unique_id").alias("unique_customers"),
            weighted_sum("order_value", fanout).alias("total_revenue"),
            rounded_mean("order_value", 2, fanout).alias("avg_order_value"),
            late_rate.alias("late_delivery_rate_pct"),
            mean_days("lead_seconds", fanout).alias("avg_lead_time_days"),
            pooled_mean("score", 2, "copies").alias("avg_review_score"),
        )
    )


def with_state_names(regional_mart: DataFrame) -> DataFrame:
    """Add full state names to the regional mart, as required by map visualizations."""
    return regional_mart.withColumn("state_name", state_name(col("state")))


def aggregate_daily_sales(
    dated_orders: DataFrame, items: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate order count and revenue, excluding freight, per day and ``keys``.

    ``dated_orders`` has one row per order, with its ``order_date`` and ``copies``. The keys are
    columns of ``items``. Days without sales are omitted.
    """
    return (
        aggregate_items_per_order(items, *keys, price="price")
        .join(dated_orders, "order_id")
        .groupBy("order_date", *keys)
        .agg(
            count("*").alias("daily_orders"),
            weighted_sum("price_sum", "copies").alias("daily_revenue"),
        )
    )


def get_dated_active_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per active order that has a purchase timestamp, with its ``order_date``."""
    return to_order_grain(
        orders.filter(is_active() & has_purchase_timestamp()), "order_date", *columns
    )


def category_daily(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute daily demand per category; a multi-category order is counted in each category."""
    categorized_items = categorize_items(items, products, categories)
    return aggregate_daily_sales(
        get_dated_active_orders(orders), categorized_items, "category"
    )


def seller_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily demand per seller."""
    return aggregate_daily_sales(
        get_dated_active_orders(orders), items.dropna(subset="seller_id"), "seller_id"
    )


def state_category_daily(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Count daily orders per category and customer state, excluding null states."""
    customer_states = customers.select(
        "customer_id", col("customer_state").alias("state")
    ).dropna()
    active_orders = get_dated_active_orders(orders, "customer_id")
    return (
        aggregate_items_per_order(
            categorize_items(items, products, categories), "category"
        )
        .join(active_orders.join(customer_states, "customer_id"), "order_id")
        .groupBy("order_date", "state", "category")
        .agg(count("*").alias("daily_orders"))
    )
