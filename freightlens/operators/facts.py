"""Fact tables that count each order, item, payment and review exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import float_ratio, weighted_sum
from freightlens.functions.orders import (
    gross_amount,
    seconds_to_days,
    is_active,
    has_purchase_timestamp,
    unrounded_mean_days,
)
from freightlens.operators.grain import (
    categorize_items,
    deduplicate_items,
    deduplicate_payments,
    deduplicate_reviews,
    aggregate_items_per_order,
    to_order_grain,
    aggregate_payments_per_order,
    aggregate_reviews_per_order,
)

#: The bit set in ``rollup_level`` when each dimension is rolled up.
ROLLUP_BITS = {"order_month": 4, "state": 2, "category": 1}
_BUYER_FLAG_COLUMNS = [
    f"stands_for_buyer_{level}" for level in range(2 ** len(ROLLUP_BITS))
]


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build a wide fact table with one row per order, so reports avoid join fan-out."""
    unique_items = deduplicate_items(items, "seller_id", "price", "freight_value")
    item_totals = (
        aggregate_items_per_order(unique_items, "seller_id", gross=gross_amount())
        .groupBy("order_id")
        .agg(
            F.sum("item_rows").alias("item_count"),
            count("seller_id").alias("seller_count"),
            F.sum("gross_sum").alias("items_total"),
        )
    )
    return (
        to_order_grain(
            orders,
            "customer_id",
            "order_date",
            "order_status",
            "lead_seconds",
            "is_late",
        )
        .join(customers, "customer_id", "left")
        .join(item_totals, "order_id", "left")
        .join(
            aggregate_payments_per_order(deduplicate_payments(payments)),
            "order_id",
            "left",
        )
        .join(
            aggregate_reviews_per_order(deduplicate_reviews(reviews)),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "order_date",
            "order_status",
            "customer_unique_id",
            "customer_state",
            zeroifnull("item_count").alias("item_count"),
            zeroifnull("seller_count").alias("seller_count"),
            "items_total",
            col("order_value").alias("paid_total"),
            zeroifnull("review_rows").alias("review_count"),
            float_ratio("score_sum", "score_count").alias("avg_review_score"),
            seconds_to_days("lead_seconds").alias("lead_time_days"),
            "is_late",
        )
    )


def exec_kpis_per_order(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute monthly KPIs over deduplicated paid orders, and the executive mart's overstatement.

    The mart counts an order's revenue once per duplicate row and per review. Both totals are
    computed in a single pass by keeping a duplicate count with each distinct row.
    """
    payment_totals = (
        payments.groupBy("order_id", "payment_sequential", "payment_value")
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("order_value"),
            weighted_sum("payment_value", "count").alias("value_with_copies"),
        )
    )
    review_stats = (
        reviews.groupBy("order_id", "review_id", "review_score")
        .count()
        .groupBy("order_id")
        .agg(avg("review_score").alias("score"), F.sum("count").alias("review_rows"))
    )
    revenue = F.sum("order_value")
    fanout = col("copies") * coalesce("review_rows", lit(1))
    return (
        to_order_grain(
            orders.filter(has_purchase_timestamp()), "order_month", "lead_seconds"
        )
        .join(payment_totals, "order_id")
        .join(review_stats, "order_id", "left")
        .groupBy("order_month")
        .agg(
            count("*").alias("total_orders"),
            revenue.alias("total_revenue"),
            float_ratio(revenue, count("order_value")).alias("avg_order_value"),
            avg("score").alias("avg_review_score"),
            unrounded_mean_days("lead_seconds").alias("avg_lead_time_days"),
            (weighted_sum("value_with_copies", fanout) - revenue).alias(
                "overstated_revenue"
            ),
        )
        .orderBy("order_month")
    )


def demand_rollup(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Compute exact orders, buyers and revenue by month, state and category, with all subtotals.

    A cube with two distinct counts would shuffle each row 24 times. Instead, one category is
    flagged per order, and one row is flagged per buyer in each subtotal. Counting the flags makes
    both counts additive, so only the totals per month, state and category are expanded to the
    eight rollup levels, regardless of the number of buyers.
    """
    unique_items = deduplicate_items(items, "product_id", "price")
    order_categories = aggregate_items_per_order(
        categorize_items(unique_items, products, categories), "category", price="price"
    )
    is_first_category = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    active_orders = to_order_grain(
        orders.filter(is_active() & has_purchase_timestamp()),
        "customer_id",
        "order_month",
    )
    purchases = (
        order_categories.withColumn("stands_for_order", is_first_category)
        .join(active_orders.join(customers, "customer_id"), "order_id")
        .withColumnRenamed("customer_state", "state")
        .groupBy("customer_unique_id", *ROLLUP_BITS)
        .agg(
            count("*").alias("orders_in_category"),
            count_if("stands_for_order").alias("orders"),
            F.sum("price_sum").alias("revenue"),
        )
    )
    base_totals = (
        _add_first_purchase_flags(purchases)
        .groupBy(*ROLLUP_BITS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders_in_category", "orders", "revenue")
            ),
            array(*map(count_if, _BUYER_FLAG_COLUMNS)).alias("buyers_by_level"),
        )
    )

    def is_grouped_by(dimension: str) -> Column:
        return col("rollup_level").bitwiseAND(ROLLUP_BITS[dimension]) == 0

    order_count = when(is_grouped_by("category"), col("orders_in_category")).otherwise(
        col("orders")
    )
    return (
        base_totals.select(
            "*", posexplode("buyers_by_level").alias("rollup_level", "buyers")
        )
        .withColumns(
            {name: when(is_grouped_by(name), col(name)) for name in ROLLUP_BITS}
        )
        .groupBy("rollup_level", *ROLLUP_BITS)
        .agg(
            F.sum(order_count).alias("total_orders"),
            F.sum("buyers").alias("unique_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def _add_first_purchase_flags(purchases: DataFrame) -> DataFrame:
    """Add a flag per rollup level that marks each buyer's first row in each subtotal.

    One sort covers every level that groups by a prefix of its sort keys, so three rotations of
    the dimensions cover all eight. A buyer has at most one row per month, state and category.
    """
    buyer = col("customer_unique_id")
    dimensions = list(ROLLUP_BITS)
    for start in range(len(dimensions)):
        rotation = dimensions[start:] + dimensions[:start]
        buyer_window = Window.partitionBy(buyer).orderBy(*rotation)
        level, is_first = (
            sum(ROLLUP_BITS.values()),
            row_number().over(buyer_window) == 1,
        )
        flags_by_level = {level: is_first}
        for name in rotation:
            level -= ROLLUP_BITS[name]
            is_first |= ~col(name).eqNullSafe(lag(name).over(buyer_window))
            flags_by_level[level] = is_first
        purchases = purchases.withColumns(
            {
                _BUYER_FLAG_COLUMNS[level]: buyer.isNotNull() & flag
                for level, flag in flags_by_level.items()
            }
        )
    return purchases
