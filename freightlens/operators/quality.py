"""Data-quality checks. They only report: inputs are not modified and findings never raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    zeroifnull,
)

from freightlens.functions.arithmetic import percentage, share_of_total
from freightlens.functions.bands import first_match
from freightlens.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    CARRIER_HANDOFF_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    order_date,
    order_month,
)
from freightlens.operators.frames import merge_summaries
from freightlens.operators.grain import (
    deduplicate_items,
    deduplicate_payments,
    aggregate_payments_per_order,
)


def null_counts(**columns: str) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to its keyword."""
    return [
        count_if(col(column).isNull()).alias(name) for name, column in columns.items()
    ]


def find_duplicate_keys(df: DataFrame, key: str, count_col: str, top: int) -> DataFrame:
    """Return the ``top`` most frequent duplicate values of ``key`` with their counts."""
    return (
        df.groupBy(key)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
        .orderBy(desc(count_col), key)
        .limit(top)
    )


def count_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Return a one-row count of child rows whose ``key`` is null or missing from the parent."""
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_df.select(key).distinct(), key, "left_anti")
        .agg(zeroifnull(F.sum("count")).alias(count_col))
    )


def _order_null_checks() -> list[Column]:
    return [
        count("*").alias("total_orders"),
        *null_counts(
            null_purchase_ts=PURCHASE_COL,
            null_approved_at=APPROVAL_COL,
            null_carrier_date=CARRIER_HANDOFF_COL,
            null_delivered_date=DELIVERY_COL,
            null_estimated_date=ESTIMATED_DELIVERY_COL,
        ),
        percentage(count_if(col(DELIVERY_COL).isNull()), count("*")).alias(
            "pct_undelivered"
        ),
    ]


def _coverage_checks() -> list[Column]:
    return [
        F.min(order_date()).alias("earliest_order"),
        F.max(order_date()).alias("latest_order"),
        count_distinct(order_month()).alias("months_covered"),
    ]


def _timing_checks() -> list[Column]:
    return [
        count_if(col(DELIVERY_COL) < col(PURCHASE_COL)).alias("impossible_deliveries"),
        count_if(col(DELIVERY_COL) < col(CARRIER_HANDOFF_COL)).alias(
            "impossible_carrier_timing"
        ),
    ]


def order_null_profile(orders: DataFrame) -> DataFrame:
    """Count the nulls in each of the five order date columns."""
    return orders.agg(*_order_null_checks())


def order_date_coverage(orders: DataFrame) -> DataFrame:
    """Return the first and last purchase dates and the number of distinct purchase months."""
    return orders.agg(*_coverage_checks())


def count_timestamp_violations(orders: DataFrame) -> DataFrame:
    """Count orders delivered before purchase and orders delivered before carrier handoff."""
    return orders.agg(*_timing_checks())


def product_null_profile(products: DataFrame) -> DataFrame:
    """Count products with a null category, weight or dimensions (using length as a proxy)."""
    return products.agg(
        count("*").alias("total_products"),
        *null_counts(
            null_category="product_category_name",
            null_weight="product_weight_g",
            null_dimensions="product_length_cm",
        ),
    )


def orphaned_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    return count_orphan_rows(items, orders, "order_id", "orphaned_items")


def items_missing_product(items: DataFrame, products: DataFrame) -> DataFrame:
    return count_orphan_rows(items, products, "product_id", "items_missing_product")


def items_missing_seller(items: DataFrame, sellers: DataFrame) -> DataFrame:
    return count_orphan_rows(items, sellers, "seller_id", "items_missing_seller")


def price_sanity(items: DataFrame) -> DataFrame:
    """Count items with a zero price, a negative price or a negative freight charge."""
    return items.agg(
        count_if(col("price") == 0).alias("zero_price_items"),
        count_if(col("price") < 0).alias("negative_price_items"),
        count_if(col("freight_value") < 0).alias("negative_freight_items"),
    )


def audit_summary(
    orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Combine all single-row checks into one row. The order checks share one scan."""
    return merge_summaries(
        orders.agg(*_order_null_checks(), *_coverage_checks(), *_timing_checks()),
        product_null_profile(products),
        orphaned_items(items, orders),
        items_missing_product(items, products),
        items_missing_seller(items, sellers),
        price_sanity(items),
    )


def duplicate_orders(orders: DataFrame, top: int = 10) -> DataFrame:
    return find_duplicate_keys(orders, "order_id", "occurrences", top)


def multi_review_orders(reviews: DataFrame, top: int = 10) -> DataFrame:
    return find_duplicate_keys(reviews, "order_id", "review_count", top)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Count orders per status, most frequent first. Status spellings are not normalized."""
    return (
        orders.groupBy("order_status")
        .agg(count("*").alias("order_count"))
        .withColumn("pct_of_total", share_of_total("order_count"))
        .orderBy(desc("order_count"), asc_nulls_last("order_status"))
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight, with the mismatch type.

    Both inputs are deduplicated, and null amounts are treated as zero.
    """
    item_totals = (
        deduplicate_items(items, "price", "freight_value")
        .groupBy("order_id")
        .agg(F.sum(zeroifnull("price") + zeroifnull("freight_value")).alias("charged"))
    )
    payment_totals = aggregate_payments_per_order(
        deduplicate_payments(payments)
    ).select("order_id", zeroifnull("order_value").alias("paid"))
    difference = zeroifnull("paid") - zeroifnull("charged")
    mismatch_type = first_match(
        [
            (col("charged").isNull(), "no_items"),
            (col("paid").isNull(), "no_payment"),
            (difference > 0, "overpaid"),
            (difference < 0, "underpaid"),
        ]
    )
    return (
        item_totals.join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            zeroifnull("charged").alias("items_total"),
            zeroifnull("paid").alias("paid_total"),
            difference.alias("difference"),
            mismatch_type.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )
