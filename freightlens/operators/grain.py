"""Pre-aggregation of each table to roughly one row per order before joining.

Items, payments and reviews are independent child tables of orders, and any row may be duplicated.
The reports are defined on the raw join of those tables, in which an order with 3 items and
2 reviews fans out to 6 rows. That join is never built. Each table is aggregated separately with
its source row count, and the reports multiply those counts to get weights. After the scan, a
skewed order with millions of rows in every table therefore costs no more than any other, and
distinct orders can be counted with a plain ``count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from freightlens.functions.arithmetic import as_column, rounded_ratio, weighted_sum
from freightlens.functions.orders import is_active, order_columns

UNCATEGORIZED = "Uncategorized"


def to_order_grain(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders, keeping the named columns or measures and a row count in ``copies``.

    Rows of ``orders`` that share an id must be exact duplicates.
    """
    return orders.groupBy("order_id", *order_columns(*columns)).agg(
        count("*").alias("copies")
    )


def aggregate_items_per_order(
    items: DataFrame, *keys: str, **measures: Column | str
) -> DataFrame:
    """Aggregate items by order and ``keys``, with the row count in ``item_rows``.

    Each named measure becomes ``<name>_sum`` and ``<name>_count``, from which ``pooled_mean``
    computes the item-level mean.
    """
    agg_exprs = [count("*").alias("item_rows")]
    for name, measure in measures.items():
        agg_exprs += [
            F.sum(measure).alias(f"{name}_sum"),
            count(measure).alias(f"{name}_count"),
        ]
    return items.groupBy("order_id", *keys).agg(*agg_exprs)


def aggregate_payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum payments into ``order_value`` for each order that has a payment row."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_value"))


def aggregate_reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Compute ``review_rows``, ``score_sum`` and ``score_count`` for each reviewed order."""
    return reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        F.sum("review_score").alias("score_sum"),
        count("review_score").alias("score_count"),
    )


def with_review_totals(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's review totals and ``review_fanout``, the row multiplier of a left join."""
    joined = df.join(aggregate_reviews_per_order(reviews), "order_id", "left")
    return joined.withColumns(
        {
            "review_fanout": coalesce("review_rows", lit(1)),
            "review_rows": zeroifnull("review_rows"),
        }
    )


def pooled_mean(name: str, scale: int, weight: Column | str | None = None) -> Column:
    """Build an aggregate expression for the rounded mean from ``<name>_sum`` and ``<name>_count``."""
    weight = lit(1) if weight is None else as_column(weight)
    return rounded_ratio(
        weighted_sum(f"{name}_sum", weight),
        weighted_sum(f"{name}_count", weight),
        scale,
    )


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Select the item key and ``columns``, then drop duplicate rows."""
    return items.select("order_id", "order_item_id", *columns).distinct()


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    return payments.select("order_id", "payment_sequential", "payment_value").distinct()


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select("order_id", "review_id", "review_score").distinct()


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently answered review for each order.

    Pass the result to a mart in place of the reviews to avoid counting revenue once per review.
    """
    latest_review = F.max(
        struct("review_answer_timestamp", "review_id", "review_score")
    )
    return (
        reviews.groupBy("order_id")
        .agg(latest_review.alias("review"))
        .select("order_id", "review.*")
    )


def categorize_items(
    items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``product_weight_g`` and ``category`` to items, dropping those with no matching product.

    The category is the English name, falling back to the Portuguese name, then ``Uncategorized``.
    """
    join_condition = col("product_category_name") == col("category_name_portuguese")
    category = coalesce(
        "category_name_english", "product_category_name", lit(UNCATEGORIZED)
    )
    product_attributes = products.join(categories, join_condition, "left").select(
        "product_id", "product_weight_g", category.alias("category")
    )
    return items.join(product_attributes, "product_id")


def get_active_paid_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per active, paid order, inner joined to its customer and order value."""
    return (
        to_order_grain(orders.filter(is_active()), "customer_id", *columns)
        .join(customers, "customer_id")
        .join(aggregate_payments_per_order(payments), "order_id")
    )
