"""Revenue, fulfillment and review metrics per product category.

Order counts are distinct within a category. Sums and means are over item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    min_by,
    struct,
)

from freightlens.functions.arithmetic import (
    percentage,
    rounded_mean,
    share_of_total,
    weighted_sum,
)
from freightlens.functions.bands import Bands
from freightlens.functions.orders import gross_amount, has_status, is_active, mean_days
from freightlens.operators.grain import (
    categorize_items,
    aggregate_items_per_order,
    to_order_grain,
    pooled_mean,
    with_review_totals,
)
from freightlens.runtime import materialize
from freightlens.sources.schemas import HIGHEST_SCORE, LOWEST_SCORE

# Price bands and their exclusive upper bounds, in reais.
PRICE_BANDS = Bands(
    {"Budget (<R$50)": 50, "Mid-Range (R$50-200)": 200, "Premium (R$200-500)": 500},
    rest="Luxury (R$500+)",
)

FULFILLED_STATUSES = ("delivered", "shipped", "invoiced")
STARS = range(LOWEST_SCORE, HIGHEST_SCORE + 1)


def category_revenue(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    top: int = 20,
) -> DataFrame:
    """Return the top categories by active-order revenue. Shares are relative to all categories."""
    # Distinct product and seller counts rule out pre-aggregating the items. Adding the status to
    # the grouping keys forces a reshuffle of the order side, so Spark can split skewed partitions.
    active_orders = to_order_grain(orders.filter(is_active()), "order_status")
    return (
        categorize_items(items, products, categories)
        .join(active_orders, "order_id")
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count_distinct("product_id").alias("unique_products"),
            count_distinct("seller_id").alias("seller_count"),
            weighted_sum("price", "copies").alias("total_product_revenue"),
            weighted_sum("freight_value", "copies").alias("total_freight_revenue"),
            weighted_sum(gross_amount(), "copies").alias("total_revenue"),
            rounded_mean("price", 2, "copies").alias("avg_item_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("pct_of_total_revenue", share_of_total("total_revenue"))
        .orderBy(desc_nulls_first("total_revenue"), "category")
        .limit(top)
    )


def category_fulfillment(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    min_orders: int = 100,
    bottom: int = 25,
) -> DataFrame:
    """Return the categories with the lowest on-time rates among those meeting ``min_orders``.

    Each item is counted once per review.
    """
    fulfilled_orders = to_order_grain(
        orders.filter(has_status(*FULFILLED_STATUSES)),
        "is_delivered",
        "is_on_time",
        "lead_seconds",
    )
    weight = col("copies") * col("item_rows")
    on_time_rate = percentage(count_if("is_on_time"), count_if("is_delivered"))
    return (
        aggregate_items_per_order(
            categorize_items(items, products, categories), "category"
        )
        .join(with_review_totals(fulfilled_orders, reviews), "order_id")
        .groupBy("category")
        .agg(
            count("*").alias("total_orders"),
            mean_days("lead_seconds", weight * col("review_fanout")).alias(
                "avg_lead_time_days"
            ),
            on_time_rate.alias("on_time_rate_pct"),
            pooled_mean("score", 2, weight).alias("avg_review_score"),
            weighted_sum("review_rows", weight).alias("review_count"),
        )
        .filter(col("total_orders") >= min_orders)
        .orderBy(asc_nulls_last("on_time_rate_pct"), "category")
        .limit(bottom)
    )


def category_review_distribution(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    min_reviews: int = 50,
) -> DataFrame:
    """Return the star rating distribution per category, highest average score first.

    Each review is counted once per item. Null and invalid scores are included in the denominator,
    so the percentages may sum to less than 100.
    """
    score = col("review_score")
    review_stats = reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        F.sum(score).alias("score_sum"),
        count(score).alias("score_count"),
        *(count_if(score == stars).alias(f"with_{stars}") for stars in STARS),
    )
    weight = col("copies") * col("item_rows")
    total = weighted_sum("review_rows", weight)
    star_shares = [
        percentage(weighted_sum(f"with_{stars}", weight), total, 1).alias(
            f"pct_{stars}_star"
        )
        for stars in STARS
    ]
    return (
        aggregate_items_per_order(
            categorize_items(items, products, categories), "category"
        )
        .join(
            to_order_grain(orders.filter(is_active())).join(review_stats, "order_id"),
            "order_id",
        )
        .groupBy("category")
        .agg(
            total.alias("total_reviews"),
            *star_shares,
            pooled_mean("score", 2, weight).alias("avg_score"),
        )
        .filter(col("total_reviews") >= min_reviews)
        .orderBy(desc_nulls_first("avg_score"), "category")
    )


def category_price_bands(
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    bands: Bands = PRICE_BANDS,
) -> DataFrame:
    """Aggregate items and revenue by category and price band. Null prices go in the last band."""
    return (
        categorize_items(items, products, categories)
        .groupBy("category", bands.label(col("price")).alias("price_band"))
        .agg(
            count("*").alias("item_count"),
            F.sum("price").alias("revenue_in_band"),
            rounded_mean("price", 2).alias("avg_price"),
        )
        .orderBy("category", bands.position("price_band"))
    )


def top_category_trend(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    top: int = 5,
) -> DataFrame:
    """Return monthly active orders and revenue for the top categories by sales in any status.

    The category ranking and the monthly metrics share a single scan of the items.
    """
    monthly_sales = materialize(
        aggregate_items_per_order(
            categorize_items(items, products, categories), "category", price="price"
        )
        .join(
            to_order_grain(orders.filter(is_active()), "order_month"),
            "order_id",
            "left",
        )
        .groupBy("category", "order_month")
        .agg(
            count("copies").alias("monthly_orders"),
            weighted_sum("price_sum", "copies").alias("monthly_revenue"),
            F.sum("price_sum").alias("all_sales"),
        )
    )
    top_categories = (
        monthly_sales.groupBy("category")
        .agg(F.sum("all_sales").alias("sales"))
        .orderBy(desc_nulls_first("sales"), "category")
        .limit(top)
    )
    return (
        monthly_sales.filter(col("monthly_orders") > 0)
        .drop("all_sales")
        .join(top_categories, "category", "left_semi")
        .orderBy("category", asc_nulls_last("order_month"))
    )


def seller_concentration(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return seller concentration per category, most concentrated first.

    Seller shares are based on the category's shipments for active orders. ``effective_sellers`` is
    the inverse Herfindahl index: the number of equal-sized sellers with the same concentration.
    """
    seller_items = categorize_items(
        items.dropna(subset="seller_id"), products, categories
    )
    total = F.sum("shipments")
    sum_of_squares = F.sum(F.pow("shipments", 2))
    return (
        aggregate_items_per_order(seller_items, "category", "seller_id")
        .join(to_order_grain(orders.filter(is_active())), "order_id")
        .groupBy("category", "seller_id")
        .agg(count("*").alias("shipments"))
        .groupBy("category")
        .agg(
            total.alias("total_shipments"),
            count("*").alias("seller_count"),
            min_by("seller_id", struct(-col("shipments"), "seller_id")).alias(
                "top_seller"
            ),
            percentage(F.max("shipments"), total).alias("top_seller_pct"),
            (F.pow(total, 2) / sum_of_squares).alias("effective_sellers"),
        )
        .orderBy("effective_sellers", "category")
    )
