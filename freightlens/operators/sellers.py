"""Seller sales, delivery performance, reviews and scores.

Order counts are distinct, but means are computed over item rows, so each order is weighted by the
number of items the seller has in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    lag,
    row_number,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import float_ratio, percentage, weighted_sum
from freightlens.functions.bands import first_match
from freightlens.functions.orders import (
    CARRIER_HANDOFF_COL,
    SECONDS_PER_HOUR,
    gross_amount,
    has_purchase_timestamp,
    is_delivered,
    mean_days,
    seconds_between,
)
from freightlens.operators.grain import (
    aggregate_items_per_order,
    to_order_grain,
    pooled_mean,
    aggregate_reviews_per_order,
    with_review_totals,
)
from freightlens.operators.scoring import (
    DEFAULT_SCORING_CONFIG,
    MIN_SCORED_ORDERS,
    VOLUME_TIERS,
    ScoringConfig,
    composite_score,
    revenue_points,
    review_points,
    score_from_rounded_components,
    get_eligible_sellers,
    with_tier_and_rank,
)

SELLER_COLUMNS = ("seller_id", "seller_city", "seller_state")

# Thresholds below which delivery or reviews are reported as a seller's primary issue.
POOR_ON_TIME_RATE = 70
POOR_REVIEW_SCORE = 3


def _build_shipments(items: DataFrame) -> DataFrame:
    """Aggregate items to one row per order and seller."""
    return aggregate_items_per_order(
        items, "seller_id", gross=gross_amount(), price="price", freight="freight_value"
    )


def _get_delivered_orders(orders: DataFrame) -> DataFrame:
    return to_order_grain(
        orders.filter(is_delivered()), "is_delivered", "is_on_time", "lead_seconds"
    )


def _count_products_per_seller(items: DataFrame) -> DataFrame:
    return items.groupBy("seller_id").agg(
        count_distinct("product_id").alias("unique_products")
    )


def _on_time_rate() -> Column:
    return percentage(count_if("is_on_time"), count_if("is_delivered"))


def _sales_measures() -> dict[str, Column]:
    return {
        "total_orders": count("order_id"),
        "total_revenue": F.sum("gross_sum"),
        "avg_item_price": pooled_mean("price", 2),
        "avg_freight_value": pooled_mean("freight", 2),
    }


def _delivery_measures() -> dict[str, Column]:
    return {
        "delivered_orders": count_if("is_delivered"),
        "on_time_orders": count_if("is_on_time"),
        "on_time_rate_pct": _on_time_rate(),
        "avg_lead_time_days": mean_days(
            "lead_seconds", col("copies") * col("item_rows")
        ),
    }


def _review_measures() -> dict[str, Column]:
    return {
        "avg_review_score": pooled_mean("score", 2, "item_rows"),
        "total_reviews": weighted_sum("review_rows", "item_rows"),
    }


def _aggregate_per_seller(
    shipments: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return shipments.groupBy("seller_id").agg(*agg_exprs)


def seller_sales(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, products, revenue with freight, and mean prices per seller (any status)."""
    return (
        _aggregate_per_seller(_build_shipments(items), _sales_measures())
        .join(_count_products_per_seller(items), "seller_id")
        .join(sellers, "seller_id")
        .select(
            *SELLER_COLUMNS,
            "total_orders",
            "unique_products",
            "total_revenue",
            "avg_item_price",
            "avg_freight_value",
        )
    )


def seller_delivery(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the on-time rate and lead time of each seller's delivered orders.

    Seller IDs missing from the sellers table are included.
    """
    shipments = aggregate_items_per_order(items, "seller_id").join(
        _get_delivered_orders(orders), "order_id"
    )
    return _aggregate_per_seller(shipments, _delivery_measures())


def seller_reviews(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute mean review score and review count per seller, counting a review once per item."""
    shipments = aggregate_items_per_order(items, "seller_id").join(
        aggregate_reviews_per_order(reviews), "order_id"
    )
    return _aggregate_per_seller(shipments, _review_measures())


def _compute_seller_metrics(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, delivery and review measures in one pass.

    Null delivery and review measures default to zero.
    """
    shipments = _build_shipments(items).join(
        _get_delivered_orders(orders), "order_id", "left"
    )
    service_measures = {**_delivery_measures(), **_review_measures()}
    measures = _sales_measures() | {
        name: zeroifnull(measure) for name, measure in service_measures.items()
    }
    metrics = _aggregate_per_seller(with_review_totals(shipments, reviews), measures)
    return sellers.select(*SELLER_COLUMNS).join(metrics, "seller_id")


def seller_scorecard(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Return every seller with enough orders, sorted by rank, with the score and its components."""
    metrics = _compute_seller_metrics(sellers, items, orders, reviews)
    scored_sellers = get_eligible_sellers(
        metrics.join(_count_products_per_seller(items), "seller_id"), scoring
    ).select(
        *SELLER_COLUMNS,
        "total_orders",
        "unique_products",
        "total_revenue",
        "avg_item_price",
        "on_time_rate_pct",
        "avg_lead_time_days",
        "avg_review_score",
        "total_reviews",
        revenue_points().alias("revenue_score_normalized"),
        review_points().alias("review_score_normalized"),
        score_from_rounded_components(scoring).alias("composite_score"),
    )
    return with_tier_and_rank(scored_sellers).orderBy("performance_rank", "seller_id")


def _build_leaderboard(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    scoring: ScoringConfig,
) -> DataFrame:
    columns = [
        *SELLER_COLUMNS,
        "total_orders",
        "on_time_rate_pct",
        "avg_review_score",
        "total_revenue",
    ]
    eligible_sellers = get_eligible_sellers(
        _compute_seller_metrics(sellers, items, orders, reviews).select(*columns),
        scoring,
    )
    return eligible_sellers.select(
        *columns, composite_score(scoring).alias("composite_score")
    )


def top_sellers(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    top: int = 10,
    scoring: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Return the highest-scoring sellers. Unlike in the scorecard, revenue points are unrounded."""
    return (
        _build_leaderboard(sellers, items, orders, reviews, scoring)
        .orderBy(desc_nulls_first("composite_score"), "seller_id")
        .limit(top)
    )


def bottom_sellers(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    bottom: int = 10,
    scoring: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Return the lowest-scoring sellers with their primary issue, scored as in ``top_sellers``."""
    primary_issue = first_match(
        [
            (col("on_time_rate_pct") < POOR_ON_TIME_RATE, "Poor Delivery"),
            (col("avg_review_score") < POOR_REVIEW_SCORE, "Poor Reviews"),
        ],
        otherwise="Low Revenue",
    )
    return (
        _build_leaderboard(sellers, items, orders, reviews, scoring)
        .drop("total_revenue")
        .withColumn("primary_issue", primary_issue)
        .orderBy(asc_nulls_last("composite_score"), "seller_id")
        .limit(bottom)
    )


def _join_orders_with_reviews(
    orders: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Add review totals to orders of any status.

    ``repeats`` is the number of rows an order would have in an unaggregated join to reviews.
    """
    unique_orders = to_order_grain(orders, "is_delivered", "is_on_time", *columns)
    join_fanout = col("copies") * col("review_fanout")
    return with_review_totals(unique_orders, reviews).withColumn("repeats", join_fanout)


def seller_state_performance(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sellers, revenue, reviews and on-time rate by seller state, highest revenue first.

    An order's revenue is counted once for each of its reviews.
    """
    # Several sellers in a state may share an order; count it only on the first seller's row.
    order_state_window = Window.partitionBy("order_id", "seller_state").orderBy(
        "seller_id"
    )
    is_first_seller = col("counts_order")
    on_time_rate = percentage(
        count_if(is_first_seller & col("is_on_time")),
        count_if(is_first_seller & col("is_delivered")),
    )
    return (
        _build_shipments(items)
        .join(sellers, "seller_id")
        .join(_join_orders_with_reviews(orders, reviews), "order_id")
        .withColumn("counts_order", row_number().over(order_state_window) == 1)
        .groupBy("seller_state")
        .agg(
            count_distinct("seller_id").alias("seller_count"),
            count_if(is_first_seller).alias("total_orders"),
            weighted_sum("gross_sum", "repeats").alias("total_revenue"),
            pooled_mean("score", 2, col("copies") * col("item_rows")).alias(
                "avg_review_score"
            ),
            on_time_rate.alias("state_on_time_rate_pct"),
        )
        .orderBy(desc_nulls_first("total_revenue"), asc_nulls_last("seller_state"))
    )


def seller_order_counts(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    min_orders: int = MIN_SCORED_ORDERS,
) -> DataFrame:
    """Return the seller mart's sellers with order count and tier, without the cost of scoring."""
    order_counts = (
        aggregate_items_per_order(items, "seller_id")
        .join(to_order_grain(orders), "order_id")
        .groupBy("seller_id")
        .agg(count("*").alias("total_orders"))
        .filter(col("total_orders") >= min_orders)
        .withColumn("volume_tier", VOLUME_TIERS.label(col("total_orders")))
    )
    return sellers.select(*SELLER_COLUMNS).join(order_counts, "seller_id")


def rank_sellers(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    scoring: ScoringConfig,
    *period_columns: str,
) -> DataFrame:
    """Score and rank sellers using the dashboard definitions, partitioned by ``period_columns``.

    Unlike ``seller_scorecard``, this covers only orders in the orders table, takes deliveries from
    orders of any status, counts revenue once per review and leaves missing measures null.
    """
    review_weight = col("copies") * col("item_rows")
    avg_lead_time = mean_days("lead_seconds", col("repeats") * col("item_rows"))
    metrics = (
        _build_shipments(items)
        .join(
            _join_orders_with_reviews(orders, reviews, "lead_seconds", *period_columns),
            "order_id",
        )
        .groupBy(*period_columns, "seller_id")
        .agg(
            count("*").alias("total_orders"),
            weighted_sum("gross_sum", "repeats").alias("total_revenue"),
            pooled_mean("price", 2, "repeats").alias("avg_item_price"),
            _on_time_rate().alias("on_time_rate_pct"),
            avg_lead_time.alias("avg_lead_time_days"),
            pooled_mean("score", 2, review_weight).alias("avg_review_score"),
            weighted_sum("review_rows", review_weight).alias("total_reviews"),
        )
    )
    seller_metrics = sellers.select(*SELLER_COLUMNS).join(metrics, "seller_id")
    eligible_sellers = get_eligible_sellers(seller_metrics, scoring, period_columns)
    scored_sellers = eligible_sellers.withColumn(
        "composite_score", composite_score(scoring)
    )
    return with_tier_and_rank(scored_sellers, period_columns)


def seller_monthly_scorecard(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    scoring: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Score and rank sellers per purchase month, with the change since their last scored month."""
    dated_orders = orders.filter(has_purchase_timestamp())
    previous_score = lag("composite_score").over(
        Window.partitionBy("seller_id").orderBy("order_month")
    )
    return rank_sellers(
        sellers, items, dated_orders, reviews, scoring, "order_month"
    ).select(
        "order_month",
        "seller_id",
        "total_orders",
        "total_revenue",
        "on_time_rate_pct",
        "avg_review_score",
        "composite_score",
        "performance_rank",
        (col("composite_score") - previous_score).alias("score_change"),
    )


def seller_dispatch_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize missed carrier handoff deadlines per seller.

    The deadline is the latest ``shipping_limit_date`` among the seller's items in the order.
    """
    deadlines = (
        items.dropna(subset=["seller_id", "shipping_limit_date"])
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    dispatched_orders = to_order_grain(
        orders.filter(col(CARRIER_HANDOFF_COL).isNotNull()),
        CARRIER_HANDOFF_COL,
        "is_late",
    )
    is_overdue = col(CARRIER_HANDOFF_COL) > col("deadline")
    total_seconds_overdue = F.sum(
        when(is_overdue, seconds_between("deadline", CARRIER_HANDOFF_COL))
    )
    avg_hours_overdue = float_ratio(
        total_seconds_overdue, count_if(is_overdue) * SECONDS_PER_HOUR
    )
    return (
        deadlines.join(dispatched_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(is_overdue).alias("missed_shipments"),
            count_if("is_late").alias("late_shipments"),
            count_if(is_overdue & col("is_late")).alias("missed_and_late"),
            avg_hours_overdue.alias("avg_hours_overdue"),
        )
    )
