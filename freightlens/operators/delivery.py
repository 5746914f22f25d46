"""Delivery delay metrics by location, time period and product.

An order is late if it is delivered on a day after its estimated delivery date. Orders without an
estimated date are never late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    greatest,
    lead,
    least,
    lit,
    month,
    product,
    row_number,
    rpad,
    trunc,
    when,
)

from freightlens.functions.arithmetic import (
    decimal_literal,
    float_ratio,
    percentage,
    rounded_mean,
)
from freightlens.functions.bands import Bands
from freightlens.functions.orders import (
    DELIVERY_COL,
    CARRIER_HANDOFF_COL,
    LOW_REVIEW_SCORES,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    truncate_to_day,
    days_late,
    is_active,
    is_completed,
    has_purchase_timestamp,
    is_delivered,
    is_late,
    is_on_time,
    lead_seconds,
    mean_days,
    order_date,
    seconds_between,
    unrounded_mean_days,
)
from freightlens.operators.frames import with_group_stats, with_summary
from freightlens.operators.grain import (
    categorize_items,
    deduplicate_reviews,
    aggregate_items_per_order,
    to_order_grain,
    pooled_mean,
)
from freightlens.runtime import materialize
from freightlens.sources.schemas import HIGHEST_SCORE, LOWEST_SCORE

# Product weight bands and their exclusive upper bounds, in grams.
WEIGHT_BANDS = Bands(
    {
        "Ultra Light (<200g)": 200,
        "Light (200g-1kg)": 1_000,
        "Medium (1kg-5kg)": 5_000,
        "Heavy (5kg-15kg)": 15_000,
    },
    rest="Very Heavy (15kg+)",
)

MONTH_NAME_WIDTH = 9


def _completed_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return to_order_grain(
        orders.filter(is_completed()), "lead_seconds", "is_late", *columns
    )


def _delay_measures(weight: Column | str) -> list[Column]:
    """Build the weighted mean lead time and unweighted late rate over order-grain rows."""
    return [
        mean_days("lead_seconds", weight).alias("avg_lead_time_days"),
        percentage(count_if("is_late"), count("*")).alias("late_rate_pct"),
    ]


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Summarize completed orders in one row: counts, late rate and mean days late or early."""
    return orders.filter(is_completed()).agg(
        count("*").alias("total_delivered"),
        count_if(is_on_time()).alias("on_time"),
        count_if(is_late()).alias("late"),
        percentage(count_if(is_late()), count("*")).alias("late_rate_pct"),
        rounded_mean(when(is_late(), days_late()), 1).alias("avg_days_late"),
        rounded_mean(when(is_on_time(), -days_late()), 1).alias("avg_days_early"),
    )


def delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lead time and delay metrics per customer state, highest late rate first.

    Despite its name, ``avg_days_late_for_late_orders`` is a mean over all orders, with on-time
    orders counted as zero days.
    """
    delay_days = greatest("days_late", lit(0))
    return (
        _completed_orders(orders, "customer_id", "days_late")
        .join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            count("*").alias("total_orders"),
            *_delay_measures("copies"),
            rounded_mean(delay_days, 1, "copies").alias(
                "avg_days_late_for_late_orders"
            ),
        )
        .orderBy(desc("late_rate_pct"), asc_nulls_last("customer_state"))
    )


def delay_by_category(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    min_orders: int = 50,
    top: int = 25,
) -> DataFrame:
    """Return the categories with the highest late rates.

    Means are over items, and an order can count toward multiple categories.
    """
    item_totals = aggregate_items_per_order(
        categorize_items(items, products, categories),
        "category",
        weight="product_weight_g",
    )
    return (
        item_totals.join(_completed_orders(orders), "order_id")
        .groupBy(col("category").alias("product_category"))
        .agg(
            count("*").alias("total_orders"),
            *_delay_measures(col("copies") * col("item_rows")),
            pooled_mean("weight", 0, "copies").alias("avg_product_weight_g"),
        )
        .filter(col("total_orders") >= min_orders)
        .orderBy(desc("late_rate_pct"), "product_category")
        .limit(top)
    )


def seasonal_delay(orders: DataFrame) -> DataFrame:
    """Return lead time and late rate per purchase month. Month names are padded to equal width."""
    month_name = rpad(date_format("order_month", "MMMM"), MONTH_NAME_WIDTH, " ")
    return (
        _completed_orders(orders, "order_month")
        .groupBy("order_month")
        .agg(count("*").alias("orders_placed"), *_delay_measures("copies"))
        .select(
            date_format("order_month", "yyyy-MM").alias("purchase_month"),
            month("order_month").alias("month_num"),
            month_name.alias("month_name"),
            "orders_placed",
            "avg_lead_time_days",
            "late_rate_pct",
        )
        .orderBy(asc_nulls_last("purchase_month"))
    )


def delay_by_weight(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    bands: Bands = WEIGHT_BANDS,
) -> DataFrame:
    """Return lead time, late rate and freight per weight band, excluding null weights."""
    weight = col("product_weight_g")
    product_bands = products.filter(weight.isNotNull()).select(
        "product_id", bands.label(weight).alias("weight_bucket")
    )
    return (
        aggregate_items_per_order(
            items.join(product_bands, "product_id"),
            "weight_bucket",
            freight="freight_value",
        )
        .join(_completed_orders(orders), "order_id")
        .groupBy("weight_bucket")
        .agg(
            count("*").alias("order_count"),
            *_delay_measures(col("copies") * col("item_rows")),
            pooled_mean("freight", 2, "copies").alias("avg_freight_charge"),
        )
        .orderBy(bands.position("weight_bucket"))
    )


def carrier_handoff(orders: DataFrame) -> DataFrame:
    """Return one row splitting lead time into seller processing and carrier transit time.

    Each mean skips orders missing either of its timestamps, so the parts may not sum to the total.
    """
    seller_seconds = seconds_between(PURCHASE_COL, CARRIER_HANDOFF_COL)
    raw_pct = 100 * float_ratio(
        unrounded_mean_days(seller_seconds), unrounded_mean_days(lead_seconds())
    )
    # Cast to decimal first so that floating-point error cannot round an exact half the wrong way.
    seller_pct = F.round(raw_pct.cast("decimal(38,10)"), 1)
    return orders.filter(is_delivered()).agg(
        mean_days(seller_seconds).alias("avg_seller_processing_days"),
        mean_days(seconds_between(CARRIER_HANDOFF_COL, DELIVERY_COL)).alias(
            "avg_carrier_transit_days"
        ),
        mean_days(lead_seconds()).alias("avg_total_lead_time_days"),
        seller_pct.alias("pct_time_in_seller_hands"),
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate valid review scores by days late (negative if early). Duplicates count once."""
    score = col("review_score")
    review_stats = (
        deduplicate_reviews(reviews.filter(score.between(LOWEST_SCORE, HIGHEST_SCORE)))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum(score).alias("score_sum"),
            count_if(score.isin(*LOW_REVIEW_SCORES)).alias("poor"),
        )
    )
    return (
        to_order_grain(
            orders.filter(is_completed() & col(ESTIMATED_DELIVERY_COL).isNotNull()),
            "days_late",
        )
        .join(review_stats, "order_id")
        .groupBy("days_late")
        .agg(
            count("*").alias("reviewed_orders"),
            F.sum("reviews").alias("review_count"),
            float_ratio(F.sum("score_sum"), F.sum("reviews")).alias("avg_review_score"),
            F.sum("poor").alias("poor_reviews"),
        )
        .orderBy("days_late")
    )


def promise_calibration(
    orders: DataFrame, customers: DataFrame, target_on_time_pct: float = 95
) -> DataFrame:
    """Compute the minimum shift in each state's delivery estimates that meets the on-time target.

    A negative ``days_to_add`` means that the estimated dates could be earlier. Duplicate orders
    count once. Orders are pre-aggregated by days late to keep the window sort small.
    """
    eligible_orders = orders.filter(
        is_completed() & col(ESTIMATED_DELIVERY_COL).isNotNull()
    )
    state_window = Window.partitionBy("customer_state")
    cumulative_orders = F.sum("orders").over(state_window.orderBy("days_late"))
    meets_target = 100 * cumulative_orders >= decimal_literal(
        target_on_time_pct
    ) * F.sum("orders").over(state_window)
    on_time_count = F.sum(when(col("days_late") <= 0, col("orders")).otherwise(0))
    return (
        to_order_grain(eligible_orders, "customer_id", "days_late")
        .join(customers, "customer_id")
        .groupBy("customer_state", "days_late")
        .agg(count("*").alias("orders"))
        .withColumn("sufficient_shift", when(meets_target, col("days_late")))
        .groupBy("customer_state")
        .agg(
            F.sum("orders").alias("total_orders"),
            percentage(on_time_count, F.sum("orders")).alias("on_time_rate_pct"),
            F.min("sufficient_shift").alias("days_to_add"),
        )
    )


def delivery_time_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the probability of delivery within N days, per customer state and purchase month.

    Means over delivered orders are biased low for recent months, whose slow orders are still open.
    This Kaplan-Meier estimate treats open orders as right-censored at the latest purchase date.
    Orders with invalid delivery timestamps, or delivered without one, are excluded, and duplicates
    count once. The windows run over pre-aggregated data, with one row per day of order age.
    """
    has_valid_delivery = coalesce(
        col(DELIVERY_COL) >= col(PURCHASE_COL), ~is_delivered()
    )
    observed_orders = to_order_grain(
        orders.filter(is_active() & has_purchase_timestamp() & has_valid_delivery),
        *("customer_id", "order_date", "order_month", DELIVERY_COL),
    )
    age_days = datediff(least(truncate_to_day(DELIVERY_COL), "today"), "order_date")
    n_delivered = count_if(truncate_to_day(DELIVERY_COL) <= col("today"))
    cohort_window = Window.partitionBy("customer_state", "order_month")
    n_at_risk = F.sum(col("arrived_orders") + col("open_orders"))
    survival_prob = product(1 - col("arrived_orders") / col("at_risk"))
    return (
        with_summary(observed_orders, orders.agg(F.max(order_date()).alias("today")))
        .join(customers, "customer_id")
        .groupBy("customer_state", "order_month", age_days.alias("age_days"))
        .agg(
            n_delivered.alias("arrived_orders"),
            (count("*") - n_delivered).alias("open_orders"),
        )
        .withColumn("at_risk", n_at_risk.over(cohort_window.orderBy(desc("age_days"))))
        .withColumn(
            "arrived_share", 1 - survival_prob.over(cohort_window.orderBy("age_days"))
        )
    )


def repeat_rate_by_first_delivery(
    orders: DataFrame, customers: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate by first purchase month and first delivery outcome.

    A repeat purchase is an active order on a later day, within ``within_days`` of the first.
    Buyers with a shorter observation period are excluded. ``first_was_late`` is true if any order
    from the first purchase date was late, and null if none of them has a known outcome.
    """
    active_orders = orders.filter(is_active() & has_purchase_timestamp())
    # Aggregate to one row per buyer and day to bound window partitions for high-volume buyers.
    buyer_days = materialize(
        to_order_grain(
            active_orders, "customer_id", "order_date", "is_delivered", "is_late"
        )
        .join(customers, "customer_id")
        .groupBy("customer_unique_id", "order_date")
        .agg(F.max(when(col("is_delivered"), col("is_late"))).alias("was_late"))
    )
    buyer_window = Window.partitionBy("customer_unique_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(buyer_window), "order_date")
    repeat_buyer_count = count_if(col("days_to_next") <= within_days)
    return (
        with_group_stats(buyer_days, keys=(), last_day=F.max("order_date"))
        .withColumns(
            {"visit": row_number().over(buyer_window), "days_to_next": days_to_next}
        )
        .filter(
            (col("visit") == 1) & (datediff("last_day", "order_date") >= within_days)
        )
        .groupBy(
            trunc("order_date", "month").alias("first_month"),
            col("was_late").alias("first_was_late"),
        )
        .agg(
            count("*").alias("buyers"),
            repeat_buyer_count.alias("returning_buyers"),
            percentage(repeat_buyer_count, count("*")).alias("repeat_rate_pct"),
        )
    )
