"""Approximate counts and quantiles from mergeable sketches, for when exact ones are too costly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from freightlens.functions.orders import (
    seconds_to_days,
    is_completed,
    has_purchase_timestamp,
)
from freightlens.operators.grain import (
    aggregate_items_per_order,
    to_order_grain,
    get_active_paid_orders,
)

#: 2^14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
SKETCH_BITS = 14
#: The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
#: Maximum rows generated per chunk when exploding an order's duplicate count back into rows.
COPIES_PER_CHUNK = 100_000

#: Aggregation level names, indexed by grouping ID.
BUYER_LEVELS = ["state_month", "state", "month", "total"]


def buyer_sketches(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build a HyperLogLog sketch of distinct ``buyers`` per state and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_unique_id"), SKETCH_BITS)
    return (
        get_active_paid_orders(
            orders.filter(has_purchase_timestamp()), customers, payments, "order_month"
        )
        .groupBy(col("customer_state").alias("state"), "order_month")
        .agg(buyer_sketch.alias("buyers"))
    )


def unique_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per state-month, state, month and overall."""
    return (
        sketches.cube("state", "order_month")
        .agg(
            get(lit(BUYER_LEVELS), grouping_id().cast("int")).alias("level"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("unique_customers"),
        )
        .select("level", "state", "order_month", "unique_customers")
    )


def _quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Build aggregate expressions that compute all requested quantiles from a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, chunking large counts across tasks to avoid skew."""
    copies_left = explode(sequence("copies", lit(1), lit(-COPIES_PER_CHUNK)))
    chunk = sequence(lit(1), least("copies_left", lit(COPIES_PER_CHUNK)))
    return (
        rows.withColumn("copies_left", copies_left)
        .hint("rebalance")
        .withColumn("copy", explode(chunk))
        .drop("copies", "copies_left", "copy")
    )


def order_value_quantiles(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per customer state."""
    order_values = (
        get_active_paid_orders(orders, customers, payments)
        .filter(col("order_value").isNotNull())
        .select(col("customer_state").alias("state"), "order_value", "copies")
    )
    quantiles = {
        "p50_order_value": 0.5,
        "p90_order_value": 0.9,
        "p99_order_value": 0.99,
    }
    estimates = _quantiles(col("order_value").cast("double"), quantiles)
    return (
        _explode_copies(order_values)
        .groupBy("state")
        .agg(count("*").alias("value_count"), *estimates)
    )


def lead_time_percentiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p95 lead time per seller, counting each order once."""
    quantiles = {"p50_lead_days": 0.5, "p90_lead_days": 0.9, "p95_lead_days": 0.95}
    return (
        aggregate_items_per_order(
            items.filter(col("seller_id").isNotNull()), "seller_id"
        )
        .join(
            to_order_grain(
                orders.filter(is_completed() & has_purchase_timestamp()), "lead_seconds"
            ),
            "order_id",
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("delivered_orders"),
            *_quantiles(seconds_to_days("lead_seconds"), quantiles),
        )
    )
