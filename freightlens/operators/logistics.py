"""Shipping lane, distance and open order backlog reports. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import float_ratio, weighted_sum
from freightlens.functions.geography import haversine_km
from freightlens.functions.orders import (
    DELIVERY_COL,
    CARRIER_HANDOFF_COL,
    ESTIMATED_DELIVERY_COL,
    truncate_to_day,
    seconds_to_days,
    is_active,
    is_completed,
    has_purchase_timestamp,
    unrounded_mean_days,
)
from freightlens.operators.frames import is_broadcastable, null_safe_join
from freightlens.operators.grain import (
    deduplicate_items,
    aggregate_items_per_order,
    to_order_grain,
)
from freightlens.operators.ordering import exact_quantiles
from freightlens.runtime import materialize

LANE_KEYS = ("seller_state", "customer_state")


def _get_completed_deliveries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    completed_orders = to_order_grain(
        orders.filter(is_completed()), "customer_id", "lead_seconds", "is_late"
    )
    return completed_orders.join(customers, "customer_id")


def shipping_lane_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute volume, late orders and exact lead time percentiles per shipping lane.

    A lane is a (seller state, customer state) pair. An order is counted once in each lane it uses.
    """
    lead_time_counts = materialize(
        aggregate_items_per_order(items.join(sellers, "seller_id"), "seller_state")
        .join(_get_completed_deliveries(orders, customers), "order_id")
        .groupBy(*LANE_KEYS, "lead_seconds")
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"))
    )
    orders_with_lead_time = F.sum(when(col("lead_seconds").isNotNull(), col("orders")))
    mean_lead_seconds = float_ratio(
        weighted_sum("lead_seconds", "orders"), orders_with_lead_time
    )
    totals = lead_time_counts.groupBy(*LANE_KEYS).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("late").alias("late_orders"),
        seconds_to_days(mean_lead_seconds).alias("avg_lead_time_days"),
    )
    quantiles = {"median_lead_time_days": 0.5, "p90_lead_time_days": 0.9}
    lane_percentiles = exact_quantiles(
        lead_time_counts, LANE_KEYS, "lead_seconds", quantiles, step=1, weight="orders"
    )
    return null_safe_join(totals, lane_percentiles, LANE_KEYS, "left").withColumns(
        {name: seconds_to_days(name) for name in quantiles}
    )


def compute_zip_code_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the median ``position`` of each ``zip_code``, which is robust to outliers."""
    points = geolocation.select(
        col("geolocation_zip_code").alias("zip_code"),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    ).dropna()
    axes = ["lat", "lng"]
    coordinates = points.unpivot("zip_code", axes, "axis", "degrees")
    medians = exact_quantiles(
        coordinates, ["zip_code", "axis"], "degrees", {"median": 0.5}, step=1e-6
    )
    median = col("median").cast("double")
    position_fields = [
        F.max(when(col("axis") == axis, median)).alias(axis) for axis in axes
    ]
    return medians.groupBy("zip_code").agg(struct(*position_fields).alias("position"))


def delay_by_distance(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute lead time, late shipments and freight per distance band (null if unknown).

    A shipment is one seller's items in one order.
    """
    zip_coordinates = materialize(compute_zip_code_coordinates(geolocation))
    if is_broadcastable(zip_coordinates):
        zip_coordinates = broadcast(zip_coordinates)

    def geocode(df: DataFrame, role: str, output_col: str) -> DataFrame:
        lookup = zip_coordinates.toDF(f"{role}_zip_code", output_col)
        return df.join(lookup, f"{role}_zip_code", "left").select(
            f"{role}_id", output_col
        )

    unique_items = deduplicate_items(items, "seller_id", "freight_value")
    distance = haversine_km(col("origin"), col("destination"))
    return (
        aggregate_items_per_order(unique_items, "seller_id", freight="freight_value")
        .join(geocode(sellers, "seller", "origin"), "seller_id")
        .join(
            _get_completed_deliveries(
                orders, geocode(customers, "customer", "destination")
            ),
            "order_id",
        )
        .groupBy((floor(distance / band_km) * band_km).alias("distance_from_km"))
        .agg(
            count("*").alias("shipments"),
            count_if("is_late").alias("late_shipments"),
            unrounded_mean_days("lead_seconds").alias("avg_lead_time_days"),
            float_ratio(F.sum("freight_sum"), count("freight_sum")).alias(
                "avg_freight"
            ),
        )
        .orderBy(asc_nulls_last("distance_from_km"))
    )


def open_order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open, unshipped and overdue orders per day and customer state.

    Orders are not exploded into one row per open day. Each emits +1 on the day it enters a
    backlog and -1 on the day it leaves, and a running sum gives the daily count.
    """
    purchase_date = col("order_date")
    delivery_date = truncate_to_day(DELIVERY_COL)
    overdue_date = when(
        col(ESTIMATED_DELIVERY_COL).isNotNull(),
        greatest(purchase_date, date_add(ESTIMATED_DELIVERY_COL, 1)),
    )
    backlog_intervals = {
        "open_orders": (purchase_date, delivery_date),
        "with_seller": (
            purchase_date,
            least(truncate_to_day(CARRIER_HANDOFF_COL), delivery_date),
        ),
        "overdue_orders": (overdue_date, delivery_date),
    }
    # Emit a zero delta on each order's purchase date, so the report's date range and states are
    # known even where no order was ever open.
    deltas = [_backlog_delta("purchases", purchase_date, 0)]
    for backlog, (start_date, end_date) in backlog_intervals.items():
        is_valid_interval = start_date.isNotNull() & (
            end_date.isNull() | (end_date > start_date)
        )
        deltas.append(_backlog_delta(backlog, when(is_valid_interval, start_date), 1))
        deltas.append(_backlog_delta(backlog, when(is_valid_interval, end_date), -1))

    active_orders = to_order_grain(
        orders.filter(is_active() & has_purchase_timestamp()),
        *(
            "customer_id",
            "order_date",
            CARRIER_HANDOFF_COL,
            DELIVERY_COL,
            ESTIMATED_DELIVERY_COL,
        ),
    )
    net_changes = [
        F.sum(when(col("backlog") == name, col("change")).otherwise(0)).alias(name)
        for name in backlog_intervals
    ]
    purchase_day = F.max(when(col("backlog") == "purchases", col("day")))
    daily_changes = (
        active_orders.join(customers, "customer_id")
        .select(col("customer_state").alias("state"), inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy("state", "day")
        .agg(purchase_day.alias("purchase_day"), *net_changes)
    )
    return _compute_daily_backlog(materialize(daily_changes), list(backlog_intervals))


def _backlog_delta(backlog: str, day: Column, change: int) -> Column:
    return struct(
        lit(backlog).alias("backlog"), day.alias("day"), lit(change).alias("change")
    )


def _compute_daily_backlog(
    daily_changes: DataFrame, backlog_cols: list[str]
) -> DataFrame:
    """Compute running sums of each state's changes for every day from first to last purchase."""
    days = daily_changes.agg(
        sequence(F.min("purchase_day"), F.max("purchase_day"))
    ).scalar()
    date_spine = (
        daily_changes.select("state")
        .distinct()
        .withColumn("days", days)
        .select("state", explode("days").alias("day"))
    )
    cumulative_window = Window.partitionBy("state").orderBy("day")
    return null_safe_join(date_spine, daily_changes, ["state", "day"], "left").select(
        "state",
        col("day").alias("backlog_date"),
        *(
            zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
            for name in backlog_cols
        ),
    )
