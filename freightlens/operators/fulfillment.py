"""Order fulfillment reports on lead time and on-time delivery.

These reports do not deduplicate: an order that was loaded twice is counted twice.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lag, when

from freightlens.functions.arithmetic import percentage, rounded_mean, share_of_total
from freightlens.functions.bands import Bands, first_match, label_sort_key
from freightlens.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    FUNNEL_STATUSES,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    has_status,
    is_completed,
    is_delivered,
    is_on_time,
    is_weekend,
    lead_seconds,
    mean_days,
    order_columns,
    order_date,
    seconds_between,
)

# Lead time bands and their inclusive upper bounds in days.
LEAD_TIME_BANDS = Bands(
    {"0-3 days": 3, "4-7 days": 7, "8-14 days": 14, "15-21 days": 21, "22-30 days": 30},
    rest="30+ days",
    fits=operator.le,
)


def fulfillment_kpis(orders: DataFrame) -> DataFrame:
    """Return a one-row summary of on-time and lead time KPIs for delivered orders.

    Days early are measured to midnight at the start of the estimated delivery date, so a delivery
    at 18:00 on that date counts as on time but is also 0.75 days "late".
    """
    on_time_count = count_if(is_on_time())
    approval_lag = seconds_between(PURCHASE_COL, APPROVAL_COL)
    seconds_early = seconds_between(
        DELIVERY_COL, col(ESTIMATED_DELIVERY_COL).cast("timestamp_ntz")
    )
    return orders.filter(is_delivered()).agg(
        count("*").alias("total_orders"),
        on_time_count.alias("delivered_on_time"),
        percentage(on_time_count, count(DELIVERY_COL)).alias(
            "on_time_delivery_rate_pct"
        ),
        mean_days(lead_seconds()).alias("avg_lead_time_days"),
        rounded_mean(approval_lag, 1, unit=SECONDS_PER_HOUR).alias(
            "avg_approval_lag_hours"
        ),
        mean_days(seconds_early).alias("avg_days_early_positive_late_negative"),
    )


def monthly_fulfillment(orders: DataFrame) -> DataFrame:
    """Compute order volume, on-time rate and lead time per purchase month.

    The rate divides on-time orders of any status by orders marked delivered, so it can exceed
    100%. The change in volume is relative to the previous month that has orders.
    """
    monthly_stats = orders.groupBy(*order_columns("order_month")).agg(
        count("*").alias("total_orders"),
        count_if(is_delivered()).alias("delivered_orders"),
        count_if(is_on_time()).alias("on_time_orders"),
        percentage(count_if(is_on_time()), count_if(is_delivered())).alias(
            "on_time_rate_pct"
        ),
        mean_days(lead_seconds()).alias("avg_lead_time_days"),
    )
    month_asc = asc_nulls_last("order_month")
    volume_change = col("total_orders") - lag("total_orders").over(
        Window.orderBy(month_asc)
    )
    return monthly_stats.withColumn("mom_order_volume_change", volume_change).orderBy(
        month_asc
    )


def status_funnel(orders: DataFrame) -> DataFrame:
    """Count orders per status in funnel order, with the mean days to approval or delivery."""
    time_in_status = first_match(
        [
            (has_status("approved"), seconds_between(PURCHASE_COL, APPROVAL_COL)),
            (is_delivered(), seconds_between(APPROVAL_COL, DELIVERY_COL)),
        ]
    )
    return (
        orders.groupBy("order_status")
        .agg(
            count("*").alias("order_count"),
            share_of_total(count("*")).alias("pct_of_all_orders"),
            mean_days(time_in_status).alias("avg_days_in_status"),
        )
        .orderBy(
            label_sort_key(col("order_status"), FUNNEL_STATUSES),
            asc_nulls_last("order_status"),
        )
    )


def lead_time_distribution(
    orders: DataFrame, bands: Bands = LEAD_TIME_BANDS
) -> DataFrame:
    """Count completed orders per lead time band, without rounding: 3.2 days is ``4-7 days``."""
    return (
        orders.filter(is_completed())
        .groupBy(
            bands.label(lead_seconds(), unit=SECONDS_PER_DAY).alias("lead_time_bucket")
        )
        .agg(count("*").alias("order_count"))
        .withColumn("pct_of_delivered", share_of_total("order_count"))
        .orderBy(bands.position("lead_time_bucket"))
    )


def weekend_fulfillment(orders: DataFrame) -> DataFrame:
    """Compare weekend and weekday purchases; a null purchase timestamp counts as a weekday."""
    day_type = when(is_weekend(order_date()), "Weekend").otherwise("Weekday")
    on_time_rate = percentage(count_if(is_on_time()), count_if(is_delivered()))
    return orders.groupBy(day_type.alias("day_type")).agg(
        count("*").alias("order_count"),
        mean_days(lead_seconds()).alias("avg_lead_time_days"),
        on_time_rate.alias("on_time_rate_pct"),
    )
