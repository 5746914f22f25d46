"""Business definitions shared by the reports, as column expressions over orders and items.

Timestamps are timezone-naive wall-clock values. No expression depends on the session time zone,
so a day always has 86,400 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, trunc, weekday

from freightlens.functions.arithmetic import as_column, float_ratio, rounded_mean

PURCHASE_COL = "order_purchase_timestamp"
APPROVAL_COL = "order_approved_at"
CARRIER_HANDOFF_COL = "order_carrier_delivery_date"
DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Order statuses, listed by funnel stage.
OPEN_STATUSES = ("created", "approved", "processing", "invoiced", "shipped")
VOID_STATUSES = ("canceled", "unavailable")
FUNNEL_STATUSES = (*OPEN_STATUSES, "delivered", *VOID_STATUSES)

LOW_REVIEW_SCORES = (1, 2)


def has_status(*statuses: str) -> Column:
    return col("order_status").isin(*statuses)


def is_delivered() -> Column:
    return has_status("delivered")


def is_canceled() -> Column:
    return has_status("canceled")


def is_completed() -> Column:
    """Return whether the order is marked as delivered and has a delivery timestamp."""
    return is_delivered() & col(DELIVERY_COL).isNotNull()


def is_active() -> Column:
    """Return whether the order counts as demand: status is not null, canceled or unavailable."""
    return ~has_status(*VOID_STATUSES)


def has_purchase_timestamp() -> Column:
    return col(PURCHASE_COL).isNotNull()


def truncate_to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it around DST transitions."""
    midnight = truncate_to_day(timestamp).cast("timestamp_ntz")
    return midnight + (as_column(timestamp) - midnight).cast("interval hour")


def order_date() -> Column:
    return truncate_to_day(PURCHASE_COL)


def order_month() -> Column:
    return trunc(order_date(), "month")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative when early."""
    return datediff(truncate_to_day(DELIVERY_COL), ESTIMATED_DELIVERY_COL)


def is_on_time() -> Column:
    """Return whether the order arrived by the estimated date, regardless of status.

    The result is null if either date is null.
    """
    return days_late() <= 0


def is_late() -> Column:
    return days_late() > 0


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def lead_seconds() -> Column:
    return seconds_between(PURCHASE_COL, DELIVERY_COL)


def seconds_to_days(seconds: Column | str) -> Column:
    return as_column(seconds).cast("double") / SECONDS_PER_DAY


def mean_days(seconds: Column | str, weight: Column | str | None = None) -> Column:
    """Aggregate function: return the mean duration in days, rounded to one decimal place."""
    return rounded_mean(seconds, 1, weight, unit=SECONDS_PER_DAY)


def unrounded_mean_days(seconds: Column | str) -> Column:
    return seconds_to_days(float_ratio(F.sum(seconds), count(seconds)))


def gross_amount() -> Column:
    """Return the item price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


#: Measures that reports can select by name.
ORDER_MEASURES = {
    "order_date": order_date,
    "order_month": order_month,
    "is_delivered": is_delivered,
    "is_canceled": is_canceled,
    "is_on_time": is_on_time,
    "is_late": is_late,
    "days_late": days_late,
    "lead_seconds": lead_seconds,
}


def order_columns(*names: str) -> list[Column]:
    """Resolve each name to a measure in ``ORDER_MEASURES``, falling back to an orders column."""
    return [
        ORDER_MEASURES[name]().alias(name) if name in ORDER_MEASURES else col(name)
        for name in names
    ]
