"""Dashboard tables derived from the data marts.

The monthly and regional marts have one row per month or state, so unpartitioned windows are cheap.
The seller mart is unbounded, so it is always limited or aggregated before such a window.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    median,
    when,
    zeroifnull,
)

from freightlens.functions.arithmetic import float_ratio, weighted_sum
from freightlens.functions.bands import Bands, first_match
from freightlens.operators.frames import with_group_stats

# Grades for the monthly on-time rate and their inclusive lower bounds.
ON_TIME_GRADES = Bands(
    {"On Track": 90, "At Risk": 75}, rest="Critical", fits=operator.ge
)


def _overall_mean(column: str) -> Column:
    global_window = Window.partitionBy()
    return float_ratio(
        F.sum(column).over(global_window), count(column).over(global_window)
    )


def monthly_volume_vs_average(exec_kpis: DataFrame) -> DataFrame:
    """Return each month's order count alongside the average across all months."""
    return exec_kpis.select(
        "order_month",
        "total_orders",
        _overall_mean("total_orders").alias("avg_monthly_orders"),
    ).orderBy("order_month")


def on_time_health(exec_kpis: DataFrame, grades: Bands = ON_TIME_GRADES) -> DataFrame:
    """Grade each month's on-time rate. Months without deliveries get the lowest grade."""
    return exec_kpis.select(
        "order_month",
        "on_time_delivery_rate_pct",
        "avg_lead_time_days",
        grades.label(col("on_time_delivery_rate_pct")).alias("health"),
    ).orderBy("order_month")


def kpi_tiles(exec_kpis: DataFrame) -> DataFrame:
    """Return one row of overall KPIs, weighting each monthly metric by its order count."""

    def weighted_mean(column: str, weight_col: str) -> Column:
        total_weight = F.sum(when(col(column).isNotNull(), col(weight_col)))
        return float_ratio(weighted_sum(column, weight_col), total_weight).alias(column)

    return exec_kpis.agg(
        zeroifnull(F.sum("total_orders")).alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        weighted_mean("fulfillment_rate_pct", "total_orders"),
        weighted_mean("on_time_delivery_rate_pct", "delivered_orders"),
        weighted_mean("avg_lead_time_days", "delivered_orders"),
    )


def seller_leaderboard(scorecard: DataFrame, top: int = 30) -> DataFrame:
    """Return the top-ranked sellers with the mean composite score of those sellers."""
    return (
        scorecard.select(
            "seller_id", "composite_score", "volume_tier", "performance_rank"
        )
        .orderBy("performance_rank", "seller_id")
        .limit(top)
        .withColumn("avg_composite_score", _overall_mean("composite_score"))
    )


def seller_quadrants(scorecard: DataFrame) -> DataFrame:
    """Assign sellers to quadrants split at the median review score and on-time rate.

    Values equal to the median count as high, and nulls count as low.
    """

    def exact_median(column: str) -> Column:
        # Both columns have two decimals and a narrow range, so the aggregation buffer (one count
        # per distinct value) stays small. Scaling to whole numbers keeps the midpoint exact.
        return (median(col(column) * 100) / 100).cast("decimal(19,3)")

    sellers_with_medians = with_group_stats(
        scorecard.select(
            "seller_id",
            "total_orders",
            "avg_review_score",
            "on_time_rate_pct",
            "composite_score",
        ),
        keys=(),
        median_review_score=exact_median("avg_review_score"),
        median_on_time_rate_pct=exact_median("on_time_rate_pct"),
    )
    has_high_score = col("avg_review_score") >= col("median_review_score")
    has_high_on_time_rate = col("on_time_rate_pct") >= col("median_on_time_rate_pct")
    quadrant = first_match(
        [
            (has_high_score & has_high_on_time_rate, "Stars"),
            (has_high_score, "Review Leaders"),
            (has_high_on_time_rate, "Delivery Champions"),
        ],
        otherwise="Needs Improvement",
    )
    return sellers_with_medians.withColumn("quadrant", quadrant)


def sellers_by_state(scorecard: DataFrame) -> DataFrame:
    """Count scored sellers per state, highest count first."""
    return (
        scorecard.groupBy("seller_state")
        .agg(count("*").alias("seller_count"))
        .orderBy(desc("seller_count"), asc_nulls_last("seller_state"))
    )


def sellers_by_tier(scorecard: DataFrame) -> DataFrame:
    """Return the count and percentage of scored sellers per volume tier."""
    total_sellers = F.sum("seller_count").over(Window.partitionBy())
    return (
        scorecard.groupBy("volume_tier")
        .agg(count("*").alias("seller_count"))
        .withColumn(
            "pct_of_sellers", float_ratio(100 * col("seller_count"), total_sellers)
        )
    )


def state_revenue_ranking(named_states: DataFrame) -> DataFrame:
    """Rank states by revenue, including their names and regions. Ties share a rank."""
    rank = F.rank().over(Window.orderBy(desc_nulls_first("total_revenue")))
    return named_states.select(
        "state", "state_name", "region", "total_revenue", rank.alias("revenue_rank")
    ).orderBy("revenue_rank", asc_nulls_last("state"))


def late_rate_vs_national(regional: DataFrame) -> DataFrame:
    """Return each state's late delivery rate alongside the unweighted mean across states."""
    national_avg = _overall_mean("late_delivery_rate_pct")
    return regional.select(
        "state", "late_delivery_rate_pct", national_avg.alias("national_avg_pct")
    ).orderBy(desc("late_delivery_rate_pct"), asc_nulls_last("state"))


def region_average_order_value(regional: DataFrame) -> DataFrame:
    """Compute average order value per region from totals rather than from state averages."""
    return (
        regional.groupBy("region")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("avg_order_value", float_ratio("total_revenue", "total_orders"))
    )


def forecast_with_anomalies(
    forecast: DataFrame, anomalies: DataFrame, category: str | None = None
) -> DataFrame:
    """Join the forecast, optionally filtered by category, to the overall daily anomaly flags."""
    if category is not None:
        forecast = forecast.filter(col("category") == category)
    actual_date = when(~col("is_forecast"), col("order_date"))
    return (
        forecast.withColumn(
            "last_actual_date", F.max(actual_date).over(Window.partitionBy("category"))
        )
        .join(anomalies, "order_date", "left")
        .select(
            "category",
            "order_date",
            "actual_orders",
            "forecast",
            "lower_bound",
            "upper_bound",
            "is_forecast",
            "last_actual_date",
            "daily_orders",
            "is_anomaly",
            "anomaly_score",
            "anomaly_type",
        )
    )
