"""Queries for daily demand anomaly detection and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.models import anomalies
from freightlens.operators import marts, timeseries
from freightlens.operators.scoring import HIGH_VOLUME_ORDERS
from freightlens.plans import export
from freightlens.plans.publish import CATEGORY_DAILY, build_mart
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.tables import Tables

ANOMALY_RESULT_COLUMNS = (
    "deviation_pct",
    "is_anomaly",
    "anomaly_score",
    "anomaly_type",
)


def _build_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(CATEGORY_DAILY, Tables(spark, data_dir))


def _build_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_totals(_build_category_daily(spark, data_dir))


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.total_demand_features(_build_category_daily(spark, data_dir))


def anomaly_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score total daily demand, flag and label about 5% of the days, and export the results."""
    export_dir = output_dir or new_work_dir(spark, "exports")
    return normalize_numeric_types(
        export.export_anomaly_flags(_build_category_daily(spark, data_dir), export_dir)
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily orders and revenue, summed across all categories."""
    return normalize_numeric_types(_build_daily_totals(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with day-of-week, week and month features."""
    return normalize_numeric_types(
        timeseries.calendar_features(_build_daily_totals(spark, data_dir))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with trailing means and standard deviation."""
    return normalize_numeric_types(
        timeseries.rolling_features(_build_daily_totals(spark, data_dir))
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with 1-day and 7-day lagged order counts."""
    return normalize_numeric_types(
        timeseries.lag_features(_build_daily_totals(spark, data_dir))
    )


def deviation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with deviation from the 7-day mean and revenue per order."""
    return normalize_numeric_types(
        timeseries.deviation_features(_build_daily_totals(spark, data_dir))
    )


def daily_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals with all anomaly detection features."""
    return normalize_numeric_types(_build_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten standardized isolation forest input features for each day."""
    return anomalies.standardize_features(_build_features(spark, data_dir))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's raw isolation forest score, between 0 and 1."""
    scored = anomalies.with_raw_scores(_build_features(spark, data_dir))
    return scored.select("order_date", "daily_orders", "raw_score")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's raw score, flagging the top 5% as anomalies."""
    return anomalies.flag_anomalies(isolation_forest_scores(spark, data_dir))


def scale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's anomaly score, both raw and scaled to 0-100."""
    return anomalies.scale_scores(isolation_forest_scores(spark, data_dir))


def label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day with the anomaly type (event, spike or drop) it would have if flagged."""
    labelled = anomalies.label_days(_build_features(spark, data_dir))
    return labelled.select(
        "order_date", "daily_orders", "deviation_pct", "anomaly_type"
    )


def anomaly_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching days and the flagged days for each anomaly type."""
    return anomalies.anomaly_type_summary(_build_category_daily(spark, data_dir))


def anomaly_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing categories for each flagged day."""
    return normalize_numeric_types(
        anomalies.anomaly_contributors(_build_category_daily(spark, data_dir))
    )


def anomaly_flags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag per-category demand anomalies, which the overall total can mask."""
    flags = anomalies.series_anomalies(
        _build_category_daily(spark, data_dir), ["category"]
    )
    return flags.select(
        "category",
        "order_date",
        "daily_orders",
        "rolling_7d_avg",
        *ANOMALY_RESULT_COLUMNS,
    )


def anomaly_flags_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes, outages and other daily anomalies for each high-volume seller."""
    t = Tables(spark, data_dir)
    daily = marts.seller_daily(t.orders, t.items)
    flags = anomalies.series_anomalies(
        daily, ["seller_id"], min_orders=HIGH_VOLUME_ORDERS
    )
    return flags.select(
        "seller_id", "order_date", "daily_orders", *ANOMALY_RESULT_COLUMNS
    )
