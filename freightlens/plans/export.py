"""The six CSV exports that the dashboards read. Each is a folder of part files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, lit, zeroifnull

from freightlens.models import anomalies, forecast
from freightlens.operators.frames import union_all
from freightlens.operators.marts import with_state_names
from freightlens.plans import publish
from freightlens.runtime import materialize, run_concurrently
from freightlens.sources.csv_files import is_write_complete, read_csv, write_csv
from freightlens.sources.storage import HadoopStorage
from freightlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MartExport(NamedTuple):
    mart: str
    arrange: Callable[[DataFrame], DataFrame]


MART_EXPORTS = {
    "exec_kpis": MartExport(publish.EXEC_KPIS, lambda df: df.orderBy("order_month")),
    "seller_scorecard": MartExport(
        publish.SELLER_SCORECARD, lambda df: df.orderBy("performance_rank", "seller_id")
    ),
    "regional_demand": MartExport(
        publish.REGIONAL_DEMAND,
        lambda df: with_state_names(df).orderBy(
            desc_nulls_first("total_revenue"), "state"
        ),
    ),
    "category_daily": MartExport(
        publish.CATEGORY_DAILY, lambda df: df.orderBy("order_date", "category")
    ),
}
FORECAST_EXPORT = "forecast_output"
ANOMALY_EXPORT = "anomaly_flags"
ALL_EXPORTS = (*MART_EXPORTS, FORECAST_EXPORT, ANOMALY_EXPORT)


class ExportError(RuntimeError):
    """Raised when an export cannot be written."""


def export_mart(name: str, mart_named: Callable[[str], DataFrame], folder: str) -> None:
    """Write one of ``MART_EXPORTS``, calling ``mart_named`` to load its source mart."""
    mart_name, transform = MART_EXPORTS[name]
    try:
        write_csv(transform(mart_named(mart_name)), f"{folder}/{name}")
    except Exception as error:
        log.error("The export %s failed", name)
        raise ExportError(f"The export {name} failed") from error


def export_marts(
    spark: SparkSession, mart_named: Callable[[str], DataFrame], folder: str
) -> None:
    """Write the four mart exports. If one fails, the others finish before the error is raised."""
    run_concurrently(
        spark, lambda name: export_mart(name, mart_named, folder), MART_EXPORTS
    )


def export_forecast(
    category_daily: DataFrame,
    folder: str,
    top: int = forecast.TOP_CATEGORIES,
    settings: forecast.ForecastSettings = forecast.DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the top categories, then export and return the combined history and forecast."""
    top_series = forecast.top_category_series(category_daily, top)
    for row in forecast.short_series(top_series, ["category"], settings).collect():
        log.warning(
            "Skipped %s: only %d days of history", row.category, row.history_days
        )
    forecast_output = materialize(
        forecast.history_and_forecast(top_series, ["category"], settings)
    )
    write_csv(
        forecast_output.orderBy("category", "order_date"), f"{folder}/{FORECAST_EXPORT}"
    )
    return forecast_output


def export_anomaly_flags(
    category_daily: DataFrame,
    folder: str,
    settings: anomalies.AnomalySettings = anomalies.DEFAULT_SETTINGS,
) -> DataFrame:
    """Score total daily demand for anomalies, then export and return the scored days."""
    scored_days = materialize(anomalies.anomaly_flags(category_daily, settings))
    write_csv(scored_days.orderBy("order_date"), f"{folder}/{ANOMALY_EXPORT}")
    for row in anomalies.flagged_days_by_type(scored_days).collect():
        log.info("%s: %d days flagged", row.anomaly_type, row.flagged_days)
    return scored_days


def export_all(warehouse: Warehouse, folder: str) -> None:
    """Write all six exports from the published marts."""
    category_daily = warehouse.read(publish.CATEGORY_DAILY)
    steps = [
        lambda: export_marts(warehouse.spark, warehouse.read, folder),
        lambda: export_forecast(category_daily, folder),
        lambda: export_anomaly_flags(category_daily, folder),
    ]
    run_concurrently(warehouse.spark, lambda step: step(), steps)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export from storage with all columns as strings."""
    return read_csv(spark, f"{folder}/{name}")


def export_manifest(
    spark: SparkSession, folder: str, expected: Sequence[str] = ALL_EXPORTS
) -> DataFrame:
    """Report each expected export's presence, row count, column count and byte size on storage.

    A folder without a success marker is treated as missing.
    """

    def build_manifest_row(name: str) -> DataFrame:
        if is_write_complete(spark, f"{folder}/{name}"):
            df = read_export(spark, folder, name)
            size_bytes = HadoopStorage(spark).size(f"{folder}/{name}")
            stats = [count("*"), lit(len(df.columns)), lit(size_bytes)]
        else:
            log.warning("The export %s is missing", name)
            df, stats = spark.range(1), [lit(None)] * 3
        is_present = stats[0].isNotNull()
        return df.select(
            lit(name), is_present, *(stat.cast("bigint") for stat in stats)
        ).toDF("export_name", "present", "row_count", "column_count", "size_bytes")

    return union_all(run_concurrently(spark, build_manifest_row, expected).values())


def compute_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each export's row count, order sum and date range for cross-export reconciliation."""

    def compute_export_totals(name: str) -> DataFrame:
        df = read_export(spark, folder, name)

        def first_existing_column(*candidates: str) -> Column:
            return next((col(c) for c in candidates if c in df.columns), lit(None))

        orders_col = first_existing_column(
            "total_orders", "daily_orders", "actual_orders"
        ).cast("bigint")
        date_col = first_existing_column("order_month", "order_date").cast("date")
        return df.agg(
            lit(name).alias("export_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(orders_col)).alias("order_sum"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return union_all(
        run_concurrently(spark, compute_export_totals, ALL_EXPORTS).values()
    )
