"""Queries that write CSV files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans import export
from freightlens.plans.publish import build_mart, publish_marts
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir
from freightlens.sources.csv_files import read_source_table, write_csv
from freightlens.sources.schemas import REVIEWS
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse


def export_dashboard_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four marts and return a manifest of which of the six dashboard exports exist."""
    t = Tables(spark, data_dir)
    export_dir = output_dir or new_work_dir(spark, "exports")
    export.export_marts(spark, lambda name: build_mart(name, t), export_dir)
    return export.export_manifest(spark, export_dir)


def export_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the marts, run both models, write all six exports and read back their manifest."""
    base_dir = output_dir or new_work_dir(spark, "dashboards")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    publish_marts(Tables(spark, data_dir), warehouse)
    export.export_all(warehouse, f"{base_dir}/exports")
    return export.export_manifest(spark, f"{base_dir}/exports")


def csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "category_daily",
) -> DataFrame:
    """Export a single mart to CSV and read its records back as strings."""
    t = Tables(spark, data_dir)
    export_dir = output_dir or new_work_dir(spark, "exports")
    export.export_mart(name, lambda mart_name: build_mart(mart_name, t), export_dir)
    return export.read_export(spark, export_dir, name)


def reviews_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviews, which contain multiline text, to CSV and read them back."""
    export_dir = output_dir or new_work_dir(spark, "reviews")
    path = f"{export_dir}/{REVIEWS.name}.csv"
    write_csv(Tables(spark, data_dir).reviews, path)
    return normalize_numeric_types(read_source_table(spark, [path], REVIEWS))
