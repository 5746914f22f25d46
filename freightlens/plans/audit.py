"""Data-quality audit job that writes its findings to warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightlens.operators import outliers, quality
from freightlens.runtime import run_concurrently
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse

SUMMARY_TABLE = "audit_summary"

AUDIT_CHECKS = {
    SUMMARY_TABLE: lambda t: quality.audit_summary(
        t.orders, t.items, t.products, t.sellers
    ),
    "audit_duplicate_orders": lambda t: quality.duplicate_orders(t.orders),
    "audit_multi_review_orders": lambda t: quality.multi_review_orders(t.reviews),
    "audit_status_distribution": lambda t: quality.status_distribution(t.orders),
    "audit_price_outliers": lambda t: outliers.price_outliers(t.items),
}


def run_audit(tables: Tables, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run every check and return the stored findings by table name. Findings never fail the job."""

    def run_and_save_check(table_name: str) -> DataFrame:
        return warehouse.replace(table_name, AUDIT_CHECKS[table_name](tables))

    return run_concurrently(warehouse.spark, run_and_save_check, AUDIT_CHECKS)
