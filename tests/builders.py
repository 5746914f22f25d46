"""Helpers for building small test tables from dicts. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from freightlens.functions.orders import (
    APPROVAL_COL,
    DELIVERY_COL,
    CARRIER_HANDOFF_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
)
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.sources.schemas import (
    CSV_BLOCKS,
    CSV_RECORDS,
    ORDER_UPDATES,
    SOURCE_TABLES,
    TableSpec,
)


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, DecimalType) and value is not None:
        return round(Decimal(str(value)), data_type.scale)
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    typed_rows = [
        {c.name: _coerce_value(row.get(c.name), c.dataType) for c in spec.schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(spec.schema))


def table(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(
    data_dir: Path, tables: Mapping[TableSpec, list[dict]], files: int = 1
) -> str:
    """Write each table as ``files`` Parquet files. Tables without rows get one empty file."""
    for spec in (*SOURCE_TABLES.values(), ORDER_UPDATES, CSV_RECORDS, CSV_BLOCKS):
        path = data_dir / f"{spec.name}.parquet"
        rows = tables.get(spec, [])
        path.mkdir()
        for part in range(files if rows else 1):
            pq.write_table(
                make_arrow_table(spec, rows[part::files]), path / f"part-{part}.parquet"
            )
    return str(data_dir)


def order(
    order_id,
    status="delivered",
    purchased=None,
    delivered=None,
    promised=None,
    **kwargs,
):
    return {
        "order_id": order_id,
        "customer_id": kwargs.get("customer"),
        "order_status": status,
        PURCHASE_COL: purchased,
        APPROVAL_COL: kwargs.get("approved"),
        CARRIER_HANDOFF_COL: kwargs.get("handed_off"),
        DELIVERY_COL: delivered,
        ESTIMATED_DELIVERY_COL: promised,
    }


def update(update_id, changed_at, version, received_at=None):
    timestamps = {"changed_at": changed_at, "received_at": received_at or changed_at}
    return {"update_id": update_id, **version, **timestamps}


def make_item(
    order_id, order_item_id=1, seller=None, product=None, price=None, freight=0
):
    return {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "seller_id": seller,
        "product_id": product,
        "price": price,
        "freight_value": freight,
    }


def make_payment(order_id, value, sequence_number=1):
    return {
        "order_id": order_id,
        "payment_sequential": sequence_number,
        "payment_value": value,
    }


def review(order_id, score, review_id="r", answered=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_answer_timestamp": answered,
    }


def make_daily_series(
    spark: SparkSession,
    series: Mapping[str, Iterable[int]],
    start_date: date = date(2016, 9, 1),
) -> DataFrame:
    """Build a daily category mart from daily order counts, omitting days with no orders."""
    rows = [
        {
            "order_date": start_date + timedelta(day_offset),
            "category": category,
            "daily_orders": int(order_count),
            "daily_revenue": 10.0 * order_count,
        }
        for category, daily_counts in series.items()
        for day_offset, order_count in enumerate(daily_counts)
        if order_count
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples of ``columns`` (default: all), normalizing numeric types."""
    rows = normalize_numeric_types(df).collect()
    return [tuple(row[name] for name in columns or df.columns) for row in rows]
