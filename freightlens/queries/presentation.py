"""Numeric type normalization for query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegerType, ShortType

_OUTPUT_TYPE_MAP = {DecimalType: "double", ShortType: "bigint", IntegerType: "bigint"}


def normalize_numeric_types(df: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, and smallint and int columns to bigint."""
    return df.withColumns(
        {
            field.name: df[field.name].cast(_OUTPUT_TYPE_MAP[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in _OUTPUT_TYPE_MAP
        }
    )
