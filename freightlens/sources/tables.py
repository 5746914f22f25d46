"""Readers for the marketplace's Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources import schemas
from freightlens.sources.schemas import TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet`` on demand, so only the tables in use have to exist.

    Schemas are explicit rather than inferred, which saves a Spark job for every table.
    """

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(
            table_path(self.folder, spec.name)
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of the files added to its directory."""
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(table_path(self.folder, spec.name))

    def source_tables(self) -> dict[str, DataFrame]:
        return {name: self.read(spec) for name, spec in schemas.SOURCE_TABLES.items()}

    @property
    def customers(self) -> DataFrame:
        return self.read(schemas.CUSTOMERS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(schemas.SELLERS)

    @property
    def categories(self) -> DataFrame:
        return self.read(schemas.CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schemas.ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schemas.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schemas.REVIEWS)

    @property
    def geolocation(self) -> DataFrame:
        return self.read(schemas.GEOLOCATION)

    @property
    def order_updates(self) -> DataFrame:
        return self.read(schemas.ORDER_UPDATES)

    @property
    def csv_records(self) -> DataFrame:
        return self.read(schemas.CSV_RECORDS)

    @property
    def csv_blocks(self) -> DataFrame:
        return self.read(schemas.CSV_BLOCKS)
