"""A catalog namespace of tables that are loaded by full overwrite."""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightlens.sources.storage import HadoopStorage
from freightlens.sources.tables import Tables, table_path


class Warehouse:
    """Parquet tables in one directory, registered in a database of the session's catalog.

    The directory has the layout that ``Tables`` reads, so every query can run on it. Without a
    ``namespace``, the database name is derived from a hash of the path to avoid collisions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self._storage = HadoopStorage(spark)
        self.folder = self._storage.absolute(folder)
        self.namespace = namespace or f"marketplace_{_short_hash(self.folder)}"
        self.tables = Tables(spark, self.folder)
        self._namespace_lock = threading.Lock()

    def qualified_name(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        If the write fails, the existing data is left unchanged.
        """
        path = table_path(self.folder, name)
        with self._storage.replacing(path) as temp_path:
            df.write.parquet(temp_path)
        self._register(self.qualified_name(name), path, df.schema.toNullable())
        return self.spark.table(self.qualified_name(name))

    def _register(self, table: str, path: str, schema: StructType) -> None:
        catalog = self.spark.catalog
        with self._namespace_lock:
            if not catalog.databaseExists(f"`{self.namespace}`"):
                statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
                self.spark.sql(statement, [self.namespace, self.folder])
        if catalog.tableExists(table):
            # Dropping a managed table would also delete its data files.
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise FileExistsError(f"{table} is not a table of this warehouse")
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [table])
        catalog.createTable(table, path, "parquet", schema)

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read all or selected columns of a table, using its path if it is not in this catalog."""
        if self.spark.catalog.tableExists(self.qualified_name(name)):
            df = self.spark.table(self.qualified_name(name))
        else:
            df = self.spark.read.parquet(table_path(self.folder, name))
        return df.select(*columns) if columns else df


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
