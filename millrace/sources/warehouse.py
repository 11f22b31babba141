"""A named set of Parquet tables that can also be queried by name in SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from millrace.errors import JobError
from millrace.sources.files import SharedPath
from millrace.sources.schemas import Schema, to_ddl
from millrace.sources.tables import read_parquet, write_tables


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at `<location>/<name>/<table>` and registered in the catalog as `<name>.<table>`.

    Warehouses with different names can share a location and a catalog without table name collisions.
    The files are the source of truth: jobs read them by path, so no persistent metastore is required.
    """

    spark: SparkSession
    location: str
    name: str
    schemas: Mapping[str, Schema]
    partition_columns: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.location}/{self.name}/{table}"

    def stored_tables(self) -> list[str]:
        return [
            table
            for table in self.schemas
            if SharedPath(self.spark, self.path(table)).exists()
        ]

    def read(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), self.schemas[table])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and read it back."""
        self._writer(table, df).mode("overwrite").parquet(self.path(table))
        self.register(table)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the full table."""
        self._writer(table, df).mode("append").parquet(self.path(table))
        self.register(table)
        return self.read(table)

    def replace_partitions(
        self, table: str, df: DataFrame, values: list[int]
    ) -> DataFrame:
        """Overwrite exactly the given partitions, including those with no rows in `df`."""
        column = self.partition_columns[table]
        projected_df = df.select(*self.schemas[table])
        partitions = {
            f"{column}={value}": projected_df.filter(f"{column} = {value}").drop(column)
            for value in values
        }
        write_tables(self.path(table), partitions)
        self.register(table)
        return self.read(table)

    def register(self, table: str) -> None:
        """Register the stored files in the catalog as the external table `<name>.<table>`."""
        qualified_name = f"`{self.name}`.`{table}`"
        column = self.partition_columns.get(table)
        partition_clause = f"PARTITIONED BY ({column})" if column else ""
        folder = (
            SharedPath(self.spark, f"{self.location}/{self.name}")
            .qualified()
            .replace("'", r"\'")
        )
        # Dropping a database deletes its location, so keep that separate from the table data.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{folder}/_catalog'"
        )
        if self.spark.catalog.tableExists(qualified_name):
            # Dropping an external table preserves its files; dropping a managed table would delete them.
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise JobError(
                    f"the name {self.name}.{table} belongs to a table that no job has made"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({to_ddl(self.schemas[table])}) USING parquet {partition_clause} "
            f"LOCATION '{folder}/{table}'"
        )
        if column:
            self.spark.catalog.recoverPartitions(qualified_name)

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        writer = df.select(*self.schemas[table]).write.option(
            "partitionOverwriteMode", "static"
        )
        column = self.partition_columns.get(table)
        return writer.partitionBy(column) if column else writer
