"""Storing the job's tables in a Spark catalog, or in a database over JDBC.

Four *detail* tables have fixed 64-bit schemas, are created only when absent
and are appended to on every run. The product list and the five summaries
are *replaced*: each write swaps in the new rows and schema. No transaction
spans the ten writes.

Catalog tables always get an explicit location under the store's folder.
Creating a detail table first makes the first append a true append: writing
``mode('append')`` to a path that holds rows but is unknown to the catalog
would otherwise replace them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed schemas of the four detail tables, in column order.
DETAIL_SCHEMAS = {
    "sales": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("price", "double"),
        ("order_date", "timestamp_ntz"),
    ],
    "customers": [
        ("customer_id", "bigint"),
        ("name", "string"),
        ("username", "string"),
        ("email", "string"),
        ("lat", "double"),
        ("lon", "double"),
    ],
    "sales_customers": [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("quantity", "bigint"),
        ("price", "double"),
        ("order_date", "timestamp_ntz"),
        ("name", "string"),
        ("username", "string"),
        ("email", "string"),
        ("lat", "double"),
        ("lon", "double"),
    ],
    "weather": [
        ("order_id", "bigint"),
        ("weather_main", "string"),
        ("main_temp", "double"),
        ("main_humidity", "bigint"),
        ("wind_speed", "double"),
    ],
}
DETAIL_TABLES = list(DETAIL_SCHEMAS)
SUMMARY_TABLES = ["products", "sales_by_cus", "avg_quant", "top_selling", "monthly_volume", "avg_sale_weather"]
ALL_TABLES = DETAIL_TABLES + SUMMARY_TABLES


class TableStore:
    """Tables of one catalog database whose data lives under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create_detail_tables(self) -> None:
        """Creates each detail table with its fixed schema, only if it does not exist."""
        for name, columns in DETAIL_SCHEMAS.items():
            ddl = ", ".join(f"`{c}` {t.upper()}" for c, t in columns)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet LOCATION '{self.path(name)}'"
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Appends rows to an existing detail table, matching its columns by position and type."""
        columns = DETAIL_SCHEMAS[name]
        df.select(*[F.col(c).cast(t) for c, t in columns]).write.insertInto(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replaces the rows and schema of a table.

        The rows go to a new folder, to which the table is switched once they
        are complete: a write that fails leaves the old rows readable, and
        ``df`` may read the table itself. The old folder is kept.
        """
        folder, table = f"{self.path(name)}-{uuid.uuid4().hex}", self.qualified(name)
        df.write.parquet(folder)
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).dtypes == df.dtypes:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """One row per table: its name and the number of rows read back."""
        names = names or ALL_TABLES
        counts = [self.table(n).select(F.lit(n).alias("table_name"), F.count("*").alias("row_count")) for n in names]
        out = counts[0]
        for part in counts[1:]:
            out = out.unionByName(part)
        return out

    def describe(self, names: list[str] | None = None) -> DataFrame:
        """One row per column: table name, position from 1, column name and type."""
        rows = []
        for name in names or DETAIL_TABLES:
            for pos, field in enumerate(self.table(name).schema.fields, start=1):
                rows.append((name, pos, field.name, field.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position bigint, column_name string, data_type string"
        )


class JdbcStore:
    """The same append and replace modes against a relational database over JDBC.

    Detail tables are created by the first append with the DataFrame's
    64-bit column types; replaced tables are dropped and recreated.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = properties or {}

    def create_detail_tables(self) -> None:
        for name, columns in DETAIL_SCHEMAS.items():
            empty = self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))
            empty.write.jdbc(self.url, name, mode="append", properties=self.properties)

    def append(self, name: str, df: DataFrame) -> None:
        columns = DETAIL_SCHEMAS[name]
        out = df.select(*[F.col(c).cast(t) for c, t in columns])
        out.write.jdbc(self.url, name, mode="append", properties=self.properties)

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, name, mode="overwrite", properties=self.properties)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        names = names or ALL_TABLES
        counts = [self.table(n).select(F.lit(n).alias("table_name"), F.count("*").alias("row_count")) for n in names]
        out = counts[0]
        for part in counts[1:]:
            out = out.unionByName(part)
        return out
