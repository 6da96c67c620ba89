"""Reading the landed input tables.

The job's inputs live as Parquet datasets named after the relation in one
folder (``<folder>/<name>.parquet``). Parquet keeps the scans columnar, so the
operators' projections and filters reach the reader as ``ReadSchema`` and
``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_RECORDS = "sale_records"
SALES_CSV_LINES = "sales_csv_lines"
USER_RECORDS = "user_records"
USER_PAGES = "user_pages"
WEATHER_REPLIES = "weather_replies"

# Columns of one sale line as delivered, in the order they are published.
SALE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
# The sale columns plus where and when the line landed.
SALE_RECORD_COLUMNS = SALE_COLUMNS + ["source_file", "line_no", "received_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALE_RECORDS)


def user_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_RECORDS)


def weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_REPLIES)


def user_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_PAGES)


def sales_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES_CSV_LINES)
