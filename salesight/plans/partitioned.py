"""Month-partitioned folders of sales: full replacement and one-month backfills.

The folder is partitioned by the order month ('yyyy-MM'); rows without an
order date land in Spark's default partition and read back with a NULL month.
Readers filter on ``month`` and get partition pruning, so a backfill or a
monthly report touches only its month's files.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesight.functions import month_label


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_label("order_date"))


def write_by_month(sales: DataFrame, path: str) -> None:
    """Writes all rows under one folder per order month, replacing whatever the folder held.

    Rows of a month are brought together first, so that tasks don't each write a
    small file for every month; a month larger than a partition is split again.
    """
    with_month(sales).hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)


def in_month(month: str) -> Column:
    """Whether the order date lies in ``month`` ('yyyy-MM'), as a range that scans can filter by."""
    first = date.fromisoformat(f"{month}-01")
    following = (first + timedelta(days=31)).replace(day=1)
    day = lambda d: F.lit(d.isoformat()).cast("timestamp_ntz")
    return (F.col("order_date") >= day(first)) & (F.col("order_date") < day(following))


def rewrite_month(rows: DataFrame, path: str, month: str) -> None:
    """Replaces the partition of ``month`` ('yyyy-MM') only; every other month's files stay untouched.

    A month without rows leaves an empty partition.
    """
    rows.where(in_month(month)).write.mode("overwrite").parquet(f"{path}/month={month}")


def read_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a month-partitioned folder; ``month`` stays text (no partition type inference)."""
    full = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(full).parquet(path)


def month_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_by_month(spark, path, schema).groupBy("month").agg(F.count("*").alias("n_rows"))


# Reference SQL (DuckDB) for the partitioned writes.

WRITE_SALES_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS n_rows FROM sale_records GROUP BY 1
"""

BACKFILL_MONTH_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date,
       CAST(CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity AS DOUBLE)
         AS sale_value,
       source_file, line_no
FROM sale_records
WHERE customer_id IN (SELECT id FROM user_records) AND strftime(order_date, '%Y-%m') = '2024-03'
"""
