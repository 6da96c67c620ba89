"""Erasing customers from the ten stored tables, as if they had never been there."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.operators import enrich, summaries
from salesight.plans.committed import CommittedTables, Step, read_parts
from salesight.plans.refresh import MEASURES_BY, summarize
from salesight.plans.storage import ALL_TABLES

#: Tables with rows of single customers.
HOLD_CUSTOMERS = ["sales", "customers", "user_weather", "sales_customers", "weather", "waiting_sales"]

def forget(tables: CommittedTables, name: str, erased: DataFrame) -> None:
    """Removes all rows of the customers in ``erased`` (``customer_id``) in one commit; a repeat changes nothing.

    Rows without a customer stay. A customer's own sums go with the customer; the
    other sums and the summaries are made anew from the sales that are left.
    Earlier commits still list the old folders: delete these once nothing reads them.
    """
    step = tables.begin(name)
    # Every table is compared with the ids, so they are looked up once. Counting them shows Spark
    # how few they are, and it need not shuffle the tables.
    erased = erased.where("customer_id is not null").distinct().persist(StorageLevel.DISK_ONLY)
    try:
        erased.count()
        _erase(step, erased)
    finally:
        erased.unpersist()
    step.commit()


def _erase(step: Step, erased: DataFrame) -> None:
    left = lambda table: step.read(table).join(erased, "customer_id", "left_anti").select(*step.read(table).columns)
    for table in HOLD_CUSTOMERS:
        step.replace(table, left(table))
    step.replace("products", summaries.products(step.read("sales")))
    priced = enrich.with_sale_cents(step.read("sales_customers"))
    for table, key in MEASURES_BY.items():
        rows = left(table) if key == "customer_id" else enrich.measures(priced, [key])
        step.drop(table)
        step.merge(table, [key], rows, lambda rows, key=key: enrich.fold(rows, [key]))
    summarize(step, step.read("customers"), step.read("user_weather"))


def erased_rows(tables: CommittedTables, before: int, after: int) -> DataFrame:
    """Rows of each of the ten tables at two commits."""
    counts = [
        read_parts(tables.spark, t, parts).select(F.lit(t).alias("table_name"), F.lit(v == before).alias("old"))
        for v, parts in [(v, tables.parts(v)) for v in (before, after)] for t in ALL_TABLES
    ]
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("table_name").agg(F.count_if("old").alias("rows_before"), F.count_if(~F.col("old")).alias("rows_after"))


# Reference SQL (DuckDB): the ten tables' sizes with and without the customers whose id ends in 17.
FORGET_CUSTOMERS_SQL = """
WITH e AS (SELECT unnest([false, true]) AS erased),
s AS (SELECT * FROM e, sale_records WHERE NOT (erased AND COALESCE(CAST(customer_id AS VARCHAR) LIKE '%17', false))),
u AS (SELECT id, name FROM user_records WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
w AS (SELECT customer_id, json_extract_string(body, '$.weather[0].main') AS main FROM weather_replies
      WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1),
j AS (SELECT s.*, u.name, w.customer_id IS NOT NULL AS has_weather, w.main FROM s JOIN u ON s.customer_id = u.id LEFT JOIN w ON w.customer_id = u.id),
n AS (
  SELECT 'sales' AS table_name, erased, COUNT(*) AS n FROM s GROUP BY 2
  UNION ALL SELECT 'customers', erased, COUNT(*) FILTER (WHERE NOT (erased AND CAST(id AS VARCHAR) LIKE '%17')) FROM e, u GROUP BY 2
  UNION ALL SELECT 'sales_customers', erased, COUNT(*) FROM j GROUP BY 2
  UNION ALL SELECT 'weather', erased, COUNT(*) FILTER (WHERE has_weather) FROM j GROUP BY 2
  UNION ALL SELECT 'products', erased, COUNT(DISTINCT product_id) + MAX(CAST(product_id IS NULL AS INT)) FROM s GROUP BY 2
  UNION ALL SELECT 'sales_by_cus', erased, COUNT(DISTINCT name) FROM j GROUP BY 2
  UNION ALL SELECT 'avg_quant', erased, COUNT(DISTINCT product_id) FROM j GROUP BY 2
  UNION ALL SELECT 'top_selling', erased, LEAST(10, COUNT(DISTINCT product_id)) FROM j GROUP BY 2
  UNION ALL SELECT 'monthly_volume', erased, COUNT(DISTINCT strftime(order_date, '%Y-%m')) FROM j GROUP BY 2
  UNION ALL SELECT 'avg_sale_weather', erased, COUNT(DISTINCT main) FROM j GROUP BY 2)
SELECT table_name, SUM(n) FILTER (WHERE NOT erased) AS rows_before, COALESCE(SUM(n) FILTER (WHERE erased), 0) AS rows_after FROM n GROUP BY 1
"""
