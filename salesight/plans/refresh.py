"""Keeping the ten stored tables up to date with each night's sale files and directory fetch.

A refresh works on what is new: the night's sale rows, and older rows whose
customer appears only now. These wait in the table ``waiting_sales``, so stored
sales are not read again. Their measures are merged into keyed sums per customer,
product and month, from which the five summaries follow; they equal those of
a full run on all input. The detail tables ``sales_customers`` and ``weather``
keep each sale with the identity and weather known when it was matched; here
``weather`` also names the customer, so that a customer can be erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.functions import sale_cents
from salesight.operators import enrich, summaries, weather
from salesight.plans.committed import CommittedTables, Step
from salesight.sources.directory import merge_directory
from salesight.sources.tables import SALE_COLUMNS

#: Sums kept per key, from which the summaries are made.
MEASURES_BY = {"customer_measures": "customer_id", "product_measures": "product_id", "month_measures": "month"}


def _match(step: Step, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds the sales whose customer is known, new and waiting ones, to ``sales_customers``; the others wait."""
    pending = sales.unionByName(step.read("waiting_sales")) if step.has("waiting_sales") else sales
    matched = step.append("sales_customers", enrich.sales_customers(pending, customers))
    # A sale without a customer id never finds one.
    waiting = pending.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left_anti")
    step.replace("waiting_sales", waiting.select(*SALE_COLUMNS))
    return matched


def summarize(step: Step, customers: DataFrame, snapshot: DataFrame) -> None:
    by_customer, by_product, by_month = (step.read(name) for name in MEASURES_BY)
    with_weather = by_customer.join(snapshot.select("customer_id", "weather_main"), "customer_id")
    step.replace("sales_by_cus", summaries.sales_by_cus(by_customer.join(customers.select("customer_id", "name"), "customer_id")))
    step.replace("avg_quant", summaries.avg_quant(by_product))
    step.replace("top_selling", summaries.top_selling(by_product))
    step.replace("monthly_volume", summaries.monthly_volume(by_month))
    step.replace("avg_sale_weather", summaries.avg_sale_weather(with_weather))


def refresh(tables: CommittedTables, name: str, sales: DataFrame, entries: DataFrame, replies: DataFrame) -> bool:
    """Brings the tables up to date and commits them together; a refresh of the same name is applied once.

    ``sales`` are the new sale rows, ``entries`` the newly fetched customers
    (``customer_id``, identity, coordinates and ``fetched_at``) and ``replies`` all
    weather replies. The first refresh fills empty storage. Returns False where
    ``name`` was applied before.
    """
    if tables.applied(name):
        return False
    step = tables.begin(name)
    new_sales = step.append("sales", sales.select(*SALE_COLUMNS))
    products = summaries.products(new_sales)
    step.replace("products", products.union(step.read("products")).distinct() if step.has("products") else products)

    stored = step.read("customers").withColumnRenamed("updated_at", "fetched_at") if step.has("customers") else entries.limit(0)
    customers = step.replace("customers", merge_directory(stored, entries))
    snapshot = step.replace("user_weather", weather.user_weather(replies))

    matched = _match(step, new_sales, customers)
    current = snapshot.select("customer_id", *weather.WEATHER_FIELDS)
    step.append("weather", matched.select("customer_id", "order_id").join(current, "customer_id"))
    priced = matched.withColumn("sale_cents", sale_cents())
    for table, key in MEASURES_BY.items():
        step.merge(table, [key], enrich.fold(enrich.measures(priced, [key]), [key]), lambda rows, key=key: enrich.fold(rows, [key]))
    summarize(step, customers, snapshot)
    step.commit()
    return True


def revenue_changes(tables: CommittedTables, before: int, after: int) -> DataFrame:
    """Rows and revenue of each month that the tables hold after a refresh, beside those before it."""
    month = lambda version, label: tables.read("month_measures", version).where("month is not null").select(
        F.col("month").alias("order_date"), F.col("n_rows").alias(f"{label}_rows"), (F.coalesce("value", F.lit(0)) / 100).alias(f"{label}_value")
    )
    both = month(after, "new").join(month(before, "old"), "order_date", "left")
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return both.select("order_date", zero("old_rows", "bigint"), "new_rows", zero("old_value", "double"), "new_value")


def replace_summaries(tables: CommittedTables, name: str, summaries_by_name: dict[str, DataFrame]) -> None:
    """Replaces the product list and the summaries together; until all are written, readers see the old ones."""
    step = tables.begin(name)
    for table, rows in summaries_by_name.items():
        step.replace(table, rows)
    step.commit()


# Reference SQL (DuckDB): what a refresh at the start of December 2024 changes.
NIGHTLY_REFRESH_SQL = """
WITH old_ids AS (SELECT DISTINCT id FROM user_records),
new_ids AS (SELECT id FROM old_ids UNION
  SELECT CAST(json_extract(unnest(json_extract(body, '$[*]')), '$.id') AS BIGINT) FROM user_pages
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END),
s AS (SELECT *, strftime(order_date, '%Y-%m') AS month, customer_id IN (FROM old_ids) AND received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS old,
        CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity AS sv
      FROM sale_records
      WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM new_ids WHERE id IS NOT NULL))
SELECT month AS order_date, COUNT(*) FILTER (WHERE old) AS old_rows, COUNT(*) AS new_rows,
       CAST(COALESCE(SUM(sv) FILTER (WHERE old), 0) AS DOUBLE) AS old_value, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS new_value
FROM s GROUP BY month
"""

# Reference SQL (DuckDB): spending per name from the rows received before July 2024 and from all rows.
SAFE_SUMMARY_REPLACE_SQL = """
WITH u AS (SELECT id, name FROM user_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
s AS (SELECT name, received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS old,
        CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity AS sv
      FROM sale_records JOIN u ON customer_id = id WHERE name IS NOT NULL),
o AS (SELECT name, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS customer_spending FROM s WHERE old GROUP BY 1)
SELECT 'old' AS stage, * FROM o UNION ALL SELECT 'broken', * FROM o
UNION ALL SELECT 'new', name, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) FROM s GROUP BY name
"""
