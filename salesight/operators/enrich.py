"""Joining sales to customers and weather, and the compact measure rows behind every summary.

Two shapes of input feed the summaries:

* **Priced rows** — one row per sale line of a known customer with its exact
  value in cents. This is what the detail tables hold.
* **Measure rows** — additive partial aggregates (``n_rows``, ``units``,
  ``n_qty``, ``value``, ``n_value``) at some grain. A priced row converts to a
  measure row by a projection; many rows fold into one by summing.

The summaries fold the raw sales to ``(customer_id, keys)`` grain *before* they
meet the directory. With further keys there are nearly as many groups as rows, so
the rows are dealt by all keys first (see :func:`dealt_by`); a customer holding a
large share of the rows is still spread over many tasks. By customer alone, the
map-side phase of the aggregate combines the rows inside each task. Joins carry no broadcast hints: Spark
broadcasts a side whose measured size is below its own threshold, and adaptive
execution splits skewed partitions of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.functions import month_label, month_start, sale_cents, sale_value
from salesight.operators.oracle_ctes import JOINED_SALES_CTE, USER_WEATHER_CTE
from salesight.operators.users import customers as customers_relation
from salesight.operators.weather import WEATHER_FIELDS
from salesight.sources.tables import SALE_COLUMNS

MEASURE_COLUMNS = ["n_rows", "units", "n_qty", "value", "n_value"]

# Calendar keys derived from the order date on demand.
DERIVED_KEYS = {
    "month": lambda: month_label("order_date"),
    "month_start": lambda: month_start("order_date"),
    "order_day": lambda: F.to_date("order_date"),
    "year": lambda: F.year("order_date"),
    "month_of_year": lambda: F.month("order_date"),
}
USER_FIELDS = ["name", "username", "email", "lat", "lon"]


def current_ids(user_records: DataFrame) -> DataFrame:
    """Distinct directory ids as ``customer_id``; every id has a current entry."""
    return user_records.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()


def sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sale of a known customer with the customer's identity and coordinates.

    Inner join on ``customer_id``: sales of unknown customers drop out and a
    NULL id matches nothing. Columns come back in the published order.
    """
    joined = sales.select(*SALE_COLUMNS).join(customers, "customer_id", "inner")
    return joined.select(*SALE_COLUMNS, *USER_FIELDS)


def priced_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined sales plus ``sale_value`` (price rounded to cents times quantity), published as DOUBLE."""
    return sales_customers(sales, customers).withColumn("sale_value", sale_value())


def weather_transaction(sales: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Copies a customer's current weather onto every one of their sales, keyed by order id.

    The link is ``customer_id``; ``order_id`` is not a key and may repeat.
    """
    weather = snapshot.select("customer_id", *WEATHER_FIELDS)
    return sales.select("customer_id", "order_id").join(weather, "customer_id", "inner").select("order_id", *WEATHER_FIELDS)


def with_sale_cents(rows: DataFrame) -> DataFrame:
    """Adds the exact line value in cents, ``sale_cents``, to rows that carry price and quantity."""
    return rows.withColumn("sale_cents", sale_cents())


def measures(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Projects sale rows (with ``quantity`` and price or ``sale_cents``) to measure rows; ``value`` is in cents.

    Calendar keys (see :data:`DERIVED_KEYS`) are derived from ``order_date``
    when asked for and absent.
    """
    keys = keys or []
    derived = {k: DERIVED_KEYS[k] for k in keys if k in DERIVED_KEYS and k not in rows.columns}
    if derived:
        rows = rows.withColumns({k: make() for k, make in derived.items()})
    value = F.col("sale_cents") if "sale_cents" in rows.columns else sale_cents()
    return rows.select(
        *keys,
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col("quantity").alias("units"),
        F.col("quantity").isNotNull().cast("bigint").alias("n_qty"),
        value.alias("value"),
        value.isNotNull().cast("bigint").alias("n_value"),
    )


def fold(measure_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums measure rows to the grain of ``keys``. ``value`` stays exact cents (NULL if all NULL)."""
    return measure_rows.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("units").alias("units"),
        F.sum("n_qty").alias("n_qty"),
        F.sum("value").alias("value"),
        F.sum("n_value").alias("n_value"),
    )


def dealt_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt over the shuffle partitions by ``keys``, for an aggregate with very many groups.

    Without this, a task that scans a file would hold all groups that occur in
    its part of the file. The number of partitions is given, so that Spark does not
    merge them into fewer and larger ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def customer_measures(sales: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw sales folded to ``(customer_id, *keys)`` grain; NULL customers are left out."""
    grain = ["customer_id", *(keys or [])]
    rows = measures(sales.where(F.col("customer_id").isNotNull()), grain)
    return fold(dealt_by(rows, grain) if keys else rows, grain)


def known_measures(sales: DataFrame, user_records: DataFrame, keys: list[str] | None = None, *, fields: bool = False) -> DataFrame:
    """Measures of current directory customers' sales, one row per ``customer_id`` and ``keys``.

    With ``fields`` the customer's name, username, e-mail and coordinates come along.
    """
    side = customers_relation(user_records) if fields else current_ids(user_records)
    return customer_measures(sales, keys).join(side, "customer_id", "inner" if fields else "left_semi")


def known_rows(sales: DataFrame, user_records: DataFrame) -> DataFrame:
    """Row-level sales of known customers (semi join), for row-level statistics."""
    return sales.join(current_ids(user_records), "customer_id", "left_semi")


# Reference SQL (DuckDB) for the joined relations above.

SALES_CUSTOMERS_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT order_id, customer_id, product_id, quantity, price, order_date, name, username, email, lat, lon FROM j
"""

PRICED_SALES_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT order_id, customer_id, product_id, quantity, price, order_date, name, username, email, lat, lon,
       CAST(sv AS DOUBLE) AS sale_value
FROM j
"""

WEATHER_TRANSACTION_SQL = f"""
WITH {USER_WEATHER_CTE}
SELECT order_id, weather_main, main_temp, main_humidity, wind_speed
FROM sale_records JOIN uw USING (customer_id)
WHERE customer_id IN (SELECT id FROM user_records)
"""
