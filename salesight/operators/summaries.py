"""The job's five summaries, the product list and the two dashboard series.

Each summary takes measure rows (see :mod:`salesight.operators.enrich`) that
already carry its group keys, so the same code serves a fold of raw sales and
a persisted table of joined sales. Missing group keys are left out, sums skip
NULLs and are 0 when everything is NULL, and money stays in exact integer
cents until it is published as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.functions import money_sum, to_money
from salesight.operators.oracle_ctes import JOINED_SALES_CTE, USER_WEATHER_CTE

TOP_K = 10


def _total(col: str = "value") -> F.Column:
    return to_money(money_sum(col))


def sales_by_cus(m: DataFrame) -> DataFrame:
    """Spending per customer *name*; ``customer_id`` is the sum of the ids of the group's rows.

    Customers who share a name merge. The summed id is kept for compatibility
    with the stored table; it identifies nobody and must not be joined on.
    """
    return (
        m.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum(F.col("customer_id") * F.col("n_rows")).cast("bigint").alias("customer_id"),
            _total().alias("customer_spending"),
        )
    )


def avg_quant(m: DataFrame) -> DataFrame:
    """Mean quantity per sale line for each product (each line counts once)."""
    return (
        m.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg((F.sum("units").cast("double") / F.nullif(F.sum("n_qty"), F.lit(0))).alias("quantity"))
    )


def product_revenue(m: DataFrame) -> DataFrame:
    """Exact revenue per product in cents (``cents``), the ranking key of the top products."""
    return m.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(money_sum("value").alias("cents"))


def top_selling(m: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products with the highest revenue; ties go to the lower product id.

    Sort plus limit plans as ``TakeOrderedAndProject``: each task keeps its
    own top ``k`` and only those rows are merged, with no global sort.
    """
    ranked = product_revenue(m).orderBy(F.desc("cents"), F.asc("product_id")).limit(k)
    return ranked.select("product_id", to_money("cents").alias("sale_value"))


def monthly_volume(m: DataFrame) -> DataFrame:
    """Revenue per calendar month ('yyyy-MM'); months without rows are absent."""
    return (
        m.where(F.col("month").isNotNull())
        .groupBy(F.col("month").alias("order_date"))
        .agg(_total().alias("sale_value"))
    )


def avg_sale_weather(m: DataFrame) -> DataFrame:
    """Mean sale line value per current weather condition of the buyer.

    The mean is the exact sum divided by the count of valued lines.
    """
    return (
        m.where(F.col("weather_main").isNotNull())
        .groupBy("weather_main")
        .agg(F.try_divide(to_money(F.sum("value")), F.sum("n_value")).alias("sale_value"))
    )


def products(sales: DataFrame) -> DataFrame:
    """Distinct product ids over all sales, known customers or not; one NULL row at most."""
    return sales.select("product_id").distinct()


def report_customer_spending(m: DataFrame) -> DataFrame:
    """The customer spending chart's series: name and total spending, ordered by name."""
    return sales_by_cus(m).select("name", "customer_spending").orderBy("name")


def report_top_products(m: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top products chart's series; ids become text labels after ranking numerically."""
    top = top_selling(m, k)
    return top.orderBy(F.desc("sale_value"), F.asc("product_id")).select(
        F.col("product_id").cast("string").alias("product_id"), "sale_value"
    )


def dashboard_series(by_customer: DataFrame, by_product: DataFrame, k: int = TOP_K) -> DataFrame:
    """Both dashboard series in one result: (chart, label, value)."""
    spending = sales_by_cus(by_customer).select(
        F.lit("customer_spending").alias("chart"), F.col("name").alias("label"), F.col("customer_spending").alias("value")
    )
    top = top_selling(by_product, k).select(
        F.lit("top_products").alias("chart"), F.col("product_id").cast("string").alias("label"), F.col("sale_value").alias("value")
    )
    return spending.unionByName(top)


# Reference SQL (DuckDB) for the summaries above.

SALES_BY_CUS_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT name, CAST(SUM(customer_id) AS BIGINT) AS customer_id,
       CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS customer_spending
FROM j WHERE name IS NOT NULL GROUP BY name
"""

AVG_QUANT_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT product_id, AVG(quantity) AS quantity FROM j WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_REVENUE_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT product_id, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE product_id IS NOT NULL GROUP BY product_id
"""

TOP_SELLING_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT product_id, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE product_id IS NOT NULL GROUP BY product_id
ORDER BY COALESCE(SUM(sv), 0) DESC, product_id LIMIT 10
"""

MONTHLY_VOLUME_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT strftime(order_date, '%Y-%m') AS order_date, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE order_date IS NOT NULL GROUP BY 1
"""

AVG_SALE_WEATHER_SQL = f"""
WITH {JOINED_SALES_CTE}, {USER_WEATHER_CTE}
SELECT weather_main, CAST(SUM(sv) AS DOUBLE) / NULLIF(COUNT(sv), 0) AS sale_value
FROM j JOIN uw USING (customer_id) WHERE weather_main IS NOT NULL GROUP BY weather_main
"""

PRODUCTS_SQL = "SELECT DISTINCT product_id FROM sale_records"

REPORT_CUSTOMER_SPENDING_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT name, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS customer_spending
FROM j WHERE name IS NOT NULL GROUP BY name ORDER BY name
"""

REPORT_TOP_PRODUCTS_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT CAST(product_id AS VARCHAR) AS product_id, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE product_id IS NOT NULL GROUP BY j.product_id
ORDER BY COALESCE(SUM(sv), 0) DESC, j.product_id LIMIT 10
"""

DASHBOARD_SERIES_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT 'customer_spending' AS chart, name AS label, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS value
FROM j WHERE name IS NOT NULL GROUP BY name
UNION ALL
SELECT * FROM (
  SELECT 'top_products' AS chart, CAST(product_id AS VARCHAR) AS label, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS value
  FROM j WHERE product_id IS NOT NULL GROUP BY j.product_id
  ORDER BY COALESCE(SUM(sv), 0) DESC, j.product_id LIMIT 10)
"""
