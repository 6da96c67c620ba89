"""Further summaries of the joined sales: by customer, by time, by weather and by place.

All of them fold the sales to ``(customer_id, keys)`` grain first (see
:func:`salesight.operators.enrich.known_measures`) and join the directory and
the weather snapshot at that grain. Per-group rankings use ``row_number`` over
windows partitioned by the group, after the fold, so a window sees one row per
(group, product) and never a raw sale line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesight.functions import decimal_text, money_sum, month_label, sale_cents, to_money
from salesight.operators import enrich
from salesight.operators.oracle_ctes import CURRENT_USERS_CTE, JOINED_SALES_CTE, SALE_VALUE_SQL, USER_WEATHER_CTE
from salesight.operators.users import current_users

# Conditions that get their own column in the weather pivot; anything else is 'other'.
PIVOT_CONDITIONS = ["Clear", "Clouds", "Rain", "Drizzle", "Snow", "Thunderstorm", "Mist", "Fog", "Haze"]
RFM_AS_OF = dt.date(2025, 1, 1)
TOP_PER_GROUP = 5
TOP_CUSTOMERS = 20
BAND_WIDTH = 5


def _money(col: str = "value") -> F.Column:
    return to_money(money_sum(col))


def spending_by_customer_id(m: DataFrame) -> DataFrame:
    """Spending and line count per customer id (m: known measures with ``name``)."""
    return m.groupBy("customer_id", "name").agg(
        F.sum("n_rows").alias("n_rows"), _money().alias("customer_spending")
    )


def monthly_units(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"), F.sum("n_rows").alias("n_rows"))
    )


def daily_revenue(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.sum("n_rows").alias("n_rows"), _money().alias("sale_value"))
    )


def product_month_revenue(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("month").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("month", "product_id")
        .agg(_money().alias("sale_value"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )


def top_per_group(m: DataFrame, group: str, k: int = TOP_PER_GROUP) -> DataFrame:
    """The ``k`` highest-revenue products per group, ties to the lower product id.

    Revenue is folded to (group, product) first; ``row_number() <= k`` over
    the group lets Spark apply the limit inside each task before the shuffle.
    """
    revenue = (
        m.where(F.col(group).isNotNull() & F.col("product_id").isNotNull())
        .groupBy(group, "product_id")
        .agg(money_sum("value").alias("revenue"))
    )
    by_revenue = Window.partitionBy(group).orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = revenue.withColumn("rank", F.row_number().over(by_revenue)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int"), "product_id", to_money("revenue").alias("sale_value"))


def top_customers(m: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` biggest spenders, ties to the lower id, numbered 1..k.

    The sort and limit keep ``k`` rows per task; the numbering runs on those
    ``k`` rows only.
    """
    spend = m.groupBy("customer_id", "name").agg(money_sum("value").alias("spend"))
    top = spend.orderBy(F.desc("spend"), F.asc("customer_id")).limit(k)
    numbered = top.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("spend"), F.asc("customer_id")))
    )
    return numbered.select(
        F.col("rank").cast("int"), "customer_id", "name", to_money("spend").alias("customer_spending")
    )


def customer_rfm(m_orders: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``m_orders`` holds known measures at (customer_id, order_id) grain with
    ``last_order`` (latest order date of the pair).
    """
    per_customer = m_orders.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"),
        F.count("order_id").alias("n_orders"),
        _money().alias("monetary"),
    )
    return per_customer.where(F.col("last_order").isNotNull()).select(
        "customer_id",
        "last_order",
        F.datediff(F.lit(as_of), F.col("last_order")).cast("int").alias("recency_days"),
        "n_orders",
        "monetary",
    )


def cohort_retention(active_months: DataFrame) -> DataFrame:
    """Customers active per (first-purchase month, months since).

    ``active_months`` has one row per (customer_id, month_start) of a known
    customer's purchases.
    """
    first = active_months.groupBy("customer_id").agg(F.min("month_start").alias("cohort_start"))
    sizes = first.groupBy("cohort_start").agg(F.count("*").alias("cohort_size"))
    offsets = active_months.join(first, "customer_id").select(
        "cohort_start", F.months_between("month_start", "cohort_start").cast("int").alias("offset"), "customer_id"
    )
    active = offsets.groupBy("cohort_start", "offset").agg(F.count("*").alias("active"))
    return active.join(sizes, "cohort_start").select(
        month_label("cohort_start").alias("cohort"), "offset", "active", "cohort_size"
    )


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's (``monthly``: month_start, value).

    The previous month is found by an equi-join on the shifted month, not by a
    window over all months, so no single task sees the whole series.
    """
    prev = monthly.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("value").alias("prev")
    )
    joined = monthly.join(prev, "month_start", "left")
    sv, pv = to_money("value"), to_money("prev")
    return joined.select(
        month_label("month_start").alias("month"),
        sv.alias("sale_value"),
        pv.alias("prev_value"),
        F.when(pv != 0, (sv - pv) / pv).alias("growth"),
    )


def running_customer_spending(daily: DataFrame) -> DataFrame:
    """Daily spending per customer and the running total (``daily``: customer_id, order_day, value)."""
    to_date = Window.partitionBy("customer_id").orderBy("order_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "customer_id",
        "order_day",
        to_money("value").alias("day_value"),
        to_money(F.sum("value").over(to_date)).alias("running_value"),
    )


def revenue_rollup(m: DataFrame) -> DataFrame:
    """Revenue by (year, month) with yearly subtotals and a grand total (``m`` keyed by year, month)."""
    rolled = (
        m.where(F.col("year").isNotNull())
        .rollup("year", "month")
        .agg(F.sum("n_rows").alias("n_rows"), _money().alias("sale_value"), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"), "n_rows", "sale_value")


def weather_revenue_pivot(m: DataFrame) -> DataFrame:
    """Monthly revenue split into one column per current weather condition of the buyers."""
    cond = F.when(F.col("weather_main").isin(PIVOT_CONDITIONS), F.col("weather_main")).otherwise(F.lit("other"))
    rows = m.where(F.col("month").isNotNull() & F.col("weather_main").isNotNull()).withColumn("condition", cond)
    pivoted = rows.groupBy("month").pivot("condition", PIVOT_CONDITIONS + ["other"]).agg(F.sum("value"))
    cols = PIVOT_CONDITIONS + ["other"]
    return pivoted.select(
        "month", *[to_money(F.coalesce(F.col(c), F.lit(0).cast("bigint"))).alias(c) for c in cols]
    )


def revenue_by_temperature_band(m: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Revenue per band of the buyer's current temperature (``m`` at customer grain with ``main_temp``)."""
    band = (F.floor(F.col("main_temp") / width) * width).cast("bigint")
    return (
        m.where(F.col("main_temp").isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(F.sum("n_rows").alias("n_rows"), F.countDistinct("customer_id").alias("n_customers"), _money().alias("sale_value"))
    )


def avg_order_value(m_orders: DataFrame) -> DataFrame:
    """Orders and mean order value per customer (``m_orders`` at (customer_id, order_id) grain)."""
    orders = m_orders.where(F.col("order_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        (to_money(money_sum("value")) / F.count("*")).alias("avg_order_value"),
    )


def customer_geo_cells(user_records: DataFrame, spend: DataFrame) -> DataFrame:
    """Customers and revenue per one-degree cell (``spend``: customer_id, value over all their sales)."""
    located = current_users(user_records).select(
        F.col("id").alias("customer_id"),
        F.floor(decimal_text(F.col("address.geo.lat"))).cast("int").alias("cell_lat"),
        F.floor(decimal_text(F.col("address.geo.lng"))).cast("int").alias("cell_lon"),
    ).where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull())
    joined = located.join(spend, "customer_id", "left")
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.count("*").alias("n_customers"), _money().alias("sale_value")
    )


def product_weather_lift(m: DataFrame) -> DataFrame:
    """How much more (or less) of its revenue a product makes under each current condition.

    ``m``: measures of known customers' sales with ``product_id`` and
    ``weather_main``, restricted to buyers with a condition. lift = (product's
    revenue under the condition / all revenue under the condition) divided by
    (product's revenue / all revenue). Shares come from exact cent totals;
    NULL where a denominator is 0. Totals per condition and per product are
    aggregates joined back and the overall total is a scalar subquery, so no
    window runs over all rows.
    """
    rows = m.where(F.col("product_id").isNotNull() & F.col("weather_main").isNotNull())
    cell = rows.groupBy("weather_main", "product_id").agg(money_sum("value").alias("cents"))
    per_condition = cell.groupBy("weather_main").agg(F.sum("cents").alias("condition_cents"))
    per_product = cell.groupBy("product_id").agg(F.sum("cents").alias("product_cents"))
    all_cents = cell.agg(F.sum("cents")).scalar()
    joined = cell.join(per_condition, "weather_main").join(per_product, "product_id")
    share_here = F.try_divide(F.col("cents").cast("double"), F.col("condition_cents").cast("double"))
    share_all = F.try_divide(F.col("product_cents").cast("double"), all_cents.cast("double"))
    return joined.select(
        "weather_main",
        "product_id",
        to_money("cents").alias("sale_value"),
        share_here.alias("share_in_condition"),
        share_all.alias("share_overall"),
        F.try_divide(share_here, share_all).alias("lift"),
    )


def order_grain(sales: DataFrame) -> DataFrame:
    """Sales folded to (customer_id, order_id): value and the latest order date of the pair."""
    grain = ["customer_id", "order_id"]
    rows = sales.where(F.col("customer_id").isNotNull())
    rows = rows.select(*grain, sale_cents().alias("value"), F.to_date("order_date").alias("day"))
    return enrich.dealt_by(rows, grain).groupBy(*grain).agg(F.sum("value").alias("value"), F.max("day").alias("last_order"))


def revenue_by_weather_at_sale(daily: DataFrame, observations: DataFrame) -> DataFrame:
    """Sales and revenue by the weather last observed for the buyer before the day of the order.

    ``daily`` holds measures per customer and ``order_day``; ``observations`` are
    parsed weather replies. Both are put on one time line per customer, where each
    day takes the observation that precedes its midnight (UTC). The time lines
    hold days and lookups, never single sales. Days without an earlier
    observation, or whose latest one names no condition, are left out.
    """
    seen = observations.select(
        "customer_id",
        F.unix_micros("requested_at").alias("at"),
        "request_id",
        F.struct("weather_main").alias("seen"),
    )
    midnight = F.unix_date("order_day").cast("bigint") * 86_400_000_000
    days = daily.select("customer_id", midnight.alias("at"), "n_rows", "value").where(F.col("at").isNotNull())
    # NULL request ids come first, so a day precedes an observation made at its midnight.
    earlier = Window.partitionBy("customer_id").orderBy("at", F.asc_nulls_first("request_id")).rowsBetween(Window.unboundedPreceding, 0)
    line = days.unionByName(seen, allowMissingColumns=True).withColumn("seen", F.last("seen", ignorenulls=True).over(earlier))
    placed = line.where(F.col("n_rows").isNotNull() & F.col("seen.weather_main").isNotNull())
    return placed.groupBy("seen.weather_main").agg(F.sum("n_rows").alias("n_rows"), to_money(money_sum("value")).alias("sale_value"))


# Reference SQL (DuckDB) for the summaries above.

SPENDING_BY_CUSTOMER_ID_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT customer_id, name, COUNT(*) AS n_rows, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS customer_spending
FROM j GROUP BY customer_id, name
"""

MONTHLY_UNITS_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       COUNT(*) AS n_rows
FROM j WHERE order_date IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS n_rows, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE order_date IS NOT NULL GROUP BY 1
"""

PRODUCT_MONTH_REVENUE_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, product_id, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM j WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH {JOINED_SALES_CTE},
r AS (SELECT strftime(order_date, '%Y-%m') AS month, product_id, COALESCE(SUM(sv), 0) AS rev
      FROM j WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(rk AS INTEGER) AS rank, product_id, CAST(rev AS DOUBLE) AS sale_value FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rev DESC, product_id) AS rk FROM r)
WHERE rk <= 5
"""

TOP_CUSTOMERS_SQL = f"""
WITH {JOINED_SALES_CTE},
r AS (SELECT customer_id, name, COALESCE(SUM(sv), 0) AS spend FROM j GROUP BY 1, 2)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, name, CAST(spend AS DOUBLE) AS customer_spending FROM (
  SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS rk FROM r)
WHERE rk <= 20
"""

CUSTOMER_RFM_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT customer_id, CAST(MAX(order_date) AS DATE) AS last_order,
       CAST(DATE '2025-01-01' - CAST(MAX(order_date) AS DATE) AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS n_orders, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS monetary
FROM j GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL
"""

COHORT_RETENTION_SQL = f"""
WITH {JOINED_SALES_CTE},
am AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM j WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cm FROM am GROUP BY 1),
sz AS (SELECT cm, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(c.cm, '%Y-%m') AS cohort,
       CAST(date_diff('month', c.cm, am.m) AS INTEGER) AS "offset",
       COUNT(*) AS active, sz.cohort_size
FROM am JOIN c USING (customer_id) JOIN sz ON sz.cm = c.cm
GROUP BY c.cm, am.m, sz.cohort_size
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {JOINED_SALES_CTE},
mv AS (SELECT date_trunc('month', order_date) AS m, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS v
       FROM j WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, a.v AS sale_value, b.v AS prev_value,
       CASE WHEN b.v <> 0 THEN (a.v - b.v) / b.v END AS growth
FROM mv a LEFT JOIN mv b ON b.m = a.m - INTERVAL 1 MONTH
"""

RUNNING_CUSTOMER_SPENDING_SQL = f"""
WITH {JOINED_SALES_CTE},
d AS (SELECT customer_id, CAST(order_date AS DATE) AS order_day, COALESCE(SUM(sv), 0) AS v
      FROM j WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, order_day, CAST(v AS DOUBLE) AS day_value,
       CAST(SUM(v) OVER (PARTITION BY customer_id ORDER BY order_day) AS DOUBLE) AS running_value
FROM d
"""

REVENUE_ROLLUP_SQL = f"""
WITH {JOINED_SALES_CTE}
SELECT CASE WHEN GROUPING(year(order_date)) = 1 THEN 'total'
            WHEN GROUPING(month(order_date)) = 1 THEN 'year' ELSE 'month' END AS level,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS n_rows, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j WHERE order_date IS NOT NULL
GROUP BY ROLLUP (year(order_date), month(order_date))
"""

WEATHER_REVENUE_PIVOT_SQL = f"""
WITH {JOINED_SALES_CTE}, {USER_WEATHER_CTE},
x AS (SELECT strftime(order_date, '%Y-%m') AS month, weather_main, sv FROM j JOIN uw USING (customer_id)
      WHERE order_date IS NOT NULL AND weather_main IS NOT NULL)
SELECT month,
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Clear'), 0) AS DOUBLE) AS "Clear",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Clouds'), 0) AS DOUBLE) AS "Clouds",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Rain'), 0) AS DOUBLE) AS "Rain",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Drizzle'), 0) AS DOUBLE) AS "Drizzle",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Snow'), 0) AS DOUBLE) AS "Snow",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Thunderstorm'), 0) AS DOUBLE) AS "Thunderstorm",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Mist'), 0) AS DOUBLE) AS "Mist",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Fog'), 0) AS DOUBLE) AS "Fog",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main = 'Haze'), 0) AS DOUBLE) AS "Haze",
  CAST(COALESCE(SUM(sv) FILTER (WHERE weather_main NOT IN
       ('Clear','Clouds','Rain','Drizzle','Snow','Thunderstorm','Mist','Fog','Haze')), 0) AS DOUBLE) AS other
FROM x GROUP BY month
"""

REVENUE_BY_TEMPERATURE_BAND_SQL = f"""
WITH {JOINED_SALES_CTE}, {USER_WEATHER_CTE}
SELECT CAST(5 * floor(main_temp / 5) AS BIGINT) AS band_start, COUNT(*) AS n_rows,
       COUNT(DISTINCT customer_id) AS n_customers, CAST(COALESCE(SUM(sv), 0) AS DOUBLE) AS sale_value
FROM j JOIN uw USING (customer_id) WHERE main_temp IS NOT NULL GROUP BY 1
"""

AVG_ORDER_VALUE_SQL = f"""
WITH {JOINED_SALES_CTE},
o AS (SELECT customer_id, order_id, COALESCE(SUM(sv), 0) AS v FROM j WHERE order_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, COUNT(*) AS n_orders, CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM o GROUP BY customer_id
"""

CUSTOMER_GEO_CELLS_SQL = f"""
WITH {CURRENT_USERS_CTE},
sp AS (SELECT customer_id, SUM({SALE_VALUE_SQL}) AS v FROM sale_records GROUP BY 1)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       COUNT(*) AS n_customers, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS sale_value
FROM cur LEFT JOIN sp ON sp.customer_id = cur.id
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_WEATHER_SQL = f"""
WITH {JOINED_SALES_CTE}, {USER_WEATHER_CTE},
r AS (SELECT weather_main, product_id, COALESCE(SUM(sv), 0) AS rev FROM j JOIN uw USING (customer_id)
      WHERE product_id IS NOT NULL AND weather_main IS NOT NULL GROUP BY 1, 2)
SELECT weather_main, CAST(rk AS INTEGER) AS rank, product_id, CAST(rev AS DOUBLE) AS sale_value FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_main ORDER BY rev DESC, product_id) AS rk FROM r)
WHERE rk <= 5
"""

PRODUCT_WEATHER_LIFT_SQL = f"""
WITH {JOINED_SALES_CTE}, {USER_WEATHER_CTE},
c AS (SELECT weather_main, product_id, CAST(COALESCE(SUM(sv), 0) * 100 AS BIGINT) AS cents FROM j JOIN uw USING (customer_id)
      WHERE product_id IS NOT NULL AND weather_main IS NOT NULL GROUP BY 1, 2),
pc AS (SELECT weather_main, SUM(cents) AS condition_cents FROM c GROUP BY 1),
pp AS (SELECT product_id, SUM(cents) AS product_cents FROM c GROUP BY 1),
t AS (SELECT SUM(cents) AS all_cents FROM c)
SELECT c.weather_main, c.product_id, CAST(c.cents AS DOUBLE) / 100 AS sale_value,
       CASE WHEN condition_cents <> 0 THEN CAST(c.cents AS DOUBLE) / CAST(condition_cents AS DOUBLE) END AS share_in_condition,
       CASE WHEN all_cents <> 0 THEN CAST(product_cents AS DOUBLE) / CAST(all_cents AS DOUBLE) END AS share_overall,
       CASE WHEN condition_cents <> 0 AND all_cents <> 0 AND product_cents <> 0
            THEN (CAST(c.cents AS DOUBLE) / CAST(condition_cents AS DOUBLE))
                 / (CAST(product_cents AS DOUBLE) / CAST(all_cents AS DOUBLE)) END AS lift
FROM c JOIN pc USING (weather_main) JOIN pp USING (product_id), t
"""

REVENUE_BY_WEATHER_AT_SALE_SQL = f"""
WITH {JOINED_SALES_CTE},
o AS (SELECT customer_id, requested_at, request_id, json_extract_string(body, '$.weather[0].main') AS weather_main
      FROM weather_replies WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT customer_id, CAST(order_date AS DATE) AS day, COUNT(*) AS n, SUM(sv) AS v FROM j
      WHERE order_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT d.*, o.weather_main FROM d JOIN o
        ON o.customer_id = d.customer_id AND o.requested_at < (d.day::TIMESTAMP AT TIME ZONE 'UTC')
      QUALIFY row_number() OVER (PARTITION BY d.customer_id, d.day ORDER BY o.requested_at DESC, o.request_id DESC) = 1)
SELECT weather_main, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS sale_value
FROM a WHERE weather_main IS NOT NULL GROUP BY 1
"""
