"""Data-quality checks and repairs on the landed sales.

Repeated order ids, re-delivered lines, sales of unknown customers, column
profiles, price outliers and late arrivals. Checks that only need per-key
counts aggregate first (with a map-side phase) and join the small result back,
so a hot key is never gathered into one task just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesight.functions import books_close_at, clean_price, money_sum, month_label, sale_cents, to_money
from salesight.operators.enrich import dealt_by
from salesight.operators.oracle_ctes import CURRENT_USERS_CTE, SALE_VALUE_SQL
from salesight.operators.users import current_users
from salesight.sources.tables import SALE_COLUMNS, SALE_RECORD_COLUMNS

# Order in which rows sharing an order id are numbered when they are re-keyed.
REKEY_ORDER = ["order_date", "customer_id", "product_id", "quantity", "price", "source_file", "line_no"]
OUTLIER_MIN_ROWS = 10
OUTLIER_SIGMAS = 3.0
# Rounding error of the deviation: one price among ten lies exactly three deviations away, not beyond.
OUTLIER_ROUNDING = 1e-12


def repeated_ids(sales: DataFrame) -> DataFrame:
    """Order ids found on two or more rows (NULL ids are never repeats)."""
    return (
        sales.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def repeated_among_many(sales: DataFrame, pieces: int = 64) -> DataFrame:
    """The rows of :func:`repeated_ids` where nearly every sale has an id of its own.

    The ids are dealt over all shuffle partitions, so that no task holds many of
    them. An id with very many rows is counted in ``pieces`` first, each in its own task.
    """
    rows = sales.where(F.col("order_id").isNotNull()).select("order_id", (F.col("line_no") % pieces).alias("piece"))
    counts = dealt_by(rows, ["order_id", "piece"]).groupBy("order_id", "piece").agg(F.count("*").alias("n"))
    return dealt_by(counts, ["order_id"]).groupBy("order_id").agg(F.sum("n").alias("n_rows")).where(F.col("n_rows") >= 2)


def duplicate_orders(sales: DataFrame) -> DataFrame:
    """Every row whose order id occurs on more than one row, the first occurrence included."""
    return sales.join(repeated_ids(sales).select("order_id"), "order_id", "left_semi")


def rekey_orders(sales: DataFrame, pieces: int | None = None) -> DataFrame:
    """Gives repeated order ids new collision-free values and keeps every row.

    A repeated id's rows are numbered n = 1, 2, ... in :data:`REKEY_ORDER`
    (NULLs last, NaN prices as NULL) and become ``order_id + span * n`` with
    ``span = max - min + 1`` over the ids, which no original id can reach. The
    span is a scalar subquery, evaluated once. NULL ids and ids on one row stay.

    The numbering never gathers one id into one task. Repeated rows are range
    partitioned on (order_id, sort key), which splits even a very frequent id
    across several partitions; rows are numbered inside each (id, partition)
    piece, and each piece's offset is the number of the id's rows in earlier
    partitions, taken from a count per piece (at most one row per id and
    partition). The pieces are checkpointed to the shared folder so the
    numbering and the offsets read the same partitioning.
    """
    span = sales.select((F.max("order_id") - F.min("order_id") + 1).alias("span")).scalar()
    spark = sales.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [(clean_price("price") if c == "price" else F.col(c)).asc_nulls_last() for c in REKEY_ORDER]

    repeated = sales.join(repeated_ids(sales).select("order_id"), "order_id", "left_semi")
    ranged = (
        repeated.withColumn("price_key", clean_price("price"))
        .repartitionByRange(pieces, F.col("order_id"), *sort_key)
        .withColumn("piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_piece = Window.partitionBy("order_id", "piece").orderBy(*sort_key)
    numbered = ranged.withColumn("k", F.row_number().over(in_piece))
    sizes = ranged.groupBy("order_id", "piece").agg(F.count("*").alias("size"))
    before = Window.partitionBy("order_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("order_id", "piece", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    rekeyed = numbered.join(offsets, ["order_id", "piece"]).withColumn(
        "order_id", F.col("order_id") + span * (F.col("offset") + F.col("k"))
    )
    singles = sales.join(repeated_ids(sales).select("order_id"), "order_id", "left_anti")
    return rekeyed.select(*sales.columns).unionByName(singles.select(*sales.columns))


def dedupe_sale_rows(sales: DataFrame) -> DataFrame:
    """One row per landed line: rows equal in (source_file, line_no) are exact copies."""
    return sales.dropDuplicates(["source_file", "line_no"])


def orphan_sales(sales: DataFrame, user_records: DataFrame) -> DataFrame:
    """Sale rows whose customer is NULL or absent from the directory, with the reason."""
    ids = user_records.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    orphans = sales.join(ids, "customer_id", "left_anti")
    reason = F.when(F.col("customer_id").isNull(), "null_customer").otherwise("unknown_customer")
    return orphans.select(*SALE_RECORD_COLUMNS, reason.alias("reason"))


def customers_without_sales(sales: DataFrame, user_records: DataFrame) -> DataFrame:
    """Current customers that have no sale row at all."""
    buyers = sales.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    current = current_users(user_records).select(F.col("id").alias("customer_id"), "name")
    return current.join(buyers, "customer_id", "left_anti")


def repeated_order_ids(sales: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per repeated order id: rows, distinct landed lines and distinct customers.

    ``repeated`` holds the ids found by :func:`repeated_ids`. Only their rows enter the
    distinct counts, which keep several entries per row in memory. If the ids are
    stored, Spark knows how few they are and need not shuffle the sales to find these rows.
    """
    repeated = repeated_ids(sales) if repeated is None else repeated
    rows = sales.select("order_id", "customer_id", "source_file", "line_no").join(repeated.select("order_id"), "order_id", "left_semi")
    return dealt_by(rows, ["order_id", "source_file", "line_no"]).groupBy("order_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("source_file", "line_no").alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def sales_column_profile(sales: DataFrame) -> DataFrame:
    """Rows, missing values and distinct values of each business column.

    The columns are unpivoted to (column_name, value) and counted per value
    first, so the distinct counts are plain grouped counts with a map-side
    phase instead of one distinct aggregate per column. Adding zero to a price
    turns negative zero into zero.
    """
    as_text = [
        (clean_price("price") + 0.0 if c == "price" else F.col(c)).cast("string").alias(c) for c in SALE_COLUMNS
    ]
    long = sales.select(*as_text).unpivot([], SALE_COLUMNS, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def price_outliers(sales: DataFrame, min_rows: int = OUTLIER_MIN_ROWS, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Sale lines whose price is more than ``sigmas`` population deviations from the product mean."""
    priced = sales.select("source_file", "line_no", "product_id", clean_price("price").alias("price")).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    stats = (
        priced.groupBy("product_id")
        .agg(F.count("*").alias("n"), F.avg("price").alias("mean_price"), F.stddev_pop("price").alias("sd"))
        .where((F.col("n") >= min_rows) & (F.col("sd") > 0))
    )
    deviation = F.col("price") - F.col("mean_price")
    return (
        priced.join(stats, "product_id")
        .where(F.abs(deviation) > sigmas * (1 + OUTLIER_ROUNDING) * F.col("sd"))
        .select("source_file", "line_no", "product_id", "price", "mean_price", (deviation / F.col("sd")).alias("z"))
    )


def is_late() -> F.Column:
    """A line is late when it arrived at or after its order month's books closed."""
    return F.col("received_at") >= books_close_at("order_date")


def late_sales(sales: DataFrame) -> DataFrame:
    """Per order month: rows, late rows and the value of the late rows."""
    rows = sales.where(F.col("order_date").isNotNull()).withColumn("late", is_late())
    return rows.groupBy(month_label("order_date").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count_if("late").alias("n_late"),
        to_money(money_sum(F.when(F.col("late"), sale_cents()))).alias("late_value"),
    )


def late_sales_by_file(sales: DataFrame) -> DataFrame:
    """Per landed file: lines, late lines, how late the latest one arrived and the late value.

    Lines without an order date cannot be late. ``max_days_late`` is the
    largest whole number of days between a late line's books closing and its
    arrival (NULL when the file has no late line).
    """
    rows = sales.withColumn("late", F.coalesce(is_late(), F.lit(False)))
    days_late = F.floor(
        (F.unix_seconds(F.col("received_at")) - F.unix_seconds(books_close_at("order_date"))) / 86400
    ).cast("bigint")
    return rows.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if("late").alias("n_late"),
        F.max(F.when(F.col("late"), days_late)).alias("max_days_late"),
        to_money(money_sum(F.when(F.col("late"), sale_cents()))).alias("late_value"),
    )


# Reference SQL (DuckDB) for the checks above.

DUPLICATE_ORDERS_SQL = """
SELECT * FROM sale_records
WHERE order_id IN (SELECT order_id FROM sale_records WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
"""

REKEY_ORDERS_SQL = """
WITH b AS (SELECT MAX(order_id) - MIN(order_id) + 1 AS span FROM sale_records),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS c,
             row_number() OVER (PARTITION BY order_id ORDER BY order_date NULLS LAST, customer_id NULLS LAST,
               product_id NULLS LAST, quantity NULLS LAST, CASE WHEN isnan(price) THEN NULL ELSE price END NULLS LAST,
               source_file NULLS LAST, line_no NULLS LAST) AS rn
      FROM sale_records)
SELECT CASE WHEN order_id IS NULL THEN NULL WHEN c = 1 THEN order_id ELSE order_id + span * rn END AS order_id,
       customer_id, product_id, quantity, price, order_date, source_file, line_no, received_at
FROM r, b
"""

DEDUPE_SALE_ROWS_SQL = "SELECT DISTINCT * FROM sale_records"

ORPHAN_SALES_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM sale_records
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM user_records WHERE id IS NOT NULL)
"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""
WITH {CURRENT_USERS_CTE}
SELECT id AS customer_id, name FROM cur
WHERE id NOT IN (SELECT customer_id FROM sale_records WHERE customer_id IS NOT NULL)
"""

REPEATED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS n_rows, COUNT(DISTINCT source_file || '#' || CAST(line_no AS VARCHAR)) AS n_lines,
       COUNT(DISTINCT customer_id) AS n_customers
FROM sale_records WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
"""

SALES_COLUMN_PROFILE_SQL = """
WITH s AS (SELECT order_id, customer_id, product_id, quantity,
                  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, order_date FROM sale_records)
SELECT 'order_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(order_id) AS null_count,
       COUNT(DISTINCT order_id) AS distinct_count FROM s
UNION ALL SELECT 'customer_id', COUNT(*), COUNT(*) - COUNT(customer_id), COUNT(DISTINCT customer_id) FROM s
UNION ALL SELECT 'product_id', COUNT(*), COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id) FROM s
UNION ALL SELECT 'quantity', COUNT(*), COUNT(*) - COUNT(quantity), COUNT(DISTINCT quantity) FROM s
UNION ALL SELECT 'price', COUNT(*), COUNT(*) - COUNT(price), COUNT(DISTINCT price) FROM s
UNION ALL SELECT 'order_date', COUNT(*), COUNT(*) - COUNT(order_date), COUNT(DISTINCT order_date) FROM s
"""

PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT source_file, line_no, product_id, price
           FROM sale_records WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
st AS (SELECT product_id, COUNT(*) AS n, AVG(price) AS m, stddev_pop(price) AS sd FROM p GROUP BY 1)
SELECT source_file, line_no, product_id, price, m AS mean_price, (price - m) / sd AS z
FROM p JOIN st USING (product_id)
WHERE n >= 10 AND sd > 0 AND abs(price - m) > 3 * (1 + 1e-12) * sd
"""

LATE_SALES_SQL = f"""
WITH s AS (
  SELECT *, {SALE_VALUE_SQL} AS sv,
         received_at >= ((date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP
                         AT TIME ZONE 'UTC') AS late
  FROM sale_records WHERE order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS n_late,
       CAST(COALESCE(SUM(sv) FILTER (WHERE late), 0) AS DOUBLE) AS late_value
FROM s GROUP BY 1
"""

LATE_SALES_BY_FILE_SQL = f"""
WITH s AS (
  SELECT *, {SALE_VALUE_SQL} AS sv,
         ((date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AT TIME ZONE 'UTC') AS closes
  FROM sale_records),
t AS (SELECT *, COALESCE(received_at >= closes, false) AS late FROM s)
SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS n_late,
       MAX(CAST(floor((epoch(received_at) - epoch(closes)) / 86400) AS BIGINT)) FILTER (WHERE late) AS max_days_late,
       CAST(COALESCE(SUM(sv) FILTER (WHERE late), 0) AS DOUBLE) AS late_value
FROM t GROUP BY source_file
"""
