"""What monthly runs of the past would have published, from the times at which rows became known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesight.functions import money_sum, month_label, sale_cents, to_money


def _next_run(known_at: Column) -> Column:
    """The first of the month (UTC) after an instant: the first run that sees what became known then."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(known_at) / 86_400).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def published_revenue_history(sales: DataFrame, user_records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Monthly revenue as each run on the first of a month from ``first`` to ``last`` would have published it.

    A sale counts from the first run after both its arrival and its customer's
    first directory entry. Sales are summed by that run and their month before
    the sums are carried on to the later runs, so each sale is read once.
    """
    known = user_records.groupBy(F.col("id").alias("customer_id")).agg(F.min("fetched_at").alias("known_at"))
    rows = sales.where("order_date is not null and received_at is not null").select(
        "customer_id", _next_run(F.col("received_at")).alias("arrived"), month_label("order_date").alias("order_date"), sale_cents().alias("cents")
    )
    joined = rows.join(known.where("known_at is not null"), "customer_id")
    since = F.greatest(F.col("arrived"), _next_run(F.col("known_at")), F.lit(first)).alias("since")
    new = joined.groupBy(since, "order_date").agg(F.count("*").alias("n_rows"), money_sum("cents").alias("cents"))
    runs = F.explode(F.sequence("since", F.lit(last), F.expr("interval 1 month"))).alias("run_date")
    carried = new.where(F.col("since") <= F.lit(last)).select(runs, "order_date", "n_rows", "cents")
    published = carried.groupBy("run_date", "order_date").agg(F.sum("n_rows").alias("n_rows"), F.sum("cents").alias("cents"))
    before = F.lag("cents").over(Window.partitionBy("order_date").orderBy("run_date"))
    return published.select("run_date", "order_date", "n_rows", to_money("cents").alias("sale_value"), to_money(F.col("cents") - before).alias("change"))


# Reference SQL (DuckDB): every run sums all rows it sees.
PUBLISHED_REVENUE_HISTORY_SQL = """
WITH runs AS (SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-02-01', INTERVAL 1 MONTH)) AS run),
seen AS (SELECT run, strftime(order_date, '%Y-%m') AS month,
    CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity AS sv
  FROM runs JOIN sale_records s ON s.received_at < timezone('UTC', run)
  WHERE order_date IS NOT NULL
    AND EXISTS (FROM user_records u WHERE u.id = s.customer_id AND u.fetched_at < timezone('UTC', run))),
p AS (SELECT run, month, COUNT(*) AS n, COALESCE(SUM(sv), 0) AS v FROM seen GROUP BY ALL)
SELECT CAST(p.run AS DATE) AS run_date, p.month AS order_date, p.n AS n_rows, CAST(p.v AS DOUBLE) AS sale_value, CAST(p.v - o.v AS DOUBLE) AS change
FROM p LEFT JOIN p o ON o.month = p.month AND o.run = p.run - INTERVAL 1 MONTH
"""
