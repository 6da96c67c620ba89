"""Approximate summaries: distinct buyers, value quantiles and the most sold products.

Each estimate is a mergeable aggregate with a map-side phase, so a hot month
or condition is summarized inside each task and only small sketches cross
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.functions import month_label, sale_value

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile estimates (error about 1 / accuracy of the rows).
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
TOP_PRODUCTS = 20


def approx_distinct_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")
    )


def approx_sale_value_quantiles(sales: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of sale line value per order month; each is an actual value."""
    rows = sales.select(month_label("order_date").alias("month"), sale_value().alias("v")).where(
        F.col("month").isNotNull() & F.col("v").isNotNull()
    )
    agg = rows.groupBy("month").agg(
        F.count("*").alias("n"), F.percentile_approx("v", QUANTILES, accuracy).alias("q")
    )
    return agg.select("month", "n", *[F.get(F.col("q"), i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products on most sale lines.

    Line counts per product are summed map-side (one partial count per product
    and task), which is within any error bound and cheaper than a sketch while
    the product domain is far smaller than the rows.
    """
    counts = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), F.asc("product_id")).limit(k)


def approx_median_by(rows: DataFrame, group: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Row count and approximate median of ``v`` per group."""
    return rows.groupBy(group).agg(F.count("*").alias("n"), F.percentile_approx("v", 0.5, accuracy).alias("median"))
