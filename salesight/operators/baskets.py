"""Basket analysis: products bought together.

A basket is a distinct (order_id, customer_id) with both present; its items
are the distinct products on its rows. Baskets are reduced to distinct
(basket, product) rows before any pairing, so re-delivered lines and repeated
products add nothing, and a basket's pairs are bounded by the number of
distinct products in it, not by its rows. Frequent sets grow level by level
(Apriori) inside the baskets: only pairs of frequent products are formed, and
only triples whose three pairs are all frequent are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.0001
MIN_BASKETS = 2


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id, product_id) of baskets with a product."""
    return (
        sales.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "customer_id", "product_id")
        .distinct()
    )


def basket_count(sales: DataFrame) -> DataFrame:
    """One row, one column ``n``: the number of baskets, with or without products."""
    baskets = sales.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return baskets.select("order_id", "customer_id").distinct().agg(F.count("*").alias("n"))


def _pairs(items: DataFrame) -> DataFrame:
    a = items.select("order_id", "customer_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", "customer_id", F.col("product_id").alias("product_b"))
    return a.join(b, ["order_id", "customer_id"]).where(F.col("product_a") < F.col("product_b"))


def product_pairs(sales: DataFrame) -> DataFrame:
    """Baskets and distinct customers per pair of products bought in the same basket."""
    pairs = _pairs(basket_items(sales))
    return pairs.groupBy("product_a", "product_b").agg(
        F.count("*").alias("n_baskets"), F.count_distinct("customer_id").alias("n_customers")
    )


def frequent_product_sets(sales: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Sets of one to three products contained in at least ``max(min_baskets, ceil(min_support * N))`` baskets.

    Each level reads the one before it, so the frequent (basket, product)
    rows and the frequent pairs are checkpointed to the shared folder once
    instead of being recomputed from the sales by every later step.
    """
    n = basket_count(sales).first()["n"]
    min_count = max(min_baskets, math.ceil(min_support * n))
    items = basket_items(sales)

    singles = (
        items.groupBy("product_id").agg(F.count("*").alias("n_baskets")).where(F.col("n_baskets") >= min_count)
    ).checkpoint(eager=True)
    frequent_items = items.join(singles.select("product_id"), "product_id", "left_semi").checkpoint(eager=True)

    pairs = (
        _pairs(frequent_items)
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
    ).checkpoint(eager=True)

    # Triples a < b < c grow from the frequent pairs that each basket holds.
    basket = ["order_id", "customer_id"]
    held = _pairs(frequent_items).join(pairs, ["product_a", "product_b"], "left_semi")
    ab = held.select(*basket, F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    ac = held.select(*basket, F.col("product_a").alias("a"), F.col("product_b").alias("c"))
    bc = pairs.select(F.col("product_a").alias("b"), F.col("product_b").alias("c"))
    triples = (
        ab.join(ac, [*basket, "a"])
        .where(F.col("b") < F.col("c"))
        .join(bc, ["b", "c"], "left_semi")
        .groupBy("a", "b", "c")
        .agg(F.count("*").alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
    )

    out = (
        singles.select(F.array("product_id").alias("items"), "n_baskets")
        .unionByName(pairs.select(F.array("product_a", "product_b").alias("items"), "n_baskets"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "n_baskets"))
    )
    return out.select(
        "items",
        F.size("items").cast("int").alias("size"),
        "n_baskets",
        (F.col("n_baskets") / F.lit(float(n) if n else None)).alias("support"),
    )


# Reference SQL (DuckDB) for the basket analysis.

_BASKETS_CTE = """
bi AS (SELECT DISTINCT order_id, customer_id, product_id FROM sale_records
       WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_CTE}
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_baskets,
       COUNT(DISTINCT a.customer_id) AS n_customers
FROM bi a JOIN bi b ON a.order_id = b.order_id AND a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH {_BASKETS_CTE},
nb AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT order_id, customer_id FROM sale_records
                                  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)),
s AS (
  SELECT [product_id] AS items, COUNT(*) AS c FROM bi GROUP BY product_id
  UNION ALL
  SELECT [a.product_id, b.product_id], COUNT(*) FROM bi a JOIN bi b
    ON a.order_id = b.order_id AND a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
  UNION ALL
  SELECT [a.product_id, b.product_id, c.product_id], COUNT(*) FROM bi a
    JOIN bi b ON a.order_id = b.order_id AND a.customer_id = b.customer_id AND a.product_id < b.product_id
    JOIN bi c ON b.order_id = c.order_id AND b.customer_id = c.customer_id AND b.product_id < c.product_id
  GROUP BY a.product_id, b.product_id, c.product_id)
SELECT items, CAST(len(items) AS INTEGER) AS size, c AS n_baskets, c / n AS support
FROM s, nb WHERE c >= GREATEST(2, CAST(ceil(0.0001 * n) AS BIGINT))
"""
