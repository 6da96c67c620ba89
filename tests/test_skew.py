"""A hot key is split across tasks and still gives exact results.

The rows are made up for the test: one order id carries most of the lines.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from salesight.operators import quality
from tests.test_edge_cases import SALES_SCHEMA

UTC = dt.timezone.utc


def _hot_sales(spark, n_hot=3000):
    landed = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n_hot):
        day = dt.datetime(2023, 1, 1) + dt.timedelta(days=i % 300)
        price = float("nan") if i % 97 == 0 else 1.0 + (i % 13)
        rows.append((7, i % 50, i % 40, 1 + i % 5, price, day if i % 211 else None, f"f{i % 9}.csv", i, landed))
    for i in range(200):
        rows.append((100 + i // 2, i, i, 1, 2.0, dt.datetime(2023, 5, 1), "g.csv", i, landed))
    rows.append((None, 1, 1, 1, 1.0, None, "h.csv", 1, landed))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _brute_force(pdf: pd.DataFrame) -> list:
    span = int(pdf.order_id.max() - pdf.order_id.min() + 1)
    pdf = pdf.assign(price_key=pdf.price.where(~pdf.price.isna(), None))
    keys = ["order_date", "customer_id", "product_id", "quantity", "price_key", "source_file", "line_no"]
    out = []
    for oid, grp in pdf.groupby("order_id", dropna=False):
        if pd.isna(oid) or len(grp) == 1:
            out += [(None if pd.isna(oid) else int(oid), r.source_file, r.line_no) for r in grp.itertuples()]
            continue
        ordered = grp.sort_values(keys, na_position="last", kind="mergesort")
        out += [(int(oid) + span * (n + 1), r.source_file, r.line_no) for n, r in enumerate(ordered.itertuples())]
    return sorted(out, key=lambda t: (t[1], t[2]))


def test_rekey_splits_a_hot_id_and_matches_brute_force(spark):
    sales = _hot_sales(spark)
    got = quality.rekey_orders(sales, pieces=8)
    rows = sorted(
        [(r.order_id, r.source_file, r.line_no) for r in got.collect()], key=lambda t: (t[1], t[2])
    )
    assert rows == _brute_force(sales.toPandas())
    ids = [r[0] for r in rows if r[0] is not None]
    assert len(ids) == len(set(ids))

    repeated = sales.join(quality.repeated_ids(sales).select("order_id"), "order_id", "left_semi")
    pieces = (
        repeated.repartitionByRange(8, "order_id", "order_date", "line_no")
        .where(F.col("order_id") == 7)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert pieces > 1


def test_only_rows_of_repeated_ids_are_counted_per_line(spark):
    sales = _hot_sales(spark)
    sales = sales.union(sales.where("line_no < 5")).union(sales.where("order_id = 150").limit(1).selectExpr("9999", *sales.columns[1:]))
    got = quality.repeated_order_ids(sales)
    want = sales.toPandas().dropna(subset=["order_id"]).groupby("order_id")
    lines = {i: (len(g), len(g[["source_file", "line_no"]].drop_duplicates()), g.customer_id.nunique()) for i, g in want if len(g) > 1}
    assert {r.order_id: tuple(r)[1:] for r in got.collect()} == lines and 9999 not in lines
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join LeftSemi")


def test_a_hot_id_is_counted_in_pieces(spark):
    sales = _hot_sales(spark)
    sales = sales.union(sales.where("order_id = 150").limit(1).selectExpr("9999", *sales.columns[1:]))
    repeated = quality.repeated_among_many(sales)
    assert sorted(map(tuple, repeated.collect())) == sorted(map(tuple, quality.repeated_ids(sales).collect()))
