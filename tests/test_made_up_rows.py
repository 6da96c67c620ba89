"""Jobs on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesight.operators import analytics, baskets, quality
from salesight.plans import partitioned
from salesight.sources import directory

SALES = "order_id long, customer_id long, product_id long, quantity long, price double, order_date timestamp_ntz, source_file string, line_no long"


def prices(spark, rows: list[tuple[int, float]]):
    return spark.createDataFrame([(1, 1, product, 1, price, None, "f", i) for i, (product, price) in enumerate(rows)], SALES)


def test_price_outliers_at_any_scale(spark):
    tiny = [(1, 0.00001)] * 19 + [(1, 0.00003)]
    huge = [(2, 1.0)] * 19 + [(2, 1e11)]
    on_threshold = [(3, 10.0)] * 9 + [(3, 20.0)]
    found = {r.product_id: r for r in quality.price_outliers(prices(spark, tiny + huge + on_threshold)).collect()}
    assert {k: r.price for k, r in found.items()} == {1: 0.00003, 2: 1e11}
    assert abs(found[1].mean_price - 0.000011) < 1e-12
    assert abs(found[1].z - 19**0.5) < 1e-6


def test_negative_zero_is_the_same_price_as_zero(spark):
    profile = quality.sales_column_profile(prices(spark, [(1, 0.0), (1, -0.0), (1, 2.5)]))
    assert profile.where("column_name = 'price'").first().distinct_count == 2


def test_frequent_sets_of_two_and_three(spark):
    bought = {1: [1, 2, 3], 2: [1, 2, 3, 4], 3: [1, 2], 4: [1, 3, 3], 5: [5], 6: [2, 4]}
    rows = [(order, 7, product, 1, 1.0, None, "f", 1) for order, products in bought.items() for product in products]
    found = {tuple(r["items"]): r.n_baskets for r in baskets.frequent_product_sets(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {(1,): 4, (2,): 4, (3,): 3, (4,): 2, (1, 2): 3, (1, 3): 3, (2, 3): 2, (2, 4): 2, (1, 2, 3): 2}


def test_backfill_clears_a_month_that_became_empty(spark):
    sql = "SELECT id, TIMESTAMP_NTZ'2024-02-29 23:59:59' + make_interval(0, 0, 0, 0, 0, 0, id) AS order_date FROM range(3)"
    rows = spark.sql(sql)
    path = tempfile.mkdtemp(prefix="months-") + "/sales"
    partitioned.write_by_month(rows, path)
    partitioned.rewrite_month(rows.where(F.col("id") == 0), path, "2024-03")
    assert [tuple(r) for r in partitioned.month_counts(spark, path, rows.schema).collect()] == [("2024-02", 1)]


def test_an_odd_element_does_not_spoil_its_directory_page(spark):
    bodies = ['[{"id":6,"name":"a"},7,null,{"id":"x"}]', '[{"id":8}] more', '[{"id":9}]']
    pages = [(i, i, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(pages, "fetch_id long, page long, status int, body string").withColumn("fetched_at", F.current_timestamp())
    assert {r.customer_id for r in directory.directory_users(pages).collect()} == {6, 9}
    assert [r.page for r in directory.failed_pages(pages).collect()] == [1]


def test_cohorts_count_each_customer_from_the_first_purchase(spark):
    bought = [(1, "2023-12-01"), (1, "2024-02-01"), (2, "2023-12-01"), (2, "2024-01-01"), (2, "2024-02-01"), (3, "2024-02-01")]
    active = spark.createDataFrame(bought, "customer_id long, day string").selectExpr("customer_id", "date(day) AS month_start")
    found = sorted(tuple(r) for r in analytics.cohort_retention(active).collect())
    assert found == [("2023-12", 0, 2, 2), ("2023-12", 1, 1, 2), ("2023-12", 2, 2, 2), ("2024-02", 0, 1, 1)]


def test_rollup_adds_years_and_a_total(spark):
    # Values are cents; a month may hold no valued sale, and sales without a date are left out.
    rows = [(2023, 12, 2, 150), (2024, 1, 1, None), (2024, 2, 1, 1000), (2024, 2, 3, 25), (None, None, 9, 9999)]
    found = analytics.revenue_rollup(spark.createDataFrame(rows, "year int, month int, n_rows long, value long")).collect()
    assert {tuple(r) for r in found} == {
        ("month", 2023, 12, 2, 1.5), ("month", 2024, 1, 1, 0.0), ("month", 2024, 2, 4, 10.25),
        ("year", 2023, None, 2, 1.5), ("year", 2024, None, 5, 10.25), ("total", None, None, 7, 11.75),
    }
