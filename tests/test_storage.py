"""Storing the ten tables: modes, schemas and row counts read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesight import queries
from salesight.operators import enrich, summaries, users
from salesight.plans.job import RunInputs, run_job
from salesight.plans.storage import TableStore
from salesight.plans.workspace import new_database_name, new_run_dir
from tests.conftest import assert_same_rows, counted, duck_rows

ONE_RUN_COUNTS_SQL = """
WITH cur AS (SELECT id FROM user_records GROUP BY id),
sc AS (SELECT s.* FROM sale_records s JOIN cur ON s.customer_id = cur.id),
uw AS (SELECT customer_id, arg_max(json_extract_string(body, '$.weather[0].main'), (requested_at, request_id)) AS wm
       FROM weather_replies
       WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END GROUP BY 1),
cu AS (SELECT id, arg_max(name, fetched_at) AS name FROM user_records GROUP BY id)
SELECT 'sales', COUNT(*) FROM sale_records
UNION ALL SELECT 'customers', COUNT(*) FROM cur
UNION ALL SELECT 'sales_customers', COUNT(*) FROM sc
UNION ALL SELECT 'weather', COUNT(*) FROM sc JOIN uw USING (customer_id)
UNION ALL SELECT 'products', COUNT(*) FROM (SELECT DISTINCT product_id FROM sale_records)
UNION ALL SELECT 'sales_by_cus', COUNT(DISTINCT name) FROM sc JOIN cu ON sc.customer_id = cu.id
UNION ALL SELECT 'avg_quant', COUNT(DISTINCT product_id) FROM sc
UNION ALL SELECT 'top_selling', LEAST(10, COUNT(DISTINCT product_id)) FROM sc
UNION ALL SELECT 'monthly_volume', COUNT(DISTINCT strftime(order_date, '%Y-%m')) FROM sc
UNION ALL SELECT 'avg_sale_weather', COUNT(DISTINCT wm) FROM sc JOIN uw USING (customer_id)
"""

DETAIL = {"sales", "customers", "sales_customers", "weather"}


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def _expected(folder):
    return dict(duck_rows(folder, ONE_RUN_COUNTS_SQL))


def test_full_run_writes_ten_tables(spark, small_dir):
    assert _counts(queries.full_sales_run(spark, small_dir)) == _expected(small_dir)


def test_store_twice_doubles_only_details(spark, small_dir):
    once = _expected(small_dir)
    got = _counts(queries.store_only_run(spark, small_dir))
    assert got == {t: (2 * n if t in DETAIL else n) for t, n in once.items()}


def test_append_and_replace_modes(spark, small_dir):
    once = _expected(small_dir)
    assert _counts(queries.append_detail_tables(spark, small_dir)) == {t: 2 * once[t] for t in DETAIL}
    assert _counts(queries.replace_summary_tables(spark, small_dir)) == {t: n for t, n in once.items() if t not in DETAIL}


def test_detail_tables_have_fixed_schemas(spark, small_dir):
    rows = queries.create_detail_tables(spark, small_dir).collect()
    schema = {(r.table_name, r.position): (r.column_name, r.data_type) for r in rows}
    assert schema[("sales", 6)] == ("order_date", "timestamp_ntz")
    assert schema[("weather", 4)] == ("main_humidity", "bigint")
    assert schema[("sales_customers", 11)] == ("lon", "double")
    assert len(rows) == 6 + 6 + 11 + 5


CONTENTS = {
    "sales": "SELECT order_id, customer_id, product_id, quantity, price, order_date FROM sale_records",
    "customers": users.CUSTOMERS_SQL,
    "sales_customers": enrich.SALES_CUSTOMERS_SQL,
    "products": summaries.PRODUCTS_SQL,
    "sales_by_cus": summaries.SALES_BY_CUS_SQL,
    "avg_quant": summaries.AVG_QUANT_SQL,
    "top_selling": summaries.TOP_SELLING_SQL,
    "monthly_volume": summaries.MONTHLY_VOLUME_SQL,
    "avg_sale_weather": summaries.AVG_SALE_WEATHER_SQL,
    "weather": enrich.WEATHER_TRANSACTION_SQL,
}


def test_full_run_stores_the_right_rows(spark, small_dir):
    store, run_dir = queries._store(spark, "contents")
    run_job(spark, queries._inputs(spark, small_dir), store, run_dir)
    for name, sql in CONTENTS.items():
        assert_same_rows(store.table(name), small_dir, sql)


def test_a_run_reads_the_directory_once_and_sums_sales_once(spark, small_dir):
    class Reads:
        """Notes what each table is made from instead of storing it."""

        files: dict[str, str] = {}

        def create_detail_tables(self):
            pass

        def replace(self, name, df):
            df.collect()
            self.files[name] = " ".join(df.inputFiles())

        append = replace

    inputs = queries._inputs(spark, small_dir)
    entries, computed = counted(inputs.user_records, "id")
    run_job(spark, RunInputs(inputs.sale_records, entries, inputs.weather_replies), Reads(), new_run_dir(spark, "reads"))
    assert computed.value == inputs.user_records.count()
    assert {t for t, files in Reads.files.items() if "joined_sales" in files} == {"sales_customers", "weather", "monthly_volume"}


def test_a_replacement_that_fails_leaves_the_old_rows(spark):
    store = TableStore(spark, f"{new_run_dir(spark, 'test_replace')}/tables", new_database_name("test_replace"))
    store.replace("products", spark.range(5).toDF("product_id"))
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("product_id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace("products", failing)
    assert store.table("products").count() == 5
    store.replace("products", store.table("products").where("product_id > 2"))
    assert sorted(r.product_id for r in store.table("products").collect()) == [3, 4]
    store.replace("products", spark.range(1).selectExpr("'x' AS product_id"))
    assert [r.product_id for r in store.table("products").collect()] == ["x"]
