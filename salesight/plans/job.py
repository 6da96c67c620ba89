"""One run of the sales job: read, join, summarize and store the ten tables.

The run computes the joined sales of known customers once and writes them as
Parquet into the run's folder under the session's shared checkpoint folder.
The detail table and all five summaries read those same rows, each scanning
only the columns it needs, and a lost executor recomputes from the written
files instead of from the raw inputs. The weather snapshot is written
once per run for the same reason: the weather table and the weather summary
must see the same weather. Customers, and the sums per customer and per product
that two summaries each follow from, are written once as well.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesight.functions import sale_cents
from salesight.operators import enrich, summaries, users, weather
from salesight.plans.storage import DETAIL_TABLES, SUMMARY_TABLES, TableStore
from salesight.sources import sales_csv
from salesight.sources.tables import SALE_COLUMNS


# Table writes of one run submitted to Spark at the same time.
CONCURRENT_WRITES = 4


@dataclass
class RunInputs:
    sale_records: DataFrame
    user_records: DataFrame
    weather_replies: DataFrame


def write_weather_snapshot(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Writes the per-customer weather snapshot once and returns it read back."""
    weather.user_weather(replies).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def detail_relations(spark: SparkSession, inputs: RunInputs, run_dir: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The four detail relations, the written joined sales and the weather snapshot.

    The snapshot and the joined sales are independent, so both are written at once.
    """
    sales = inputs.sale_records.select(*SALE_COLUMNS)
    customers_path, joined_path = f"{run_dir}/customers", f"{run_dir}/joined_sales"

    def write_joined() -> None:
        users.customers(inputs.user_records).write.mode("overwrite").parquet(customers_path)
        customers = spark.read.parquet(customers_path)
        priced = enrich.sales_customers(sales, customers).withColumn("sale_cents", sale_cents())
        priced.write.mode("overwrite").parquet(joined_path)

    with ThreadPoolExecutor(max_workers=2) as pool:
        pending_snapshot = pool.submit(write_weather_snapshot, spark, inputs.weather_replies, f"{run_dir}/user_weather")
        pending_joined = pool.submit(write_joined)
        snapshot = pending_snapshot.result()
        pending_joined.result()
    joined = spark.read.parquet(joined_path)
    details = {
        "sales": sales,
        "customers": spark.read.parquet(customers_path),
        "sales_customers": joined.drop("sale_cents"),
        "weather": enrich.weather_transaction(joined.select("customer_id", "order_id"), snapshot),
    }
    return details, joined, snapshot


def write_sums(spark: SparkSession, joined: DataFrame, customers: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """The joined sales summed per customer, with the customer's name, and per product; written once and read back."""
    by_customer = enrich.fold(enrich.measures(joined, ["customer_id"]), ["customer_id"])
    by_customer = by_customer.join(customers.select("customer_id", "name"), "customer_id")
    by_product = enrich.fold(enrich.measures(joined, ["product_id"]), ["product_id"])
    sums = {
        f"{run_dir}/customer_sums": by_customer.select("customer_id", "name", "n_rows", "value", "n_value"),
        f"{run_dir}/product_sums": by_product.select("product_id", "units", "n_qty", "value"),
    }
    with ThreadPoolExecutor(max_workers=2) as pool:
        for pending in [pool.submit(rows.write.mode("overwrite").parquet, path) for path, rows in sums.items()]:
            pending.result()
    return tuple(spark.read.parquet(path) for path in sums)


def summary_relations(
    sales: DataFrame, joined: DataFrame, snapshot: DataFrame, sums: tuple[DataFrame, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The product list and the five summaries, from the joined sales and, where given, their :func:`write_sums`."""
    m = enrich.measures(joined, ["customer_id", "name", "product_id", "month"])
    by_customer, by_product = sums or (m, m)
    per_customer = by_customer if sums else enrich.fold(enrich.measures(joined, ["customer_id"]), ["customer_id"])
    with_weather = per_customer.join(snapshot.select("customer_id", "weather_main"), "customer_id")
    return {
        "products": summaries.products(sales),
        "sales_by_cus": summaries.sales_by_cus(by_customer),
        "avg_quant": summaries.avg_quant(by_product),
        "top_selling": summaries.top_selling(by_product),
        "monthly_volume": summaries.monthly_volume(m),
        "avg_sale_weather": summaries.avg_sale_weather(with_weather),
    }


def run_job(
    spark: SparkSession,
    inputs: RunInputs,
    store: TableStore,
    run_dir: str,
    *,
    details: bool = True,
    summary: bool = True,
) -> None:
    """Creates the detail tables if absent, appends the four details and replaces the six others.

    The ten writes are independent Spark jobs over already written inputs, so
    they are submitted together from a small thread pool and the scheduler
    runs their tasks side by side; the first failure is raised.
    """
    detail, joined, snapshot = detail_relations(spark, inputs, run_dir)
    writes = []
    if details:
        store.create_detail_tables()
        writes += [(store.append, name, detail[name]) for name in DETAIL_TABLES]
    if summary:
        sums = write_sums(spark, joined, detail["customers"], run_dir)
        writes += [(store.replace, name, df) for name, df in summary_relations(detail["sales"], joined, snapshot, sums).items()]
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for pending in [pool.submit(write, name, df) for write, name, df in writes]:
            pending.result()


def run_from_files(
    spark: SparkSession, files: str, user_records: DataFrame, weather_replies: DataFrame, store: TableStore, run_dir: str
) -> None:
    """The whole job with the sale files under ``files`` as its sales; rejected lines go to ``<run_dir>/quarantine``."""
    classified = sales_csv.classify_lines(sales_csv.stage_sale_files(spark, files, f"{run_dir}/lines"))
    sales_csv.rejected_lines(classified).select("source_file", "line").write.parquet(f"{run_dir}/quarantine")
    sales_csv.valid_sales(classified).select(*SALE_COLUMNS).write.parquet(f"{run_dir}/sales")
    run_job(spark, RunInputs(spark.read.parquet(f"{run_dir}/sales"), user_records, weather_replies), store, run_dir)


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    return store.row_counts(names).select("table_name", F.col("row_count").cast("bigint"))


__all__ = ["RunInputs", "run_job", "run_from_files", "table_counts", "DETAIL_TABLES", "SUMMARY_TABLES", "TableStore"]


# Reference SQL (DuckDB): monthly revenue of the valid lines in the landed files.
SALES_FILES_RUN_SQL = f"""
WITH {sales_csv.LINES_CTE},
v AS (SELECT strftime(CAST(f[6] AS DATE), '%Y-%m') AS month,
             CAST(f[5] AS DECIMAL(18,2)) * CAST(f[4] AS BIGINT) AS sv
      FROM c WHERE valid AND CAST(f[2] AS BIGINT) IN (SELECT id FROM user_records))
SELECT month AS order_date, CAST(SUM(sv) AS DOUBLE) AS sale_value FROM v GROUP BY 1
"""
