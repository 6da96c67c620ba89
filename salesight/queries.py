"""Named jobs: each takes a session and the folder holding the input tables.

Every function reads the Parquet tables it needs from ``folder`` (see
:mod:`salesight.sources.tables`), applies the operators and returns a lazy
DataFrame. Jobs whose purpose includes storing data write under a fresh
folder in the session's shared checkpoint directory and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesight.functions import clean_price, money_sum, month_label, sale_value, to_money
from salesight.operators import analytics, approx, baskets, enrich, evaluation, models, publishing, quality, summaries, users, weather
from salesight.plans.job import RunInputs, run_job, table_counts
from salesight.plans.storage import ALL_TABLES, DETAIL_TABLES, SUMMARY_TABLES, TableStore
from salesight.plans.workspace import new_database_name, new_run_dir
from salesight.plans import erasure, history, partitioned, refresh
from salesight.plans.committed import CommittedTables
from salesight.plans.versioned import VersionedTable
from salesight.sources import directory, recovery, tables, weather_service

# -- directory -----------------------------------------------------------------


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id with identity fields and numeric coordinates.

    Entries whose coordinate text is present but not a number are written to
    a report beside the run, so they can be fixed at the source.
    """
    records = tables.user_records(spark, folder)
    report_dir = new_run_dir(spark, "customers")
    users.bad_coordinates(records).write.mode("overwrite").parquet(f"{report_dir}/bad_coordinates")
    return users.customers(records)


def flatten_user_records(spark: SparkSession, folder: str) -> DataFrame:
    return users.flatten_user_records(tables.user_records(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Directory history kept in a stored table and merged as fetches arrive.

    The entries fetched in the first half of the fetch period form the stored
    history; the later ones are then merged into it. The result read back is
    the history of every entry.
    """
    records = tables.user_records(spark, folder)
    first, last = records.agg(F.min("fetched_at").cast("double"), F.max("fetched_at").cast("double")).first()
    if first is None:
        return users.customer_history(records)
    cutoff = F.lit((first + last) / 2).cast("timestamp")
    table = VersionedTable(spark, f"{new_run_dir(spark, 'customer_history')}/history")
    table.write(users.history_versions(records.where(F.col("fetched_at") < cutoff)))
    later = records.where(F.col("fetched_at") >= cutoff)
    table.write(users.merge_history(table.read(), later))
    return users.history_view(table.read())


def user_record_quality(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_record_quality(tables.user_records(spark, folder))


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    return users.shared_names(tables.user_records(spark, folder))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return users.email_domain_counts(tables.user_records(spark, folder))


# -- weather -------------------------------------------------------------------


def parse_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply decoded; failed replies are also written to a quarantine folder."""
    replies = tables.weather_replies(spark, folder)
    quarantine = new_run_dir(spark, "weather-quarantine")
    weather.failed_replies(replies).write.mode("overwrite").parquet(quarantine)
    return weather.parse_weather_replies(replies)


def user_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer snapshot, written once and read back so every use sees the same weather."""
    return weather_snapshot(spark, tables.weather_replies(spark, folder))


def weather_snapshot(spark: SparkSession, replies: DataFrame) -> DataFrame:
    path = f"{new_run_dir(spark, 'weather-snapshot')}/user_weather"
    weather.user_weather(replies).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def weather_reply_errors(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_reply_errors(tables.weather_replies(spark, folder))


def customer_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    return weather.customer_weather_history(tables.weather_replies(spark, folder))


def flatten_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    return weather.flatten_weather_replies(tables.weather_replies(spark, folder))


def tag_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    customers = users.customers(tables.user_records(spark, folder))
    return weather.tag_weather_replies(customers, tables.weather_replies(spark, folder))


def weather_condition_mix(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_condition_mix(weather.user_weather(tables.weather_replies(spark, folder)))


# -- joined detail relations ---------------------------------------------------


def _store(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    run_dir = new_run_dir(spark, label)
    return TableStore(spark, f"{run_dir}/tables", new_database_name(label)), run_dir


def _appended(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Appends rows to the stored detail table ``name`` and reads it back."""
    store, _ = _store(spark, name)
    store.create_detail_tables()
    store.append(name, rows)
    return store.table(name)


def _replaced(spark: SparkSession, name: str, rows: DataFrame, *order: Column) -> DataFrame:
    """Replaces the stored summary table ``name`` and reads it back, in ``order`` if given."""
    store, _ = _store(spark, name)
    store.replace(name, rows)
    return store.table(name).orderBy(*order) if order else store.table(name)


def sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    sales = tables.sale_records(spark, folder)
    joined = enrich.sales_customers(sales, users.customers(tables.user_records(spark, folder)))
    return _appended(spark, "sales_customers", joined)


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    sales = tables.sale_records(spark, folder)
    return enrich.priced_sales(sales, users.customers(tables.user_records(spark, folder)))


def weather_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's weather; replies for customers who have left the directory are ignored."""
    sales = tables.sale_records(spark, folder).where(F.col("customer_id").isNotNull())
    snapshot = weather.user_weather(tables.weather_replies(spark, folder))
    snapshot = snapshot.join(enrich.current_ids(tables.user_records(spark, folder)), "customer_id", "left_semi")
    return _appended(spark, "weather", enrich.weather_transaction(sales, snapshot))


# -- the five summaries and the product list -------------------------------------


def _known(spark: SparkSession, folder: str, keys: list[str] | None = None, *, with_fields: bool = False) -> DataFrame:
    """Measures of sales of current customers (see :func:`salesight.operators.enrich.known_measures`)."""
    return enrich.known_measures(tables.sale_records(spark, folder), tables.user_records(spark, folder), keys, fields=with_fields)


def sales_by_cus(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "sales_by_cus", summaries.sales_by_cus(_known(spark, folder, with_fields=True)))


def avg_quant(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "avg_quant", summaries.avg_quant(_known(spark, folder, ["product_id"])))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    revenue = summaries.product_revenue(_known(spark, folder, ["product_id"]))
    return revenue.select("product_id", to_money("cents").alias("sale_value"))


def top_selling(spark: SparkSession, folder: str) -> DataFrame:
    top = summaries.top_selling(_known(spark, folder, ["product_id"]))
    return _replaced(spark, "top_selling", top, F.desc("sale_value"), F.col("product_id"))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "monthly_volume", summaries.monthly_volume(_known(spark, folder, ["month"])))


def avg_sale_weather(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder)
    return _replaced(spark, "avg_sale_weather", summaries.avg_sale_weather(m.join(_snapshot(spark, folder, "weather_main"), "customer_id")))


def products(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "products", summaries.products(tables.sale_records(spark, folder)))


def report_customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.report_customer_spending(_known(spark, folder, with_fields=True))


def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.report_top_products(_known(spark, folder, ["product_id"]))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Both chart series; each folds the sales at the grain and from the columns that it needs."""
    return summaries.dashboard_series(_known(spark, folder, with_fields=True), _known(spark, folder, ["product_id"]))


# -- further summaries ---------------------------------------------------------------


def _snapshot(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Fields of the per-customer weather snapshot."""
    return weather.user_weather(tables.weather_replies(spark, folder)).select("customer_id", *fields)


def spending_by_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spending_by_customer_id(_known(spark, folder, with_fields=True))


def monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_units(_known(spark, folder, ["month"]))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(_known(spark, folder, ["order_day"]))


def product_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_month_revenue(_known(spark, folder, ["month", "product_id"]))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_per_group(_known(spark, folder, ["month", "product_id"]), "month")


def top_products_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder, ["product_id"]).join(_snapshot(spark, folder, "weather_main"), "customer_id")
    return analytics.top_per_group(m, "weather_main")


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers(_known(spark, folder, with_fields=True))


def _known_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders = analytics.order_grain(tables.sale_records(spark, folder))
    return orders.join(enrich.current_ids(tables.user_records(spark, folder)), "customer_id", "left_semi")


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm(_known_orders(spark, folder))


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_order_value(_known_orders(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    active = _known(spark, folder, ["month_start"]).where(F.col("month_start").isNotNull())
    return analytics.cohort_retention(active.select("customer_id", "month_start"))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder, ["month_start"]).where(F.col("month_start").isNotNull())
    monthly = m.groupBy("month_start").agg(money_sum("value").alias("value"))
    return analytics.month_over_month_growth(monthly)


def running_customer_spending(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder, ["order_day"]).where(F.col("order_day").isNotNull())
    daily = m.select("customer_id", "order_day", F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
    return analytics.running_customer_spending(daily)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder, ["year", "month_of_year"]).withColumnRenamed("month_of_year", "month")
    return analytics.revenue_rollup(m)


def weather_revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder, ["month"]).join(_snapshot(spark, folder, "weather_main"), "customer_id")
    return analytics.weather_revenue_pivot(m)


def revenue_by_weather_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    observations = weather.parse_weather_replies(tables.weather_replies(spark, folder)).where("ok")
    return analytics.revenue_by_weather_at_sale(_known(spark, folder, ["order_day"]), observations)


def revenue_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    m = _known(spark, folder).join(_snapshot(spark, folder, "main_temp"), "customer_id")
    return analytics.revenue_by_temperature_band(m)


def customer_geo_cells(spark: SparkSession, folder: str) -> DataFrame:
    spend = enrich.customer_measures(tables.sale_records(spark, folder)).select("customer_id", "value")
    return analytics.customer_geo_cells(tables.user_records(spark, folder), spend)


# -- data quality ------------------------------------------------------------------


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_orders(tables.sale_records(spark, folder))


def rekey_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rekey_orders(tables.sale_records(spark, folder))


def dedupe_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_sale_rows(tables.sale_records(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sales(tables.sale_records(spark, folder), tables.user_records(spark, folder))


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customers_without_sales(tables.sale_records(spark, folder), tables.user_records(spark, folder))


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated ids are found first and stored, so that only their rows are counted further."""
    sales, path = tables.sale_records(spark, folder), f"{new_run_dir(spark, 'repeated-ids')}/ids"
    quality.repeated_among_many(sales).select("order_id").write.parquet(path)
    return quality.repeated_order_ids(sales, spark.read.parquet(path))


def sales_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_column_profile(tables.sale_records(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_outliers(tables.sale_records(spark, folder))


def late_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_sales(tables.sale_records(spark, folder))


# -- storing the tables --------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str) -> RunInputs:
    return RunInputs(
        tables.sale_records(spark, folder), tables.user_records(spark, folder), tables.weather_replies(spark, folder)
    )


def full_sales_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole job once into empty storage; reports each stored table's row count."""
    store, run_dir = _store(spark, "full_run")
    run_job(spark, _inputs(spark, folder), store, run_dir)
    return table_counts(store, ALL_TABLES)


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all ten outputs of one run from a single computation of the joined sales."""
    store, run_dir = _store(spark, "publish")
    run_job(spark, _inputs(spark, folder), store, run_dir)
    return table_counts(store, ALL_TABLES)


def store_only_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the storing job twice on the same input: details double, replaced tables do not."""
    store, run_dir = _store(spark, "store_twice")
    inputs = _inputs(spark, folder)
    run_job(spark, inputs, store, f"{run_dir}/first")
    run_job(spark, inputs, store, f"{run_dir}/second")
    return table_counts(store, ALL_TABLES)


def append_detail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the four detail relations twice; appends never replace stored rows."""
    store, run_dir = _store(spark, "append_twice")
    inputs = _inputs(spark, folder)
    run_job(spark, inputs, store, f"{run_dir}/first", summary=False)
    run_job(spark, inputs, store, f"{run_dir}/second", summary=False)
    return table_counts(store, DETAIL_TABLES)


def replace_summary_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the product list and the five summaries twice; each holds one run's rows."""
    store, run_dir = _store(spark, "replace_twice")
    inputs = _inputs(spark, folder)
    run_job(spark, inputs, store, f"{run_dir}/first", details=False)
    run_job(spark, inputs, store, f"{run_dir}/second", details=False)
    return table_counts(store, SUMMARY_TABLES)


def create_detail_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Creates the four detail tables if absent (twice, the second a no-op) and describes them."""
    store, _ = _store(spark, "create")
    store.create_detail_tables()
    store.create_detail_tables()
    return store.describe()


# -- sources ---------------------------------------------------------------------------


def load_user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Users from the raw directory pages; unusable pages go to a quarantine folder."""
    pages = tables.user_pages(spark, folder)
    directory.failed_pages(pages).write.mode("overwrite").parquet(f"{new_run_dir(spark, 'pages')}/quarantine")
    return directory.directory_users(pages)


def merge_user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the newer directory fetch into the stored customers table, twice (the rerun is a no-op)."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'customers')}/customers")
    table.write(directory.stored_customers(tables.user_records(spark, folder)).withColumnRenamed("fetched_at", "updated_at"))
    fetched = directory.directory_users(tables.user_pages(spark, folder))
    for _ in range(2):
        current = table.read().withColumnRenamed("updated_at", "fetched_at")
        table.write(directory.merge_directory(current, fetched))
    return table.read()


def weather_requests(spark: SparkSession, folder: str) -> DataFrame:
    return weather_service.weather_requests(users.customers(tables.user_records(spark, folder)))


def weather_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The latest raw reply for every distinct customer location, from the stored replies."""
    return weather_service.recorded_weather(weather_requests(spark, folder), tables.weather_replies(spark, folder))


# -- incremental and partitioned storage ------------------------------------------------


def _known_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows of known customers with their exact value in cents, ``sale_cents``."""
    sales = tables.sale_records(spark, folder)
    return enrich.with_sale_cents(enrich.known_rows(sales, tables.user_records(spark, folder)))


#: Hash buckets of a stored summary. Each costs a file per step, so small summaries want few and large ones more.
SUMMARY_BUCKETS = 8


def write_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sales partitioned by order month (twice: the second write replaces the first)."""
    sales = tables.sale_records(spark, folder)
    path = f"{new_run_dir(spark, 'sales_by_month')}/sales"
    partitioned.write_by_month(sales, path)
    partitioned.write_by_month(sales, path)
    return partitioned.month_counts(spark, path, sales.schema)


BACKFILL_MONTH = "2024-03"
PRICED_TABLE_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "price", "order_date", "sale_value", "source_file", "line_no",
]


def backfill_month(spark: SparkSession, folder: str, month: str = BACKFILL_MONTH) -> DataFrame:
    """Recomputes one month of the month-partitioned priced sales table; other months stay as written."""
    priced = _known_priced(spark, folder).withColumn("sale_value", to_money("sale_cents"))
    priced = priced.select(*PRICED_TABLE_COLUMNS)
    path = f"{new_run_dir(spark, 'priced_by_month')}/priced_sales"
    partitioned.write_by_month(priced, path)
    partitioned.rewrite_month(priced, path, month)
    stored = partitioned.read_by_month(spark, path, priced.schema)
    return stored.where(F.col("month") == month).select(*PRICED_TABLE_COLUMNS)


# -- approximate summaries -----------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(tables.sale_records(spark, folder))


def approx_sale_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_sale_value_quantiles(tables.sale_records(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(tables.sale_records(spark, folder))


def _known_rows_with_weather(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Sale rows of known customers that have a weather snapshot, with its fields."""
    rows = enrich.known_rows(tables.sale_records(spark, folder), tables.user_records(spark, folder))
    return rows.join(_snapshot(spark, folder, *fields), "customer_id")


def approx_median_sale_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    rows = _known_rows_with_weather(spark, folder, "weather_main")
    valued = rows.select("weather_main", sale_value().alias("v")).where(
        F.col("weather_main").isNotNull() & F.col("v").isNotNull()
    )
    return approx.approx_median_by(valued, "weather_main")


# -- baskets -------------------------------------------------------------------------------


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pairs(tables.sale_records(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(tables.sale_records(spark, folder))


# -- models --------------------------------------------------------------------------------


def customer_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Four customer segments by log spending and log activity."""
    return models.customer_kmeans(models.customer_features(_known(spark, folder)))


def quantity_regression(spark: SparkSession, folder: str) -> DataFrame:
    rows = _known_rows_with_weather(spark, folder, "main_temp")
    training = rows.select(
        F.col("quantity").cast("double").alias("y"), clean_price("price").alias("price"), F.col("main_temp").alias("temp")
    ).where(F.col("y").isNotNull() & F.col("price").isNotNull() & F.col("temp").isNotNull())
    return models.quantity_regression(training)


def weather_spend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    rows = _known_rows_with_weather(spark, folder, "main_temp")
    valued = rows.select(F.col("main_temp").alias("temp"), sale_value().alias("v")).where(
        F.col("temp").isNotNull() & F.col("v").isNotNull()
    )
    return models.correlation(valued, "temp", "v")


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each customer's chance to buy in the month after the last month of the data.

    A logistic regression is trained on every earlier (customer, month) whose
    following month is known, from purchase history and the current weather.
    """
    active = _known(spark, folder, ["month_start"]).where(F.col("month_start").isNotNull())
    active = active.select("customer_id", "month_start", "value", "n_rows")
    last = active.agg(F.max("month_start")).scalar()
    snapshot = _snapshot(spark, folder, "main_temp")
    feats = models.purchase_features(active, snapshot, last).checkpoint(eager=True)
    model = models.fit_repeat_purchase(feats.where(F.col("label").isNotNull()))
    latest = feats.where(F.col("month_start") == last)
    scored = models.score(model, latest)
    return scored.select(
        "customer_id",
        month_label(F.add_months("month_start", 1)).alias("target_month"),
        F.col("months_active").cast("bigint").alias("months_active"),
        F.expm1("log_spend").alias("spend_to_date"),
        F.col("p_buy").alias("p_buy_next_month"),
    )


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's revenue per product by exponential smoothing of its monthly history."""
    m = _known(spark, folder, ["product_id", "month_start"]).where(
        F.col("month_start").isNotNull() & F.col("product_id").isNotNull()
    )
    monthly = m.groupBy("product_id", "month_start").agg(
        money_sum("value").alias("value")
    )
    last = monthly.agg(F.max("month_start")).scalar()
    return models.smoothed_forecast(monthly, last)


# -- further jobs ------------------------------------------------------------------------


def late_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: how many lines arrived after their month's books closed, and how late."""
    return quality.late_sales_by_file(tables.sale_records(spark, folder))


def product_weather_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share of each product under each current weather condition relative to its overall share."""
    m = _known(spark, folder, ["product_id"]).join(_snapshot(spark, folder, "weather_main"), "customer_id")
    return analytics.product_weather_lift(m)


# -- nightly refresh -----------------------------------------------------------------------

REFRESH_FROM = "2024-12-01 00:00:00+00:00"


def nightly_refresh(spark: SparkSession, folder: str, since: str = REFRESH_FROM) -> DataFrame:
    """Stores the sales received before ``since``, refreshes all tables with the rest and the newer directory fetch.

    Returns how each month's published revenue moved. The refresh is repeated, which changes nothing.
    """
    sales, replies = tables.sale_records(spark, folder), tables.weather_replies(spark, folder)
    stored = CommittedTables(spark, f"{new_run_dir(spark, 'refresh')}/tables")
    night = F.col("received_at") >= F.lit(since).cast("timestamp")
    refresh.refresh(stored, "first load", sales.where(~night), directory.stored_customers(tables.user_records(spark, folder)), replies)
    fetched = directory.latest_entries(tables.user_pages(spark, folder)).withColumnRenamed("id", "customer_id")
    for _ in range(2):
        refresh.refresh(stored, f"night of {since}", sales.where(night), fetched, replies)
    return refresh.revenue_changes(stored, before=1, after=stored.version())


def customer_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the newer directory fetch into the stored history and returns the versions it added.

    The fetch is merged again, which adds nothing.
    """
    stored = CommittedTables(spark, f"{new_run_dir(spark, 'history')}/tables")
    history.start_history(stored, history.tracked_entries(users.with_coordinates(tables.user_records(spark, folder))))
    fetched = history.tracked_entries(directory.latest_entries(tables.user_pages(spark, folder)))
    for turn in ("fetch", "repeated fetch"):
        history.merge_fetch(stored, turn, fetched)
    return stored.read("added_versions").select("customer_id", "name", "username", "email", "lat", "lon", "valid_from", "change")


# -- recommendations and forecasts judged on later sales -----------------------------------


def repeat_purchase_evaluation(spark: SparkSession, folder: str, month: str = "2024-10") -> DataFrame:
    """AUC and calibration of the repeat-purchase model on a month of which it has seen nothing."""
    target = F.to_date(F.lit(f"{month}-01"))
    active = _known(spark, folder, ["month_start"]).where(F.col("month_start").isNotNull())
    active = active.select("customer_id", F.to_date("month_start").alias("month_start"), "value", "n_rows").checkpoint()
    replies = tables.weather_replies(spark, folder).where(F.col("requested_at") < target)
    last = dt.date.fromisoformat(f"{month}-01") - dt.timedelta(days=1)
    features = models.purchase_features(active.where(F.col("month_start") < target), weather.user_weather(replies), last.replace(day=1)).checkpoint()
    past = features.where("label is not null")
    latest = features.where(F.col("month_start") == F.lit(last.replace(day=1)))
    # Without a month to learn from, all customers score the same.
    scored = latest.withColumn("p_buy", F.lit(0.5)) if past.isEmpty() else models.score(models.fit_repeat_purchase(past), latest)
    buyers = active.where(F.col("month_start") == target).select("customer_id", F.lit(True).alias("bought"))
    outcome = scored.select("customer_id", F.col("p_buy").alias("score")).join(buyers, "customer_id", "left")
    return evaluation.judged_scores(outcome.fillna({"bought": False}))


BACKTEST_MONTHS = [dt.date(2024, m, 1) for m in range(5, 11)]


def spend_forecast_backtest(spark: SparkSession, folder: str, months: list[dt.date] = BACKTEST_MONTHS) -> DataFrame:
    """The revenue forecast per product as it would have been made in past months, beside repeating the month before."""
    m = _known(spark, folder, ["product_id", "month_start"]).where("month_start is not null and product_id is not null")
    monthly = m.groupBy("product_id", F.to_date("month_start").alias("month_start")).agg(money_sum("value").alias("value"))
    return evaluation.backtest(monthly.checkpoint(), months)


# -- past runs, second readings and erasure ------------------------------------------------


def published_revenue_history(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2023, 2, 1), last: dt.date = dt.date(2025, 2, 1)
) -> DataFrame:
    """Monthly revenue as every past month-end run would have published it, and its change from run to run."""
    return publishing.published_revenue_history(tables.sale_records(spark, folder), tables.user_records(spark, folder), first, last)


def recover_rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed lines strictly, then reads the rejected ones again and returns those that were recovered.

    The second reading is repeated, which adds nothing.
    """
    stored = CommittedTables(spark, f"{new_run_dir(spark, 'recovery')}/tables")
    recovery.load_strictly(stored, "strict load", tables.sales_csv_lines(spark, folder))
    added = recovery.recover(stored, "second reading")
    recovery.recover(stored, "repeated reading")
    return added


def forget_customers(spark: SparkSession, folder: str, last_digits: str = "17") -> DataFrame:
    """Stores the ten tables, erases the customers whose id ends in ``last_digits`` and compares the tables' sizes."""
    stored = CommittedTables(spark, f"{new_run_dir(spark, 'erasure')}/tables")
    entries = directory.stored_customers(tables.user_records(spark, folder))
    refresh.refresh(stored, "load", tables.sale_records(spark, folder), entries, tables.weather_replies(spark, folder))
    ids = tables.sale_records(spark, folder).select("customer_id").union(entries.select("customer_id"))
    erasure.forget(stored, "erasure", ids.where(F.col("customer_id").cast("string").endswith(last_digits)))
    return erasure.erased_rows(stored, before=1, after=2)


def weather_refresh(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    max_age: dt.timedelta = dt.timedelta(days=30),
    per_minute: int = 60,
) -> DataFrame:
    """Reuses the weather replies that are still fresh and plans the other places' requests within the rate limit.

    The requests are answered from the latest stored replies, which takes no
    waiting; :func:`weather_service.fetch_weather_paced` asks the service instead.
    """
    replies = tables.weather_replies(spark, folder)
    plan = weather_service.plan_refresh(weather_requests(spark, folder), replies, start, max_age, per_minute)
    stored = weather_service.refresh_weather(
        plan, lambda asked: weather_service.recorded_weather(asked, replies), f"{new_run_dir(spark, 'weather_refresh')}/replies"
    )
    return stored.select("lat", "lon", "request_id", "minute")
