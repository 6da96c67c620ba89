"""Refreshing stored tables, merging history, and runs from files. All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from salesight import queries
from salesight.plans import history, job, refresh
from salesight.plans.committed import CommittedTables
from salesight.plans.storage import SUMMARY_TABLES, TableStore
from salesight.plans.workspace import new_database_name, new_run_dir
from tests.conftest import assert_same_rows, counted

SALES = "order_id long, customer_id long, product_id long, quantity long, price double, order_date timestamp_ntz"
USERS = "customer_id long, name string, username string, email string, lat double, lon double, fetched_at timestamp"
REPLIES = "request_id long, customer_id long, requested_at timestamp, status long, body string"
DAY = dt.datetime(2024, 5, 3)


@pytest.mark.parametrize(
    "query,sql",
    [(queries.nightly_refresh, refresh.NIGHTLY_REFRESH_SQL), (queries.customer_history_merge, history.ADDED_VERSIONS_SQL)],
    ids=["refresh", "history"],
)
def test_matches_reference(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


@pytest.fixture
def stored(spark) -> CommittedTables:
    return CommittedTables(spark, new_run_dir(spark, "test"), buckets=4)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_refreshed_store_equals_a_full_run(spark, stored):
    sales = [(i, i % 5 or None, i % 3 or None, i, 1.005 * i, DAY + dt.timedelta(days=20 * i)) for i in range(12)] + [(1, 1, 2, None, None, None)] * 2
    old = [(1, "Ann", None, None, 1.0, 2.0, DAY), (2, "Bob", None, None, None, None, DAY)]
    new = [(2, "Ann", None, None, None, None, DAY + dt.timedelta(1)), (3, "Cem", None, None, None, None, DAY)]
    replies = spark.createDataFrame([(i, i, DAY, 200, f'{{"weather":[{{"main":"W{i}"}}]}}') for i in (1, 3)], REPLIES)
    frame = lambda data, schema: spark.createDataFrame(data, schema)
    refresh.refresh(stored, "load", frame(sales[:6], SALES), frame(old, USERS), replies)
    assert refresh.refresh(stored, "night", frame(sales[6:], SALES), frame(new, USERS), replies)
    assert not refresh.refresh(stored, "night", frame(sales[6:], SALES), frame(new, USERS), replies)
    # The same figures without new rows: a refresh of another name merges nothing.
    assert refresh.refresh(stored, "idle night", frame([], SALES), frame(new, USERS), replies)

    full = CommittedTables(spark, new_run_dir(spark, "test"))
    refresh.refresh(full, "load", frame(sales, SALES), frame([old[0], *new], USERS), replies)
    for name in SUMMARY_TABLES + ["sales", "customers", "waiting_sales"]:
        assert rows(stored.read(name)) == rows(full.read(name)), name
    assert stored.read("sales_customers").count() == full.read("sales_customers").count()
    assert rows(stored.read("weather")) == rows(full.read("weather"))
    spending = {r.name: r.customer_id for r in stored.read("sales_by_cus").collect()}
    assert spending.keys() == {"Ann", "Cem"}  # customer 2 took another's name, customer 3's older sales count


def test_a_step_that_stops_changes_nothing(spark, stored):
    numbers = lambda *n: spark.createDataFrame([(i, i) for i in n], "key long, n long")
    step = stored.begin("first")
    step.merge("sums", ["key"], numbers(*range(50)), lambda df: df.groupBy("key").agg({"n": "sum"}).toDF("key", "n"))
    step.replace("list", numbers(1, 2))
    step.commit()
    stopped = stored.begin("second")
    stopped.replace("list", stopped.read("list").where("key = 1"))
    assert rows(stopped.read("list")) == [(1, 1)] and rows(stored.read("list")) == [(1, 1), (2, 2)]
    assert not stored.applied("second")

    step = stored.begin("second")
    before = {p.folder for p in stored.parts(1)}
    step.merge("sums", ["key"], numbers(7), lambda df: df.groupBy("key").agg({"n": "sum"}).toDF("key", "n"))
    step.commit()
    assert stored.read("sums").where("key = 7").first().n == 14 and stored.read("sums").count() == 50
    assert len({p.folder for p in stored.parts(2)} - before) == 1  # one bucket was written
    assert stored.read("sums", version=1).where("key = 7").first().n == 7
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        stopped.commit()


def test_the_rows_of_a_new_table_are_computed_once(spark, stored):
    total = lambda df: df.groupBy("key").agg({"n": "sum"}).toDF("key", "n")
    numbers, computed = counted(spark.createDataFrame([(i % 9 or None, i) for i in range(50)], "key long, n long"), "key")
    step = stored.begin("first")
    step.merge("sums", ["key"], numbers, total)
    step.merge("nothing", ["key"], numbers.limit(0), total)
    step.commit()
    assert computed.value == 50
    assert stored.read("sums").count() == 9 and stored.read("nothing").columns == ["key", "n"] and stored.read("nothing").isEmpty()


def test_versions_end_when_the_next_begins(spark, stored):
    schema = "customer_id long, " + ", ".join(f"{c} {'double' if c in ('lat', 'lon') else 'string'}" for c in history.TRACKED) + ", fetched_at timestamp"
    entry = lambda i, name, day: (i, name, *[None] * (len(history.TRACKED) - 1), dt.datetime(2024, 1, day))
    history.start_history(stored, spark.createDataFrame([entry(1, "a", 1), entry(1, "b", 2), entry(1, "b", 5), entry(2, "x", 1)], schema))
    fetched = spark.createDataFrame([entry(1, "c", 7), entry(2, "y", 1), entry(3, None, 3)], schema)
    assert sorted((r.customer_id, r.change) for r in history.merge_fetch(stored, "f", fetched).collect()) == [(1, "changed"), (3, "new")]
    assert history.merge_fetch(stored, "again", fetched).count() == 0
    versions = [(r.customer_id, r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in stored.read("history").collect()]
    assert sorted(versions, key=repr) == [(1, "a", 1, 2), (1, "b", 2, 7), (1, "c", 7, None), (2, "x", 1, None), (3, None, 3, None)]


def test_a_run_starts_from_files(spark, tmp_path):
    header = "order_id,customer_id,product_id,quantity,price,order_date"
    files = {
        "good.csv": f"{header}\r\n1,1,1,2,1.005,2024-05-01\r\n1,1,1,2,1.005,2024-05-01\r\n2,9,1,1,5,2024-05-01\r\n3,1,1,x,5,2024-05-01\r\n",
        "reordered.csv": "customer_id,order_id,product_id,quantity,price,order_date\n1,1,1,1,100,2024-05-01\n",
        "again.csv": f"{header}\n4,1,1,1,3,2024-06-30\n{header}\n\n5,1,1,1,3,2024-02-30",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    users = spark.createDataFrame([(1, "Ann", None, None, None, DAY)], "id long, name string, username string, email string, address struct<geo: struct<lat: string, lng: string>>, fetched_at timestamp")
    run_dir = new_run_dir(spark, "test_files")
    store = TableStore(spark, f"{run_dir}/tables", new_database_name("test_files"))
    job.run_from_files(spark, str(tmp_path), users, spark.createDataFrame([], REPLIES), store, run_dir)
    assert rows(store.table("monthly_volume")) == [("2024-05", 4.04), ("2024-06", 3.0)]
    rejected = [r.line.rstrip("\r") for r in spark.read.parquet(f"{run_dir}/quarantine").collect()]
    assert sorted(rejected) == sorted(["3,1,1,x,5,2024-05-01", *files["reordered.csv"].split("\n")[:2], header, "5,1,1,1,3,2024-02-30"])
