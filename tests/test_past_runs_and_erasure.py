"""Past runs' figures, second readings of rejected lines, paced lookups and erasure. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesight import queries
from salesight.operators import publishing
from salesight.plans import erasure, refresh
from salesight.plans.committed import CommittedTables
from salesight.plans.storage import SUMMARY_TABLES
from salesight.plans.workspace import new_run_dir
from salesight.sources import recovery, weather_service
from tests.conftest import assert_same_rows, counted
from tests.test_refresh import REPLIES, SALES, USERS, rows

DAY = dt.datetime(2024, 5, 3)


@pytest.mark.parametrize(
    "query,sql",
    [
        (queries.published_revenue_history, publishing.PUBLISHED_REVENUE_HISTORY_SQL),
        (queries.recover_rejected_sales, recovery.RECOVERED_SALES_SQL),
        (queries.forget_customers, erasure.FORGET_CUSTOMERS_SQL),
        (lambda *a: queries.weather_refresh(*a).drop("minute"), weather_service.FRESH_WEATHER_SQL),
    ],
    ids=["history", "recovery", "erasure", "fresh_weather"],
)
def test_matches_reference(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


def test_clear_lines_are_recovered_once(spark):
    header = "order_id,customer_id,product_id,quantity,price,order_date"
    files = {
        "exact": [header, "1,1,1,1,5,2024-05-01", '2, 1 ,"1",NA,$5.50,03/05/2024,more', "3,1", "4,x,1,1,5,2024-05-01", ",,NA,,,", "5,1,1,1,5,31/02/2024"],
        "moved": [" Price ,extra,ORDER_DATE,order_id,customer_id,product_id,quantity\r", "7.5,?,2024-05-01,6,1,1,2\r"],
        "twice": [header + ",price", "7,1,1,1,5,2024-05-01"],
        "headless": [],
    }
    lines = [(f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)] + [("headless", 2, "8,1,1,1,5,2024-05-01")]
    stored = CommittedTables(spark, new_run_dir(spark, "test"))
    recovery.load_strictly(stored, "load", spark.createDataFrame(lines, "source_file string, line_no long, line string"))
    added = {r.order_id: r for r in recovery.recover(stored, "again").collect()}
    assert set(added) == {2, 3, 6}
    assert added[2][3:] == (1, 1, None, 5.5, dt.datetime(2024, 5, 3)) and added[3][3:] == (1, None, None, None, None)
    assert added[6][3:] == (1, 1, 2, 7.5, dt.datetime(2024, 5, 1))
    assert recovery.recover(stored, "once more").count() == 0 and stored.read("sales").count() == 4
    assert stored.read("rejected").count() == len(lines) - 4 - 1  # but for the exact header


def test_an_erased_customer_leaves_no_trace(spark):
    sales = [(i, i % 4 or None, i % 3, i, 2.0, DAY + dt.timedelta(days=20 * i)) for i in range(12)]
    users = [(i, n, None, None, None, None, DAY) for i, n in ((1, "Ann"), (2, "Bob"))]
    reply = lambda kind, day: spark.createDataFrame([(i, i, dt.datetime(2024, 1, day), 200, f'{{"weather":[{{"main":"{kind}{i}"}}]}}') for i in (1, 2)], REPLIES)
    frame = spark.createDataFrame

    def stored_for(ids):
        tables = CommittedTables(spark, new_run_dir(spark, "test"), buckets=4)
        ours = lambda data, place: [r for r in data if r[place] is None or r[place] in ids]
        # The weather changes between the two loads.
        refresh.refresh(tables, "load", frame(ours(sales[:6], 1), SALES), frame(ours(users, 0), USERS), reply("a", 1).where(F.col("customer_id").isin(ids)))
        refresh.refresh(tables, "night", frame(ours(sales[6:], 1), SALES), frame([], USERS), reply("b", 2).where(F.col("customer_id").isin(ids)))
        return tables

    stored, without = stored_for([1, 2, 3]), stored_for([2])
    for turn in ("erase", "erase again"):
        erasure.forget(stored, turn, frame([(1,), (3,), (None,)], "customer_id long"))
        for name in [*SUMMARY_TABLES, *erasure.HOLD_CUSTOMERS]:
            assert rows(stored.read(name)) == rows(without.read(name)), (turn, name)


def test_erased_ids_are_looked_up_once(spark):
    frame = spark.createDataFrame
    tables = CommittedTables(spark, new_run_dir(spark, "test"), buckets=4)
    sales = [(i, i % 4 or None, i % 3, i, 2.0, DAY) for i in range(12)]
    refresh.refresh(tables, "load", frame(sales, SALES), frame([(1, "Ann", None, None, None, None, DAY)], USERS), frame([], REPLIES))
    ids, computed = counted(frame([(1,), (1,), (3,)], "customer_id long"), "customer_id")
    erasure.forget(tables, "erase", ids)
    assert computed.value == 3
    assert {r.customer_id for r in tables.read("sales").collect()} == {None, 2}


def test_all_workers_together_keep_the_rate(spark):
    def transport():
        return lambda url: (503, None) if url == "u7" else (200, "{}")

    asked = spark.range(1, 41).selectExpr("id AS position", "id * 1.0D AS lat", "0D AS lon", "concat('u', id) AS url")
    replies = weather_service.fetch_weather_paced(asked, transport, per_minute=600).collect()
    assert {(r.url == "u7", r.status, r.attempts) for r in replies} == {(False, 200, 1), (True, 503, 3)} and len(replies) == 40
    times = sorted(r.requested_at.timestamp() for r in replies if r.url != "u7")
    # Ten calls a second: from any call to the tenth after it, almost a second passes.
    assert all(b - a > 0.7 for a, b in zip(times, times[10:]))


def test_minutes_of_a_refresh_are_full(spark, small_dir):
    minutes = [r.minute for r in queries.weather_refresh(spark, small_dir, per_minute=7).collect() if r.minute is not None]
    assert sorted(minutes) == [i // 7 for i in range(len(minutes))]
