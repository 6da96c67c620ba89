"""The sale streams over small landed files: copies dropped, late lines split off, restart resumes.

The sale lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from salesight.streaming import sales_stream
from tests.test_edge_cases import SALES_SCHEMA

UTC = dt.timezone.utc


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
    time.sleep(0.05)


def _row(order_id, customer, price, qty, day, file, line, received):
    return (order_id, customer, 1, qty, price, dt.datetime.fromisoformat(day) if day else None, file, line, received)


def test_monthly_stream_with_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    t1 = dt.datetime(2024, 2, 3, tzinfo=UTC)
    t2 = dt.datetime(2024, 3, 20, tzinfo=UTC)
    first = [
        _row(1, 1, 2.50, 2, "2024-01-10", "a.csv", 2, t1),
        _row(1, 1, 2.50, 2, "2024-01-10", "a.csv", 2, t1),
        _row(2, 2, 1.005, 1, "2024-01-31", "a.csv", 3, t1),
        _row(3, None, 4.00, 1, None, "a.csv", 4, t1),
    ]
    second = [
        _row(4, 1, 10.00, 1, "2024-01-20", "b.csv", 2, t2),
        _row(5, 3, 3.00, 3, "2024-03-01", "b.csv", 3, t2),
    ]
    writer = sales_stream.BatchPartials(os.path.join(root, "out"), sales_stream.monthly_outputs)
    checkpoint = os.path.join(root, "checkpoint")
    _land(spark, landing, "part-0", first)
    writer.start(sales_stream.read_landed_sales(spark, f"{landing}/*/*.parquet"), checkpoint).awaitTermination()
    _land(spark, landing, "part-1", second)
    writer.start(sales_stream.read_landed_sales(spark, f"{landing}/*/*.parquet"), checkpoint).awaitTermination()

    monthly = sales_stream.fold_monthly(writer.read(spark, "monthly", sales_stream.MONTH_PARTIALS))
    got = {r.month: (r.sale_value, r.n_rows, r.n_late) for r in monthly.collect()}
    assert got == {"2024-01": (6.01, 2, 1), "2024-03": (9.0, 1, 0)}
    late = writer.read(spark, "late", sales_stream.SALE_RECORD_SCHEMA).collect()
    assert [(r.source_file, r.line_no) for r in late] == [("b.csv", 2)]


def test_append_stream_keeps_one_row_per_line(spark):
    root = tempfile.mkdtemp(prefix="stream-append-")
    landing = os.path.join(root, "landing")
    t1 = dt.datetime(2024, 2, 3, tzinfo=UTC)
    rows = [_row(1, 1, 2.0, 1, "2024-01-10", "a.csv", n, t1) for n in (2, 2, 3, 4, 4, 4)]
    _land(spark, landing, "part-0", rows)
    query = sales_stream.append_lines(
        sales_stream.read_landed_sales(spark, f"{landing}/*/*.parquet"), os.path.join(root, "sales"), os.path.join(root, "ck")
    )
    query.awaitTermination()
    lines = sorted(r.line_no for r in spark.read.parquet(os.path.join(root, "sales")).collect())
    assert lines == [2, 3, 4]


def test_a_file_landing_days_late_is_kept(spark):
    root = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(root, "landing")
    for n, day in enumerate((10, 5, 11)):
        _land(spark, landing, f"part-{n}", [_row(n, 1, 2.0, 1, "2024-01-02", f"{day}.csv", 2, dt.datetime(2024, 1, day, tzinfo=UTC))])
        stream = sales_stream.read_landed_sales(spark, f"{landing}/*/*.parquet")
        sales_stream.append_lines(stream, os.path.join(root, "sales"), os.path.join(root, "ck")).awaitTermination()
    files = sorted(r.source_file for r in spark.read.parquet(os.path.join(root, "sales")).collect())
    assert files == ["10.csv", "11.csv", "5.csv"]


def _land_small_files(spark, root):
    """Five files with one line each, of which the last arrived after its month's books closed."""
    for n in range(5):
        received = dt.datetime(2024, 6 if n == 4 else 1, 20, tzinfo=UTC)
        _land(spark, os.path.join(root, "landing"), f"part-{n}", [_row(n, 1, 2.0, 1, "2024-01-02", f"{n}.csv", 2, received)])
    return sales_stream.read_landed_sales(spark, f"{root}/landing/*/*.parquet")


def test_small_files_are_appended_in_one_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-small-")
    sales_stream.append_lines(_land_small_files(spark, root), f"{root}/sales", f"{root}/ck").awaitTermination()
    assert [n for n in os.listdir(f"{root}/ck/commits") if n.isdigit()] == ["0"]
    assert spark.read.parquet(f"{root}/sales").count() == 5


#: Outputs of a stream: how a batch is summed, and the rows that five small files give.
OUTPUTS = {
    "customers": (sales_stream.customer_outputs, 1),
    "late": (sales_stream.monthly_outputs, 1),
    "monthly": (sales_stream.monthly_outputs, 1),
}


@pytest.mark.parametrize("name", OUTPUTS)
def test_small_files_are_summed_in_one_batch(spark, name):
    root, (build, n_rows) = tempfile.mkdtemp(prefix="stream-sums-"), OUTPUTS[name]
    writer = sales_stream.BatchPartials(f"{root}/out", build)
    writer.start(_land_small_files(spark, root), f"{root}/ck").awaitTermination()
    rows = spark.read.parquet(f"{root}/out/{name}").collect()
    assert len(rows) == n_rows and {r.batch_id for r in rows} == {0}


@pytest.mark.parametrize("name", OUTPUTS)
def test_copies_in_later_batches_are_found_without_keeping_state(spark, name):
    root, (build, _) = tempfile.mkdtemp(prefix="stream-copies-"), OUTPUTS[name]
    late = dt.datetime(2024, 6, 20, tzinfo=UTC)
    row = lambda file, line: _row(line, 1, 2.0, 1, "2024-01-02", file, line, late)
    writer = sales_stream.BatchPartials(f"{root}/out", build)
    # The second batch holds a copy and a new line of a known file, the third a copy from the first.
    for n, rows in enumerate(([row("a", 1), row("a", 1)], [row("a", 1), row("a", 2), row("b", 1)], [row("a", 1), row("c", 1)])):
        _land(spark, f"{root}/landing", f"part-{n}", rows)
        writer.start(sales_stream.read_landed_sales(spark, f"{root}/landing/*/*.parquet"), f"{root}/ck").awaitTermination()
    found = spark.read.parquet(f"{root}/out/{name}")
    count = {"customers": "sum(n_rows)", "late": "count(*)", "monthly": "sum(n_late)"}[name]
    assert {r.batch_id: r.n for r in found.groupBy("batch_id").agg(F.expr(count).alias("n")).collect()} == {0: 1, 1: 2, 2: 1}
    assert not os.path.exists(f"{root}/ck/state")


def test_months_are_written_out_after_lines_are_summed(spark):
    monthly = sales_stream.monthly_outputs(spark.createDataFrame([], sales_stream.SALE_RECORD_SCHEMA).repartition(2))["monthly"]
    plan = monthly._jdf.queryExecution().analyzed().toString()
    assert "date_format" in plan and "date_format" not in plan[plan.index("Aggregate") :]


def test_late_lines_are_found_without_building_a_timestamp_from_parts(spark):
    late = sales_stream.monthly_outputs(spark.createDataFrame([], sales_stream.SALE_RECORD_SCHEMA).repartition(2))["late"]
    plan = late._jdf.queryExecution().analyzed().toString()
    assert "timestamp_seconds" in plan and "make_timestamp" not in plan
