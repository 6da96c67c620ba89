"""Plan shapes: what the optimizer should be doing for the jobs at scale."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from salesight import queries
from salesight.plans import partitioned
from salesight.sources import tables

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
QUADRATIC_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(autouse=True)
def unstored(monkeypatch):
    """Jobs return the plan that computes their rows instead of a scan of the stored table."""
    monkeypatch.setattr(queries, "_replaced", lambda spark, name, rows, *order: rows)
    monkeypatch.setattr(queries, "_appended", lambda spark, name, rows: rows)


def test_top_k_has_no_global_sort(spark, small_dir):
    text = plan(queries.top_selling(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_aggregates_run_partially_before_the_shuffle(spark, small_dir):
    text = plan(queries.monthly_volume(spark, small_dir))
    assert "partial_sum" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    assert "ReadSchema: struct<product_id:bigint>" in plan(queries.products(spark, small_dir))
    text = plan(queries.monthly_volume(spark, small_dir))
    assert "source_file" not in text.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, small_dir):
    text = plan(queries.late_sales(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date)]" in text


def test_backfills_push_the_month_to_the_scan(spark, small_dir):
    text = plan(tables.sale_records(spark, small_dir).where(partitioned.in_month("2024-03")))
    assert "GreaterThanOrEqual(order_date,2024-03-01" in text
    assert "LessThan(order_date,2024-04-01" in text


def test_month_reads_prune_partitions(spark, small_dir):
    sales = tables.sale_records(spark, small_dir)
    path = tempfile.mkdtemp(prefix="by-month-") + "/sales"
    partitioned.write_by_month(sales, path)
    one = partitioned.read_by_month(spark, path, sales.schema).where(F.col("month") == "2024-03")
    text = plan(one)
    assert "PartitionFilters: [isnotnull(month" in text
    assert one.count() == sales.where(F.date_format("order_date", "yyyy-MM") == "2024-03").count()
