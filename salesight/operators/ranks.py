"""Positions of rows in one global order, numbered by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` in ``order``, from 1 without gaps; ties are broken freely.

    The rows are cut into ranges; a range is numbered by itself, after as many
    as all earlier ranges hold. Only the ranges' sizes meet in one task.
    """
    cut = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("range").agg(F.count("*").alias("size"))
    sizes = sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return cut.join(sizes, "range").withColumn("position", F.col("before") + inside).drop("range", "before")
