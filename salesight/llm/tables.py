"""Intermediate tables, running totals and connected groups shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesight.plans.workspace import new_run_dir

#: Spark deletes the shuffle files of a table once it is written, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: ASCII white space; words are the runs between it.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


class Workspace:
    """Tables of one run in the shared folder, so that lineage is cut and lost executors cost little."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = new_run_dir(spark, label)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """The rows of ``df``, computed once and read back from Parquet."""
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.unset(SHUFFLE_CLEANUP) if before is None else self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def running_start(work: Workspace, df: DataFrame, name: str, groups: list[str], order: list[str], amount: Column) -> DataFrame:
    """``df`` with ``start``: the sum of ``amount`` over the earlier rows of the same group.

    The rows are range-partitioned into blocks; sums within a block and offsets
    of the blocks add up, so a group of any size is spread over many tasks.
    """
    cut = df.withColumn("amount", amount).repartitionByRange(*groups, *order).withColumn("block", F.spark_partition_id())
    cut = work.save(cut, name)
    keys = [*groups, "block"]
    before = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(*keys).agg(F.sum("amount").alias("total"))
    offsets = offsets.withColumn("offset", F.coalesce(F.sum("total").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"{k}_of") for k in keys], "offset")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = cut.withColumn("within", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    condition = same[0]
    for x in same[1:]:
        condition = condition & x
    return rows.join(offsets, condition).withColumn("start", F.col("within") + F.col("offset")).select(*df.columns, "start")


def connected(work: Workspace, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``; the smallest node names its component.

    Each round hooks every node to the neighbour that comes first in a
    pseudorandom order and contracts the graph, which shrinks it by a constant
    factor however long its chains are. Neighbours are only aggregated, never
    gathered, so a node may have any number of them.
    """
    edges = work.save(links.where("a <> b").select("a", "b").distinct(), "links0")
    labels = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("to"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(rank("b")), F.min(rank("a"))).getField("to").alias("to"))
        hooks = work.save(hooks, f"hooks{turn}")
        if labels is None:
            labels = hooks.select("node", F.col("to").alias("label"))
        else:
            moved = labels.join(hooks.withColumnRenamed("node", "label"), "label", "left")
            labels = work.save(moved.select(labels["node"], F.coalesce("to", "label").alias("label")), f"labels{turn}")
        turn += 1
        left = hooks.select(F.col("node").alias("a"), F.col("to").alias("u"))
        right = hooks.select(F.col("node").alias("b"), F.col("to").alias("v"))
        merged = edges.join(left, "a").join(right, "b").where("u <> v")
        edges = work.save(merged.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct(), f"links{turn}")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")
