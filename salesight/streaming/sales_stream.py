"""Structured Streaming over landed sale files.

Sale files land in a folder, in any order. The stream:

* takes as many files at a time as a number of bytes allows, so that many small
  files do not make many batches;
* drops re-delivered copies of a line by (source_file, line_no), however late
  they or their file arrive. For the sales table, Spark keeps the keys seen in its
  RocksDB state store, which holds them on disk. For totals, each batch stores its
  lines, and only files that an earlier batch had lines of are compared with it;
* appends the distinct lines to the sales table through the file sink, whose
  commit log makes the output exactly-once across stops and restarts;
* keeps running totals as per-batch partial aggregates written by
  ``foreachBatch`` into ``batch_id`` partitions with dynamic overwrite, so a
  replayed batch replaces its own partials instead of adding them twice. The
  totals are the sum of the partials;
* splits off lines that arrive after their order month's books closed
  (midnight UTC on the 8th of the following month) into a side output.

All progress lives in the checkpoint folder; restarting a query with the same
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesight.functions import books_close_at, money_sum, month_label, month_start, sale_cents, to_money
from salesight.operators.enrich import dealt_by

SALE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LINE_KEY = ["source_file", "line_no"]
#: Bytes of landed files that one micro-batch takes at most, but at least one file.
BATCH_BYTES = 1 << 30
#: The keys seen lie on disk, and all stores of an executor share one bounded cache. A batch
#: saves only its changes, and looks a key up once.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landed_sales(
    spark: SparkSession, landing: str, bytes_per_trigger: int = BATCH_BYTES, schema: T.StructType = SALE_RECORD_SCHEMA
) -> DataFrame:
    """A stream of sale lines from Parquet files landing under ``landing`` (a folder or glob)."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing)


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query with :data:`STATE_STORE`; a query copies the session's settings when it starts."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Drops lines already seen, keyed by (source_file, line_no); lines of late files are kept."""
    return stream.dropDuplicates(LINE_KEY)


def on_time() -> F.Column:
    return F.col("received_at") < books_close_at("order_date")


def append_lines(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Appends the distinct lines to a Parquet sales table; exactly once through the sink's log."""
    writer = distinct_lines(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(stream.sparkSession, writer.option("path", table_path).trigger(availableNow=True))


class BatchPartials:
    """A ``foreachBatch`` writer of per-batch outputs, idempotent by batch id.

    ``build`` maps the new lines of one micro-batch to named DataFrames; each is written
    to ``<root>/<name>/batch_id=<id>`` with dynamic partition overwrite. So are the
    lines themselves, as ``lines_seen``, and the names of their files, as ``files_seen``.
    """

    def __init__(self, root: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
        self.root = root.rstrip("/")
        self.build = build

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        for name, out in self.build(self._new_lines(batch, batch_id)).items():
            self._write(name, out, batch_id)

    def _write(self, name: str, out: DataFrame, batch_id: int) -> None:
        (
            out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/{name}")
        )

    def _new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The lines of a batch once each, without those that earlier batches had."""
        spark, now, before = batch.sparkSession, F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        self._write("lines_seen", dealt_by(batch, LINE_KEY).dropDuplicates(LINE_KEY), batch_id)
        seen = self.read(spark, "lines_seen", batch.schema)
        lines = seen.where(now).drop("batch_id")
        self._write("files_seen", lines.select("source_file").distinct(), batch_id)
        files = self.read(spark, "files_seen", T.StructType([batch.schema["source_file"]]))
        same_file = F.col("source_file").eqNullSafe(F.col("file"))
        again = files.where(before).join(files.where(now).select(F.col("source_file").alias("file")), same_file, "left_semi")
        if again.isEmpty():
            return lines
        again = again.select(F.col("source_file").alias("file"), F.col("batch_id").alias("batch"))
        old = seen.where(before).join(again, same_file & (F.col("batch_id") == F.col("batch")), "left_semi")
        old = old.select(F.col("source_file").alias("file"), F.col("line_no").alias("line"))
        return lines.join(old, same_file & F.col("line_no").eqNullSafe(F.col("line")), "left_anti")

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()

    def read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(f"{self.root}/{name}")


# Per-batch partial aggregates and their final fold.

MONTH_PARTIALS = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)
CUSTOMER_PARTIALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("value", T.LongType()),
    ]
)


def monthly_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """On-time revenue per order month and the late lines of one micro-batch."""
    dated = batch.where(F.col("order_date").isNotNull()).withColumn("on_time", on_time())
    # Months are written out once each, not for every line.
    partials = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.sum(F.when(F.col("on_time"), sale_cents())).alias("value"),
        F.count_if("on_time").alias("n_rows"),
        F.count_if(~F.col("on_time")).alias("n_late"),
    )
    partials = partials.withColumn("month", month_label("month"))
    late = dated.where(~F.col("on_time")).select(*[f.name for f in SALE_RECORD_SCHEMA.fields])
    return {"monthly": partials, "late": late}


def customer_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Lines and spending per customer id of one micro-batch, known to the directory or not."""
    rows = batch.where(F.col("customer_id").isNotNull())
    partials = rows.groupBy("customer_id").agg(
        F.count("*").alias("n_rows"), F.sum(sale_cents()).alias("value")
    )
    return {"customers": partials}


def fold_monthly(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month").agg(
        to_money(money_sum("value")).alias("sale_value"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )


def fold_customers(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        to_money(money_sum("value")).alias("customer_spending"),
    )
