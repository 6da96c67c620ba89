"""A table kept as immutable versions plus a commit log, for upserts on plain Parquet.

Each write goes to a new folder ``<path>/v=<n>``; only after the data is
written is a row appended to the commit log ``<path>/_log``. A reader takes
the highest committed version, so a writer stopped half-way leaves the table
as it was, and the retry simply rewrites the same uncommitted folder. The log
also records which landed files each version applied, which makes replays of
a file detectable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, source_file string"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def version(self) -> int:
        """The highest committed version, 0 when nothing is committed yet."""
        latest = self._log().agg(F.max("version")).first()[0]
        return int(latest or 0)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.version() if version is None else version
        if v == 0:
            raise ValueError(f"no committed version at {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={v:06d}")

    def applied_files(self) -> DataFrame:
        """Landed files already applied by a committed version (lazy, one row per file)."""
        return self._log().where(F.col("source_file").isNotNull()).select("source_file").distinct()

    def write(self, df: DataFrame, files: DataFrame | None = None) -> int:
        """Writes a new version and commits it; ``files`` names the landed files it applied."""
        v = self.version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={v:06d}")
        entries = (
            files.select(F.lit(v).cast("bigint").alias("version"), F.col("source_file"))
            if files is not None
            else self.spark.createDataFrame([(v, None)], LOG_SCHEMA)
        )
        entries.write.mode("append").parquet(self.log_path)
        return v
