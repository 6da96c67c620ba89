"""Tables that change together: one commit makes all parts written by a step visible.

A step writes its rows to folders of its own and then commits a list of the
folders that make up each table. Readers follow the last commit, so a step that
stops half-way leaves every table as it was, and repeating it starts afresh. Steps
have names; a name that was committed is not applied again. Steps run one at
a time.

A *keyed* table lies in hash buckets, and a merge writes only the buckets whose
keys it touches. Folders that no commit lists any more are kept, so that running
readers can finish and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "version long, step string, name string, bucket int, folder string, columns string"


class Part(NamedTuple):
    """A folder with rows of a table, or of one bucket of it; ``columns`` is their schema as JSON."""

    name: str
    bucket: int | None
    folder: str
    columns: str


class CommittedTables:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def version(self) -> int:
        """The number of the last commit, 0 before the first."""
        return self._commits().agg(F.max("version")).first()[0] or 0

    def applied(self, step: str) -> bool:
        return not self._commits().where(F.col("step") == step).isEmpty()

    def applied_steps(self) -> set[str]:
        """The names of all committed steps."""
        return {r.step for r in self._commits().select("step").distinct().collect()}

    def parts(self, version: int) -> list[Part]:
        listed = self._commits().where((F.col("version") == version) & F.col("folder").isNotNull())
        return [Part(*r) for r in listed.select(*Part._fields).collect()]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table's rows as of a commit, the last one by default."""
        return read_parts(self.spark, name, self.parts(self.version() if version is None else version))

    def begin(self, step: str) -> Step:
        return Step(self, step)


def read_parts(spark: SparkSession, name: str, parts: list[Part], buckets: list[int] | None = None) -> DataFrame:
    found = [p for p in parts if p.name == name]
    if not found:
        raise ValueError(f"no table {name!r}")
    folders = [p.folder for p in found if buckets is None or p.bucket in buckets]
    columns = StructType.fromJson(json.loads(found[0].columns))
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


class Step:
    """Changes of one step. Tables read through it show what it has written so far."""

    def __init__(self, tables: CommittedTables, name: str) -> None:
        self.tables, self.name, self.spark = tables, name, tables.spark
        self.before = tables.version()
        self.parts = tables.parts(self.before)
        self.folder = f"{tables.path}/{uuid.uuid4().hex}"

    def has(self, name: str) -> bool:
        return any(p.name == name for p in self.parts)

    def read(self, name: str) -> DataFrame:
        return read_parts(self.spark, name, self.parts)

    def _folder(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, rows: DataFrame) -> list[Part]:
        folder = self._folder(name)
        rows.write.parquet(folder)
        return [Part(name, None, folder, rows.schema.json())]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Adds rows to a table; returns the added rows as written."""
        added = self._write(name, rows)
        self.parts += added
        return read_parts(self.spark, name, added)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replaces all rows of a table, which ``rows`` may be derived from."""
        written = self._write(name, rows)
        self.parts = [p for p in self.parts if p.name != name] + written
        return read_parts(self.spark, name, written)

    def drop(self, name: str) -> None:
        """Takes a table away; it may be written anew in the same step."""
        self.parts = [p for p in self.parts if p.name != name]

    def merge(self, name: str, keys: list[str], rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces the rows of the touched buckets by ``combine`` of their old and new rows together.

        ``combine`` leaves at least one row per key.
        """
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self.tables.buckets)).cast("int")
        buckets_in = lambda found: sorted(r.bucket for r in found.distinct().collect())
        stored = self.has(name)
        if stored:
            touched = buckets_in(rows.select(bucket.alias("bucket")))
            if not touched:
                return
            rows = read_parts(self.spark, name, self.parts, touched).unionByName(rows)
        merged, folder = combine(rows), self._folder(name)
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        if not stored:
            # All buckets of a new table are new: asking for them after the write saves computing ``rows`` twice.
            touched = buckets_in(self.spark.read.schema("bucket int").parquet(folder))
            if not touched:
                self.append(name, self.spark.createDataFrame([], merged.schema))
        written = [Part(name, b, f"{folder}/bucket={b}", merged.schema.json()) for b in touched]
        self.parts = [p for p in self.parts if p.name != name or p.bucket not in touched] + written

    def commit(self, also: Iterable[str] = ()) -> None:
        """Makes all changes visible at once; fails if another step was committed meanwhile.

        ``also`` names further steps whose changes this one holds.
        """
        nothing = (None,) * len(Part._fields)
        rows = [(self.before + 1, self.name, *p) for p in self.parts or [nothing]]
        rows += [(self.before + 1, name, *nothing) for name in also]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("error").parquet(f"{self.tables.path}/_commits/commit={self.before + 1}")
