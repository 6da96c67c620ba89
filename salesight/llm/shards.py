"""Dealing documents into shards with jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace, running_start


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, decided by these two alone.

    From shard b a key jumps to floor((b + 1) / u), with u in (0, 1] drawn from
    a hash of the key and b, and stays where the next jump leaves the range.
    The jumps don't depend on the number of shards, so one more shard takes
    its share of the keys and moves no others.
    """
    draw = lambda b: (F.shiftrightunsigned(F.xxhash64(key, b), 33) + F.lit(1)) / F.lit(float(1 << 31))
    state = lambda at, to: F.struct(at.cast("long").alias("at"), to.cast("long").alias("to"))
    jump = lambda s, _: F.when(s["to"] < shards, state(s["to"], F.floor((s["to"] + 1) / draw(s["to"])))).otherwise(s)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state(F.lit(-1), F.lit(0)), jump, lambda s: s["at"].cast("int"))


def shard_documents(work: Workspace, documents: DataFrame, shards: int) -> DataFrame:
    """One row per document: its ``shard``, its gapless ``slot`` there and the shard it would have with one more.

    Also ``size`` (UTF-8 bytes of the text, none for null, plus 1) and
    ``text_crc32``. Slots follow ``doc_id``. Rows with equal ids, and those with
    a null id, lie in one shard and get slots of their own.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = running_start(work, rows, "placed", ["shard"], ["doc_id", "text_crc32", "size"], F.lit(1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("start").cast("long").alias("slot"), "grown_shard")
