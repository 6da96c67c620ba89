"""Exact duplicate groups of documents, told apart by a 128-bit hash and then by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.tables import Workspace


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(work: Workspace, documents: DataFrame, digest: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their normalised texts are. Groups form by
    ``digest``; the least and the greatest text of a group show whether all its
    bytes agree, and a group where two texts collided is split by the texts
    themselves. The row with the smallest ``doc_id`` stays. Rows that repeat
    that ``doc_id`` share its decision, and a null ``doc_id`` stays only in a
    group that has no other. All empty and null texts form one group.
    """
    rows = documents.select("doc_id", normal_text(F.col("text")).alias("normal"))
    rows = rows.withColumn("digest", digest(F.col("normal")))
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
        (F.min("normal") != F.max("normal")).alias("collided"),
    )
    groups = work.save(groups, "groups")
    ids = rows.select("doc_id", "digest", F.sha2("normal", 256).alias("text_sha256"))
    found = ids.join(groups.where(~F.col("collided")), "digest")
    collided = groups.where("collided").select("digest")
    if not collided.isEmpty():
        mixed = rows.join(collided, "digest")
        split = mixed.groupBy("digest", "normal").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        mixed = mixed.join(split, ["digest", "normal"]).withColumn("text_sha256", F.sha2("normal", 256))
        columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
        found = found.select(*columns).union(mixed.select(*columns))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
