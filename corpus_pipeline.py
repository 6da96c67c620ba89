"""From raw documents to token files in five stages.

Each stage works on all documents that the one before it kept. Its result is
written as Parquet in the session's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesight.llm.decontaminate import without_leaks
from salesight.llm.jaccard import similar_documents, text_key
from salesight.llm.mixture import Mixture
from salesight.llm.queries import TOXIC, toxicity_model, vocabulary
from salesight.llm.tables import Workspace
from salesight.llm.token_files import TokenFiles
from salesight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the toxicity limit."""
    model = toxicity_model(Workspace(spark, "toxicity"), docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).where(f"score < {TOXIC}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id; rows equal in id and text count once."""
    groups = similar_documents(Workspace(spark, "near"), docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy"), F.col("text_key").alias("copy_key"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"), text_key(docs["text"]).alias("key"))
    kept = keyed.join(copies, (F.col("id") == F.col("copy")) & (F.col("key") == F.col("copy_key")), "left_anti")
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a mix to the target weights takes, in whole or in part, as often as it takes them."""
    return Mixture(Workspace(spark, "mixture"), docs).texts(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; returns each text's place in them."""
    return TokenFiles(Workspace(spark, "tokens"), docs, vocabulary(), end_id=1).read(with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
