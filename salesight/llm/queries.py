"""The corpus operators as named jobs over stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesight.llm.decontaminate import find_leaks
from salesight.llm.exact import exact_duplicates
from salesight.llm.jaccard import similar_documents
from salesight.llm.mixture import Mixture
from salesight.llm.perspectives import rotate_perspectives
from salesight.llm.repeats import remove_repeats
from salesight.llm.sentence_pieces import encode_pieces
from salesight.llm.shards import shard_documents
from salesight.llm.tables import Workspace
from salesight.llm.token_files import TokenFiles
from salesight.llm.toxicity import ToxicityModel
from salesight.sources.tables import read_table

#: The tokenizer file of the token jobs, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: The SentencePiece model in the same folder.
PIECE_MODEL = "piece_bpe_32k.model"
#: Documents scored this or higher count as toxic.
TOXIC = 0.7


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def held_out() -> F.Column:
    """The third of the documents whose labels are kept for judging the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(work: Workspace, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model as learned from the documents that aren't held out."""
    return ToxicityModel(work, documents, labels.where(~held_out()))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    found = remove_repeats(Workspace(spark, "repeats"), read_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(Workspace(spark, "near"), read_table(spark, folder, "documents"), shingle=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "at_token", "agreeing")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would answer in it."""
    return rotate_perspectives(Workspace(spark, "chat"), read_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards that stay put when one is added."""
    return shard_documents(Workspace(spark, "shards"), read_table(spark, folder, "documents"), 16)


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal up to white space, and which of each stays."""
    return exact_duplicates(Workspace(spark, "exact"), read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    return Mixture(Workspace(spark, "mixture"), read_table(spark, folder, "documents")).taken()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, by a model that has not seen the labels of the held-out ones."""
    documents = read_table(spark, folder, "documents")
    model = toxicity_model(Workspace(spark, "toxicity"), documents, read_table(spark, folder, "labels"))
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as token files, read back: where each begins, its length and a checksum of its ids."""
    files = TokenFiles(Workspace(spark, "tokens"), read_table(spark, folder, "documents"), vocabulary(), end_id=1)
    return files.read(with_ids=False)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' SentencePiece ids and the texts decoded from them, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        found = encode_pieces(read_table(spark, folder, "documents"), file.read())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
